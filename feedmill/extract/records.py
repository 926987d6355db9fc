"""The row structure shared by all parsers.

Each ``parse_*`` function returns one row per capture, with ``problem`` (null for a valid capture)
and an array of records. Exploding the array yields one row per record with a 1-based ``position``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.schemas import CAPTURE_ORDER_COLUMNS

# Sort columns that order records by arrival.
RECORD_ARRIVAL_ORDER = (*CAPTURE_ORDER_COLUMNS, "position")


def explode_records(
    pages: DataFrame, records_col: str, keep_empty: bool = False
) -> DataFrame:
    """Explode the array ``records_col`` into one row per element, in a column named ``record``.

    With ``keep_empty``, a capture without records produces one row with a null position. ``body``
    is retained only on the first row of an invalid capture, so that it can be quarantined.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    pruned = pages.withColumn("body", F.when(F.isnotnull("problem"), F.col("body")))
    exploded = pruned.select(
        "*", explode(records_col).alias("position", "record")
    ).drop(records_col)
    return exploded.withColumns(
        {
            "body": F.when(F.coalesce("position", F.lit(0)) == 0, F.col("body")),
            "position": F.col("position") + 1,
        }
    )
