"""Format failed captures, rejected records and rejected file records for the quarantine table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_failed_captures(source_table: str, df: DataFrame) -> DataFrame:
    """Build one quarantine row per capture with a ``problem``, including its body.

    ``df`` may have one row per record rather than one per capture.
    """
    failed_df = df.filter(F.isnotnull("problem"))
    if "position" in df.columns:
        failed_df = failed_df.filter("position IS NULL OR position = 1")
    return _to_quarantine_schema(
        failed_df, source_table, "capture_id", F.lit(0), "problem", F.col("body")
    )


def format_rejected_records(
    source_table: str, df: DataFrame, fields: Iterable[str]
) -> DataFrame:
    """Build quarantine rows for capture records with a ``defect``, storing ``fields`` as JSON."""
    rejected_df = df.filter("position IS NOT NULL AND defect IS NOT NULL")
    record_json = F.to_json(F.struct(*fields))
    return _to_quarantine_schema(
        rejected_df,
        source_table,
        "capture_id",
        F.col("position"),
        "defect",
        record_json,
    )


def format_rejected_file_records(df: DataFrame) -> DataFrame:
    """Build quarantine rows for delimited file records with a ``defect``, keeping the raw text.

    Different files may reuse a path, so the source ID also includes the file's ``fingerprint``.
    """
    rejected_df = df.filter(F.isnotnull("defect"))
    rejected_df = rejected_df.withColumn(
        "path", F.concat_ws("#", "path", "fingerprint")
    )
    with_fetched_at_df = rejected_df.withColumn(
        "fetched_at", F.lit(None).cast("timestamp_ntz")
    )
    return _to_quarantine_schema(
        with_fetched_at_df,
        "export_records",
        "path",
        F.col("record_no"),
        "defect",
        F.col("record"),
    )


def _to_quarantine_schema(
    df: DataFrame,
    source_table: str,
    source_id_column: str,
    position: Column,
    reason_column: str,
    body: Column,
) -> DataFrame:
    return df.select(
        F.lit(source_table).alias("source_table"),
        F.col(source_id_column).cast("string").alias("source_id"),
        position.cast("bigint").alias("position"),
        "fetched_at",
        F.col(reason_column).alias("reason"),
        body.alias("body"),
    )
