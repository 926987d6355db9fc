"""Column profiling: null counts and cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and exact ``distinct_values`` per ``column_name``.

    All columns are profiled in a single scan, with map-side aggregation before the shuffle.
    An empty table yields zero counts.
    """
    # Adding zero normalizes -0.0 to 0.0; casting to string preserves equality for all other values.
    string_exprs = [
        f"string(`{column}`{' + 0D' * (dtype == 'double')})"
        for column, dtype in df.dtypes
    ]
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (place, value)"
    )
    zero_counts = df.sparkSession.range(len(string_exprs)).selectExpr(
        "int(id)", "NULL", "0L"
    )
    stats = (
        unpivoted.groupBy("place", "value")
        .count()
        .union(zero_counts)
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_values"),
        )
    )
    column_name = F.get(F.lit(df.columns), "place").alias("column_name")
    return stats.select(column_name, *stats.columns[1:])
