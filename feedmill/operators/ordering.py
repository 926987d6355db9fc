"""Window functions for groups that may be too large for one task.

Each group is split into contiguous ranges of its sort order, called *slices*. The window runs within
each slice, and one summary row per slice propagates sums and lag values across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.sources.scratch import checkpoint_rows

SLICE_COLUMN = "_slice"
VALUE_SLICE_BITS = 12


def slice_by_range(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices of roughly equal size, regardless of key skew.

    Range boundaries are sampled, so the result is checkpointed: every consumer and every retried
    task must see the same boundaries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return checkpoint_rows(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def slice_by_value(df: DataFrame, value: str) -> DataFrame:
    """Slice on an integer column's high bits. Values must be unique per group to bound slice size."""
    return df.withColumn(SLICE_COLUMN, F.shiftright(value, VALUE_SLICE_BITS))


def with_running_total(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight``, and the group's ``total``."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_own"))
        .select(
            *group_cols,
            SLICE_COLUMN,
            F.sum("_own").over(preceding_window).alias("_before"),
            (F.sum("_own").over(group_window) - F.col("_own")).alias("_elsewhere"),
        )
        .filter((F.col("_before") != 0) | (F.col("_elsewhere") != 0))
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sliced.join(slice_offsets, [*group_cols, SLICE_COLUMN], "left").select(
        *sliced.columns,
        (F.sum(weight).over(running_window) + F.coalesce("_before", F.lit(0))).alias(
            "running"
        ),
        (F.sum(weight).over(total_window) + F.coalesce("_elsewhere", F.lit(0))).alias(
            "total"
        ),
    )


def with_lag(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``previous``, the preceding row's ``value``, or null for a group's first row.

    ``value`` must never be null. Wrap nullable columns in a struct.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    boundary_values = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            F.max_by(
                value, F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
            ).alias("_last")
        )
        .select(
            *group_cols,
            SLICE_COLUMN,
            F.lag("_last").over(group_window).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order_cols)
    return sliced.join(boundary_values, [*group_cols, SLICE_COLUMN], "left").select(
        *sliced.columns,
        F.coalesce(F.lag(value).over(slice_window), "_carried").alias("previous"),
    )


def numbered(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, for groups of any size."""
    running_counts = with_running_total(
        slice_by_range(df, group_cols, order_cols), group_cols, order_cols, F.lit(1)
    )
    return running_counts.select(*df.columns, F.col("running").alias(name))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    n: int,
    name: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in column ``name``."""
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= pushdown_threshold:
        # Spark applies the limit in each task before the shuffle, avoiding shuffling entire groups.
        ranked = df.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
    else:
        ranked = numbered(df, group_cols, order_cols, name)
    return ranked.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))
