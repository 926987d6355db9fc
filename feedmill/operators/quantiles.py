"""Exact integer quantiles, computed without loading a group's values into one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.ordering import SLICE_COLUMN, slice_by_value, with_running_total


def cumulative_distribution(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, for this module's aggregates.

    ``copies`` is the value's row count, ``running`` the cumulative count up to and including the
    value, and ``total`` the count for the whole group.
    """
    histogram = (
        df.select(*group_cols, value.alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("copies"))
    )
    sliced = slice_by_value(histogram, "value")
    return with_running_total(sliced, group_cols, ["value"], F.col("copies")).drop(
        SLICE_COLUMN
    )


def percentile(percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` percent of rows at or below it."""
    return _min_value_where(F.col("running") * 100 >= F.col("total") * percent)


def median() -> Column:
    """Aggregate to the middle value, or the mean of the two middle values."""
    upper_median = _min_value_where(F.col("running") * 2 > F.col("total"))
    return (percentile(50).cast("double") + upper_median) / 2


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
