"""Deduplication to one row per key.

These functions use aggregates instead of windows: each task aggregates its own rows first, so a key
with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.operators.sieve import split_by_bloom_filter, bloom_filter_rows
from feedmill.operators.sizing import fits_broadcast

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def earliest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row by ``order`` for each key, with all its columns."""
    return _pick(rows, key, order, F.min, F.min_by)


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key, with all its columns."""
    return _pick(rows, key, order, F.max, F.max_by)


def resolve_duplicate_keys(
    rows: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    filter_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``deduplicate`` to choose among each key's rows, keeping only ``filter_keys`` if given.

    Unique keys need no deduplication, so for a large table the keys are counted first and little
    more than the rows with duplicate keys is shuffled. Both DataFrames are read several times.
    """

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        return (
            deduplicate(df)
            if filter_keys is None
            else lookup(deduplicate(df), filter_keys, key, "left_semi")
        )

    if fits_broadcast(rows):
        return deduplicate_and_filter(rows)
    if filter_keys is None:
        keys_to_resolve = rows.groupBy(*key).count().filter("count > 1")
    else:
        rows = bloom_filter_rows(rows, filter_keys, key)
        key_flags = (
            filter_keys.select(*key).distinct().withColumn("_wanted", F.lit(True))
        )
        keys_to_resolve = rows.groupBy(*key).count().join(key_flags, list(key), "left")
        keys_to_resolve = keys_to_resolve.filter("count > 1 OR _wanted IS NULL")
    unique_rows, rows_to_resolve = split_by_bloom_filter(rows, keys_to_resolve, key)
    return deduplicate_and_filter(rows_to_resolve).unionByName(unique_rows)


def _pick(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    agg_by_func: Callable,
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    value_cols = [name for name in dtypes if name not in (*key, *order)]
    grouped = rows.groupBy(*key)
    if len(order) == 1 and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in (*order, *value_cols)
    ):
        # Fixed-width buffers allow hash aggregation, twice as fast as the sort a struct requires.
        deduplicated = grouped.agg(
            agg_func(*order), *[agg_by_func(name, *order) for name in value_cols]
        )
        return deduplicated.toDF(*key, *order, *value_cols).select(*dtypes)
    deduplicated = grouped.agg(
        agg_func(F.expr(f"struct({', '.join([*order, *value_cols])})")).alias("_row")
    )
    return deduplicated.selectExpr(
        *[name if name in key else f"_row.{name}" for name in dtypes]
    )
