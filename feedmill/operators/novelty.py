"""Deduplicate a batch by key against a much larger stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmill.operators.sieve import might_match_keys, split_by_bloom_filter
from feedmill.operators.sizing import fits_broadcast
from feedmill.sources.scratch import staged


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to a superset of the rows whose key appears in ``batch``.

    The filter is applied during the scan, so a load does not shuffle the whole history. ``batch``
    is read several times, so it should be derived from staged or persisted data.
    """
    if fits_broadcast(stored):
        return stored
    batch_keys = batch.select(*key_cols)
    if fits_broadcast(batch):
        return stored.join(batch_keys, list(key_cols), "left_semi")
    return stored.filter(might_match_keys(batch_keys, key_cols, batch_keys.count()))


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``batch`` rows whose key is not in ``stored``. Assumes few batch rows per key."""
    existing_keys = prefilter_by_batch_keys(
        stored.select(*key_cols), batch, key_cols
    ).distinct()
    return batch.join(existing_keys, list(key_cols), "left_anti")


def recheck_new_rows(
    batch: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Like ``filter_new_rows``, but minimises shuffling for rows recently found to be new."""
    if (
        fits_broadcast(batch)
        or batch.select(*key_cols).dtypes != stored.select(*key_cols).dtypes
    ):
        return filter_new_rows(batch, stored, key_cols)
    existing_keys = staged(
        prefilter_by_batch_keys(stored.select(*key_cols), batch, key_cols).distinct(),
        "known-keys",
    )
    new_rows, possible_duplicates = split_by_bloom_filter(
        batch, existing_keys, key_cols
    )
    return possible_duplicates.join(
        existing_keys, list(key_cols), "left_anti"
    ).unionByName(new_rows)
