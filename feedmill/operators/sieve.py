"""Bloom filters that drop rows with no join match during the scan, before any shuffle.

A key set that is too large to broadcast still fits in a Bloom filter, at two bytes per key. This is
a blocked Bloom filter: a key's hash selects one 64-bit word and four bits within it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.sizing import fits_broadcast
from feedmill.sources.scratch import stage_with_count

KEYS_PER_WORD = 4

# Caps the filter sent to every task at 32 MB. Additional keys only raise the false positive rate.
MAX_WORDS = 1 << 22


def bloom_filter_rows(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that match ``keys``, with a false positive rate of about 0.5%.

    A DataFrame small enough to broadcast is not worth filtering and is returned unchanged.
    """
    if fits_broadcast(df):
        return df
    keys, key_count = stage_with_count(keys.select(*on).distinct(), "wanted-keys")
    return df.filter(might_match_keys(keys, on, key_count))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches for the distinct ``keys``.

    Operations that affect only these keys need to shuffle only the second DataFrame.
    """
    keys, key_count = stage_with_count(keys.select(*on), "parting-keys")
    if not key_count:
        return df, df.limit(0)
    might_match = might_match_keys(keys, on, key_count)
    return df.filter(~might_match), df.filter(might_match)


def might_match_keys(keys: DataFrame, on: Sequence[str], key_count: int) -> Column:
    """Build a Bloom filter predicate for whether a row's ``on`` columns might match ``keys``.

    The filter is sized for ``key_count`` keys. Column types must be the same on both sides.
    """
    num_words = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod({hash_sql} >> 24, {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"(1L << int({hash_sql} >> {shift} & 63))" for shift in range(0, 24, 6)
        )
    )
    bloom_filter = (
        keys.select(word_index.alias("word"), bitmask.alias("bits"))
        .union(keys.sparkSession.range(num_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return (
        F.get(bloom_filter.scalar(), word_index.cast("int")).bitwiseAND(bitmask)
        == bitmask
    )
