"""An equi-join that salts the hot keys of its large side.

Adaptive execution only splits a skewed join when both sides come straight from a shuffle. Here the
small side is usually an aggregate on the join key, so hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.sizing import fits_broadcast
from feedmill.schemas import CAPTURE_BODY_COLUMNS

ROWS_PER_LANE = 2000
MAX_SALT_BUCKETS = 16384

# Caps the broadcast list of hot keys. Any key beyond the cap is joined unsalted, and holds less
# than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096

# Row counts per key are estimated by sampling one in this many rows.
PROBE_ONE_IN = 32

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-resistant ``rows.join(table, on, how)``, for a ``table`` with few rows per key.

    Rows with a hot key are salted by content hash, which is deterministic across task retries, and
    the table's rows for that key are replicated to each salt bucket. Duplicate rows get the same
    salt, so keep an id column in ``rows`` or aggregate duplicates first. Salting is skipped when
    either side is small enough to broadcast.

    Hot keys are detected by counting ``rows``. If a cheaper estimate is available, pass it as
    ``sizes``, with the join key and an estimated ``count``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
    on = list(on)
    if fits_broadcast(table) or fits_broadcast(rows):
        return rows.join(table, on, how)

    if how in ("inner", "left_semi"):
        # Spark infers this filter for the join. The count needs it too, to reuse the same shuffles.
        rows = rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in on))
    hot_keys = F.broadcast(
        _find_hot_keys(rows.groupBy(*on).count() if sizes is None else sizes, on)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Null keys never match, but outer and anti joins would still shuffle them to one partition.
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in on))
    # A capture's other columns identify it, so skip the cost of hashing its body.
    hash_cols = [name for name in rows.columns if name not in CAPTURE_BODY_COLUMNS]
    salt = assign_salt(
        hash_cols, F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(num_salts)
    )
    salted = rows.join(hot_keys, on, "left").withColumn("_lane", salt).drop("_lanes")
    replicated = (
        table.join(hot_keys, on, "left")
        .withColumn("_lane", explode_salts(num_salts))
        .drop("_lanes")
    )
    return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def estimate_key_counts(rows: DataFrame, on: Sequence[str], row_id: str) -> DataFrame:
    """Estimate the ``sizes`` argument of ``lookup`` by sampling rows on a hash of ``row_id``.

    The estimate only affects partitioning, never the join result.
    """
    sampled = rows.filter(f"pmod(xxhash64({row_id}), {PROBE_ONE_IN}) = 0")
    return sampled.groupBy(*on).agg(F.expr(f"count(*) * {PROBE_ONE_IN} AS count"))


def salt_bucket_count(row_count: Column) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    num_salts = F.greatest(F.ceil(row_count / ROWS_PER_LANE), F.lit(1))
    return F.least(num_salts, F.lit(MAX_SALT_BUCKETS)).cast("int")


def assign_salt(columns: Sequence[str], num_salts: Column) -> Column:
    """Hash ``columns`` to a salt bucket, for the salted side of a join."""
    return F.pmod(F.xxhash64(*columns), num_salts).cast("int")


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt bucket, for the replicated side of a join."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _find_hot_keys(sizes: DataFrame, on: list[str]) -> DataFrame:
    return (
        sizes.filter(F.col("count") > ROWS_PER_LANE)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*on, salt_bucket_count(F.col("count")).alias("_lanes"))
    )
