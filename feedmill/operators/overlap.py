"""Set similarity joins that avoid an all-pairs comparison.

Sets are given as distinct rows of ``owner`` and ``member``. Both joins use prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): with members sorted by ascending frequency, two sets with
enough overlap must share one of their rarer members. The most frequent members, which would pair
nearly all sets, then generate no candidates, and the results are still exact.

Each output pair is a row of ``owner_a`` < ``owner_b``, ``size_a``, ``size_b`` and ``shared``.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import (
    MAX_SALT_BUCKETS,
    explode_salts,
    assign_salt,
    lookup,
)
from feedmill.operators.ordering import slice_by_range, with_running_total
from feedmill.sources.scratch import staged, stage_with_count

# The self-join on a skewed member is split into square tiles of about this many rows per side.
TILE_ROWS = 512

# Extend the prefix and its required overlap by one per this many members (Wang, Li and Feng,
# 2012). This prunes large sets that overlap by chance before they are compared.
PREFIX_EXTENSION = 10


def find_overlapping_pairs(
    memberships: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs of sets that share at least two members, per ``within`` group.

    Each set's most frequent member is excluded from the self-join and added back with one lookup
    per pair. ``memberships`` is read several times, so callers should stage it.
    """
    owner_key = [*within, "owner"]
    member_key = [*within, "member"]
    # A member that appears in only one set affects only that set's size.
    common_members = staged(
        _with_frequency(memberships, member_key, at_least=2), "common-members"
    )
    sort_key = F.struct("frequency", "member")
    top_members = common_members.groupBy(*owner_key).agg(
        F.max(sort_key).alias("top"), F.count("*").alias("count")
    )
    probes = lookup(
        common_members, top_members.drop("count"), owner_key, sizes=top_members
    ).filter(sort_key != F.col("top"))

    # The greater of the two top members sorts after every member of the other set, so only the
    # lesser can be shared.
    candidates = staged(
        _generate_candidate_pairs(probes, member_key, ["owner", "top"])
        .filter("a.owner < b.owner")
        .selectExpr(
            *within,
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "least(a.top, b.top).member AS member",
            "if(a.top <= b.top, b.owner, a.owner) AS owner",
        )
        .groupBy(*member_key, "owner", "owner_a", "owner_b")
        .agg(F.count("*").alias("met")),
        "candidates",
    )
    membership_flags = common_members.selectExpr(*owner_key, "member", "1 AS also")
    pairs = (
        lookup(candidates, membership_flags, [*owner_key, "member"], "left")
        .selectExpr(*within, "owner_a", "owner_b", "met + coalesce(also, 0) AS shared")
        .filter("shared >= 2")
    )
    set_sizes = memberships.groupBy(*owner_key).count()
    for side in "ab":
        join_key = [*within, f"owner_{side}"]
        pairs = lookup(
            pairs,
            set_sizes.toDF(*join_key, f"size_{side}"),
            join_key,
            sizes=candidates.groupBy(*join_key).count(),
        )
    return pairs.select("owner_a", "owner_b", "size_a", "size_b", "shared")


def find_similar_pairs(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return all pairs of sets of size >= ``min_size`` with Jaccard similarity >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    order_cols = ["frequency", "member"]
    size = F.col("size")
    sliced = slice_by_range(
        _with_frequency(memberships, ["member"]), ["owner"], order_cols
    )
    ranked = staged(
        with_running_total(sliced, ["owner"], order_cols, F.lit(1))
        .selectExpr("owner", *order_cols, "running AS position", "total AS size")
        .filter((size >= min_size) & (F.col("frequency") > 1)),
        "ranked-members",
    )

    # Minimum overlap a similar pair needs when this set is the larger or the smaller of the two.
    min_overlap_as_larger = _ceil_fraction(size, threshold)
    min_overlap_as_smaller = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    extension = F.least(F.floor(size / PREFIX_EXTENSION), min_overlap_as_larger - 1)
    remaining = size - F.col("position") + 1 + extension
    probes = ranked.filter(remaining >= min_overlap_as_larger).withColumns(
        {"extra": extension, "leads": remaining >= min_overlap_as_smaller}
    )
    candidates = (
        _generate_candidate_pairs(
            probes, ["member"], ["size", "owner", "extra"], left_side=F.col("leads")
        )
        .filter(F.col("a") < F.col("b"))
        .filter(F.col("a.size") >= _ceil_fraction(F.col("b.size"), threshold))
        .groupBy("a.owner", "b.owner", "a.size", "b.size")
        .agg(F.count("*") > F.min("a.extra"))
        .toDF("owner_a", "owner_b", "size_a", "size_b", "promising")
        .filter("promising")
        .drop("promising")
    )
    pairs = count_shared_members(
        staged(candidates, "candidates"), ranked.select("owner", "member")
    )
    return pairs.filter(F.col("shared") >= _ceil_fraction(_union_size(), threshold))


def count_shared_members(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute ``shared`` for distinct candidate pairs, given in either order; drop disjoint pairs.

    Only the smaller set of each pair is expanded, and its members are looked up in the larger set.
    """
    ordered_pairs = candidates.selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "if(owner_a < owner_b, size_a, size_b) AS size_a",
        "if(owner_a < owner_b, size_b, size_a) AS size_b",
    )
    smaller_sets = ordered_pairs.withColumn(
        "owner", F.expr("if(size_a <= size_b, owner_a, owner_b)")
    )
    probes = lookup(memberships, smaller_sets, ["owner"]).withColumn(
        "owner", F.expr("if(size_a <= size_b, owner_b, owner_a)")
    )
    matches = lookup(probes, memberships, ["owner", "member"], "left_semi")
    return matches.groupBy(*ordered_pairs.columns).agg(F.count("*").alias("shared"))


def jaccard() -> Column:
    """Return a pair's Jaccard similarity: intersection size divided by union size."""
    return F.col("shared") / _union_size()


def _union_size() -> Column:
    return F.col("size_a") + F.col("size_b") - F.col("shared")


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _with_frequency(
    memberships: DataFrame, member_key: list[str], at_least: int = 1
) -> DataFrame:
    counts = memberships.groupBy(*member_key).count().filter(F.col("count") >= at_least)
    return lookup(
        memberships,
        counts.withColumnRenamed("count", "frequency"),
        member_key,
        sizes=counts,
    )


def _generate_candidate_pairs(
    probes: DataFrame,
    member_key: list[str],
    payload_cols: list[str],
    left_side: Column | None = None,
) -> DataFrame:
    """Self-join probes on ``member_key`` as structs ``a`` and ``b``; ``left_side`` filters ``a``.

    Members that are still skewed after prefix filtering are salted to spread their pairs over tiles.
    """
    probes = staged(probes, "probes")
    left_probes = probes if left_side is None else probes.filter(left_side)
    num_tiles = F.least(F.ceil(F.count("*") / TILE_ROWS), F.lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )
    skewed_members, skewed_count = stage_with_count(
        probes.filter(F.col("frequency") > TILE_ROWS)
        .groupBy(*member_key)
        .agg(num_tiles.alias("tiles"))
        .filter("tiles > 1"),
        "crowded-members",
    )

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        payload = F.struct(*payload_cols).alias(side)
        if not skewed_count:
            return df.select(*member_key, payload)
        num_buckets = F.coalesce("tiles", F.lit(1))
        return lookup(df, skewed_members, member_key, "left").select(
            *member_key,
            assign_salt(["owner"], num_buckets).alias(f"tile_{side}"),
            explode_salts(num_buckets).alias(f"tile_{other_side}"),
            payload,
        )

    join_key = [*member_key, "tile_a", "tile_b"] if skewed_count else member_key
    return build_join_side(left_probes, "a", "b").join(
        build_join_side(probes, "b", "a"), join_key
    )
