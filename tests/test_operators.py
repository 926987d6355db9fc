"""Test that skew-safe operators match their naive equivalents and split hot keys."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedmill.operators import ordering, quantiles
from feedmill.operators.chains import find_reachable_nodes
from feedmill.operators.lookup import estimate_key_counts, lookup
from feedmill.operators.novelty import prefilter_by_batch_keys, filter_new_rows
from feedmill.operators.overlap import find_overlapping_pairs, find_similar_pairs
from feedmill.operators.picking import earliest, latest
from feedmill.operators.sizing import get_conf_bytes
from tests.support import make_df, sort_rows, collect_sorted, settings

NO_COALESCE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 60,000 rows, half of which have key 0."""
    with settings(spark, NO_COALESCE_SETTINGS):
        yield spark.range(60_000).selectExpr(
            "id", "if(id % 2 = 0, 0, id % 1000) AS key"
        )


def get_max_partition_share(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def generate_grouped_values(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.choice([0, 0, 0, 1, 2, i]), rng.randint(-20, 60)) for i in range(300)]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_latest_and_earliest_return_whole_row_including_nulls(spark, kind):
    value = 5 if kind == "bigint" else "five"
    df = make_df(
        spark,
        f"key int, value {kind}, at int",
        [(1, value, 1), (1, None, 2), (1, None, 2)],
    )
    assert collect_sorted(latest(df, ["key"], ["at"])) == [(1, None, 2)]
    assert collect_sorted(earliest(df, ["key"], ["at"])) == [(1, value, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, huge, how):
    keys = [1] * 30 + [2] * 9 + [None] * 8 + [3, 4]
    df = make_df(
        spark, "key int, id int", [(key, i % 40) for i, key in enumerate(keys)] * 2
    )
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (9, "e")],
    )
    assert collect_sorted(lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="join type"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("estimate", [False, True])
def test_lookup_splits_a_hot_key(skewed, estimate):
    key_counts = estimate_key_counts(skewed, ["key"], "id") if estimate else None
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    assert (
        get_max_partition_share(skewed.join(lookup_df, "key"), F.spark_partition_id())
        > 0.5
    )
    assert (
        get_max_partition_share(
            lookup(skewed, lookup_df, ["key"], sizes=key_counts), F.spark_partition_id()
        )
        < 0.25
    )


@pytest.mark.parametrize(("threshold", "rows_shuffled"), [("1000", 2), ("-1", 50)])
def test_batch_keys_prefilter_stored_table_with_or_without_broadcast(
    spark, threshold, rows_shuffled
):
    stored_df = spark.range(5000)
    batch_df = spark.range(4998, 5002)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            prefilter_by_batch_keys(stored_df, batch_df, ["id"]).count()
            <= rows_shuffled
        )
        assert collect_sorted(filter_new_rows(batch_df, stored_df, ["id"])) == [
            (5000,),
            (5001,),
        ]


def test_slice_by_range_splits_a_hot_key(skewed):
    sliced_df = ordering.slice_by_range(skewed, ["key"], ["id"])
    assert get_max_partition_share(sliced_df, F.col(ordering.SLICE_COLUMN)) < 0.2


def test_row_numbers_and_lag_are_correct_across_slices(spark, huge):
    pairs = sorted(set(generate_grouped_values(1)))
    df = make_df(spark, "key int, value bigint", pairs)
    expected_numbers, expected_lags = [], []
    for key, group in itertools.groupby(pairs, lambda pair: pair[0]):
        values = [value for _, value in group]
        expected_numbers += [
            (key, value, row_number) for row_number, value in enumerate(values, 1)
        ]
        expected_lags += [
            (key, value, previous) for previous, value in zip([None, *values], values)
        ]

    assert (
        collect_sorted(ordering.numbered(df, ["key"], ["value"], "place"))
        == expected_numbers
    )
    for sliced_df in (
        ordering.slice_by_range(df, ["key"], ["value"]),
        ordering.slice_by_value(df, "value"),
    ):
        lagged_df = ordering.with_lag(sliced_df, ["key"], ["value"], F.col("value"))
        assert collect_sorted(lagged_df, "key", "value", "previous") == expected_lags


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_top_n_per_group_handles_small_and_large_limits(skewed, count):
    top_df = ordering.top_n_per_group(skewed, ["key"], ["id"], count, "place").filter(
        "key = 0"
    )
    assert collect_sorted(top_df, "id", "place") == [
        (2 * i, i + 1) for i in range(count)
    ]


def test_quantiles_are_exact(spark, huge):
    pairs = generate_grouped_values(2)
    values_by_key = defaultdict(list)
    for key, value in sorted(pairs):
        values_by_key[key].append(value)
    df = make_df(spark, "key int, value bigint", [*pairs, (0, None), (-5, None)])
    result_df = (
        quantiles.cumulative_distribution(df, ["key"], F.col("value"))
        .groupBy("key")
        .agg(quantiles.median(), quantiles.percentile(90))
    )
    assert collect_sorted(result_df) == [
        (
            key,
            statistics.median(values),
            values[math.ceil(len(values) * Fraction(9, 10)) - 1],
        )
        for key, values in values_by_key.items()
    ]


@pytest.mark.parametrize("by_doubling", [False, True])
def test_find_reachable_nodes_traverses_entire_chain(request, spark, by_doubling):
    if by_doubling:
        request.getfixturevalue("huge")
    rng = random.Random(3)
    chains = {
        chain_id: {
            node: rng.choice([None, *range(12)]) for node in rng.sample(range(12), 10)
        }
        for chain_id in range(25)
    }
    chains |= {25: {node: node + 1 for node in range(40)}, 26: {0: 0}, 27: {0: 1, 1: 0}}
    expected = set()
    for chain_id, successors in chains.items():
        node = 0
        while node in successors and (chain_id, node) not in expected:
            expected.add((chain_id, node))
            node = successors[node]
    edges = [
        (chain_id, *edge)
        for chain_id, successors in chains.items()
        for edge in successors.items()
    ]
    reachable_df = find_reachable_nodes(
        make_df(spark, "chain int, node bigint, next bigint", edges), ["chain"], 0
    )
    assert collect_sorted(reachable_df) == sorted(expected)


@pytest.fixture
def sets(spark):
    """Return memberships and pairwise overlaps for near-duplicate sets, all containing member 0."""
    rng = random.Random(4)
    base_sets = [
        rng.sample(range(1, 150), size) for size in (1, 4, 5, 6, 9, 12, 25, 60)
    ]
    members = {
        owner: {
            0,
            *(member for member in rng.choice(base_sets) if rng.random() < 0.8),
            200 + owner // 2,
        }
        for owner in range(60)
    }
    pairs = [
        (a, b, len(members[a]), len(members[b]), len(members[a] & members[b]))
        for a, b in itertools.combinations(members, 2)
    ]
    rows = [
        (owner, member)
        for owner, member_set in members.items()
        for member in member_set
    ]
    return make_df(spark, "owner bigint, member bigint", rows), pairs


def test_overlapping_pairs_match_brute_force(huge, sets):
    memberships_df, pairs = sets
    assert collect_sorted(find_overlapping_pairs(memberships_df)) == [
        pair for pair in pairs if pair[4] >= 2
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(1, 2), Fraction(4, 5)])
def test_similar_pairs_match_brute_force(huge, sets, threshold):
    memberships_df, pairs = sets
    expected = [
        (a, b, size_a, size_b, overlap)
        for a, b, size_a, size_b, overlap in pairs
        if min(size_a, size_b) >= 5
        and Fraction(overlap, size_a + size_b - overlap) >= threshold
    ]
    assert expected
    assert collect_sorted(
        find_similar_pairs(memberships_df, threshold, 5)
    ) == sort_rows(expected)


def test_member_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """A naive self-join of these sets would produce over a billion rows."""
    memberships_df = spark.range(50_000).selectExpr(
        "id AS owner",
        "explode(array(-1, 4 * id, 4 * id + 1, 4 * id + 2, 4 * id + 3)) AS member",
    )
    assert find_overlapping_pairs(memberships_df).isEmpty()
    assert find_similar_pairs(memberships_df, Fraction(1, 2), 5).isEmpty()


@pytest.mark.parametrize(
    ("given", "size"), [("-1", -1), ("12b", 12), ("10MB", 10 << 20), ("1g", 1 << 30)]
)
def test_get_conf_bytes_parses_size_strings(spark, given, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": given}):
        assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size
