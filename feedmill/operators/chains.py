"""Walking linked lists that are stored as rows, in a number of jobs logarithmic in their length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.sources.scratch import stage_with_count

# Groups of up to this many nodes are walked inside one row; larger ones by pointer doubling.
SHORT_CHAIN = 1024


def find_reachable_nodes(
    links: DataFrame, group: Sequence[str], start: int
) -> DataFrame:
    """The group and ``node`` of every row met when following ``next`` from node ``start``.

    ``links`` has one row per group and ``node`` and is read several times, so stage it. ``next``
    may be null, name no node, or lead back to an earlier one.
    """
    links = links.select(*group, "node", "next")
    sizes = links.groupBy(*group).count()
    long_groups, long_count = stage_with_count(
        sizes.filter(F.col("count") > SHORT_CHAIN).select(*group), "long-chains"
    )
    if not long_count:
        return _traverse_in_row(links, group, start)
    short = _traverse_in_row(
        lookup(links, long_groups, group, "left_anti"), group, start
    )
    return short.unionByName(
        _traverse_by_pointer_doubling(
            lookup(links, long_groups, group, "left_semi"), group, start
        )
    )


def _traverse_in_row(links: DataFrame, group: Sequence[str], start: int) -> DataFrame:
    following = F.col("following")
    chains = links.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("node", "next"))).alias("following")
    )

    def step(path: Column, _: Column) -> Column:
        wanted = F.try_element_at(following, F.element_at(path, -1))
        is_new = F.map_contains_key(following, wanted) & ~F.array_contains(path, wanted)
        return F.when(is_new, F.concat(path, F.array(wanted))).otherwise(path)

    origin = F.array(F.lit(start)).cast("array<bigint>")
    path = F.aggregate(F.map_keys(following), origin, step)
    started = chains.filter(F.map_contains_key(following, F.lit(start).cast("bigint")))
    return started.select(*group, F.explode(path).alias("node"))


def _traverse_by_pointer_doubling(
    links: DataFrame, group: Sequence[str], start: int
) -> DataFrame:
    """After k steps ``next`` points 2**k nodes ahead and the first 2**k nodes are ``reached``."""
    key = [*group, "node"]
    state, reached = stage_with_count(
        links.withColumn("reached", F.col("node") == start),
        "chain-jumps",
        where="reached",
    )
    reached_before = 0
    while reached > reached_before:
        reached_before = reached
        landings = state.filter("reached").selectExpr(
            *group, "next AS node", "true AS landed"
        )
        onward = state.selectExpr(*group, "node AS next", "next AS beyond")
        jumped = (
            lookup(state, onward, [*group, "next"], "left")
            .join(landings.distinct(), key, "left")
            .selectExpr(
                *key, "beyond AS next", "reached OR landed IS NOT NULL AS reached"
            )
        )
        state, reached = stage_with_count(jumped, "chain-jumps", where="reached")
    return state.filter("reached").select(*key)
