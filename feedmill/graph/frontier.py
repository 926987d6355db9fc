"""Reachability from leaderboard leaders in the follow graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.edges import FOLLOWS
from feedmill.graph.links import build_follow_links
from feedmill.operators.lookup import estimate_key_counts, lookup
from feedmill.plans.parameters import BoardPeriod
from feedmill.sources.scratch import staged, stage_with_count
from feedmill.store.current import get_current_ranks

# On long paths, BFS levels are compacted periodically to keep each iteration's query plan small.
MAX_LEVEL_TABLES = 16


def compute_hop_distances(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Run an exhaustive multi-source breadth-first search from each ``account_id`` in ``origins``.

    Return each reachable account with its ``hops`` and the smallest ``origin`` at that distance.
    """
    links = staged(links, "links")
    out_degrees = estimate_key_counts(links, ["follower"], "followed")
    initial_frontier = origins.selectExpr(
        "account_id", "0 AS hops", "account_id AS origin"
    ).distinct()
    frontier, frontier_size = stage_with_count(initial_frontier, "frontier")
    levels = [frontier]
    while frontier_size:
        if len(levels) == MAX_LEVEL_TABLES:
            levels = [staged(reduce(DataFrame.union, levels), "reached")]
        followers = frontier.withColumnRenamed("account_id", "follower")
        neighbours = (
            lookup(links, followers, ["follower"], sizes=out_degrees)
            .groupBy(F.col("followed").alias("account_id"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin"))
        )
        unvisited = neighbours.join(
            reduce(DataFrame.union, levels), "account_id", "left_anti"
        )
        frontier, frontier_size = stage_with_count(unvisited, "frontier")
        levels.append(frontier)
    return reduce(DataFrame.union, levels)


def compute_leader_reach(
    edges: DataFrame, ranks: DataFrame, period: BoardPeriod
) -> DataFrame:
    """Return accounts reachable from a period's leaders, flagging those with collected follows."""
    leaders = (
        get_current_ranks(ranks.filter(period.matches()), "curr_rank")
        .filter("curr_rank = 1")
        .selectExpr("uid AS account_id")
    )
    collected_accounts = (
        edges.filter(F.col("friendship") == FOLLOWS)
        .selectExpr("uid AS account_id", "true AS owns_list")
        .distinct()
    )
    return (
        compute_hop_distances(build_follow_links(edges), leaders)
        .join(collected_accounts, "account_id", "left")
        .selectExpr(
            "account_id",
            "hops",
            "origin AS nearest_leader",
            "owns_list IS NOT NULL AS collected",
        )
    )
