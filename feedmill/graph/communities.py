"""Community detection using the Louvain method (Blondel et al., 2008).

In each *sweep*, nodes move to the neighbouring community with the highest modularity gain. Once the
gain falls below the tolerance, the communities become the nodes of a coarser graph and the next
*level* begins. The algorithm stops at a level with no significant gain. Unlike label propagation,
modularity optimisation prevents a high-degree node from collapsing the graph into one community.

A level takes dozens of sweeps, so its edges are partitioned once and persisted. A sweep sends each
node's community label only to the partitions that have an edge to that node, packed and without the
node id. It emits a separate row only for a node with a proposed move.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from operator import methodcaller
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedmill.graph import sweeps
from feedmill.graph.links import symmetrize_links
from feedmill.graph.parcels import exchange_messages, map_graph_partitions
from feedmill.graph.sweeps import Neighbourhood
from feedmill.operators.lookup import lookup
from feedmill.sources.scratch import staged, stage_with_count

# A level has converged when the total modularity gain of all nodes' best moves is below this.
TOLERANCE = 5e-3

# If all nodes moved at once, neighbours would swap communities indefinitely. Eligible nodes are
# sampled by hash, and the rate is reduced after a sweep in which conflicting moves yield no gain.
MOVE_PERCENT = 70
MIN_MOVE_PERCENT = 15

# Use one partition per core, provided the number of edges per partition stays in this range.
LEAST_PART_TIES, MOST_PART_TIES = 5_000, 2_000_000

# Edges are partitioned by node. A node whose degree exceeds this threshold is a *hub*, and its
# edges are partitioned by neighbour instead.
HUB_DEGREE = 100_000

# Each row holds either a partition's packed ``labels`` or a node's proposed move.
_ASSIGNMENT_SCHEMA = (
    "part int, labels binary, node bigint, prefers bigint, fit double, gain double"
)
_HUB_CANDIDATE_SCHEMA = "node bigint, degree bigint, community bigint, volume bigint, is_own boolean, weight bigint"
_EDGE_SCHEMA = "node bigint, degree bigint, neighbour bigint, weight bigint"


class _Level(NamedTuple):
    """A graph's edges (``ties``) and node-to-partition ``routes``, with one row per partition."""

    ties: DataFrame
    routes: DataFrame
    parts: int
    has_hubs: bool


class _CommunityAssignment(NamedTuple):
    """Community labels and proposed moves, with the modularity gain achieved and still available."""

    nodes: DataFrame
    reached: float
    in_reach: float


def communities(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return one row per linked ``node`` with its ``community``. The result is deterministic."""
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    edges, total_weight = stage_with_count(symmetrize_links(links), "ties")
    graph, num_edges = stage_with_count(_build_initial_graph(edges), "level")
    level_assignments: list[DataFrame] = []
    while True:
        with _partition_graph(graph, num_edges) as level:
            if (assignments := _optimize_level(level, total_weight, tolerance)) is None:
                break
            level_assignments.append(
                staged(_get_memberships(level, assignments), "placement")
            )
            graph, num_edges = stage_with_count(
                _coarsen_graph(level, assignments), "level"
            )

    result = graph.filter("node = neighbour").selectExpr("node", "node AS community")
    for assignments in reversed(level_assignments):
        members = assignments.selectExpr("node", "community AS part")
        result = lookup(members, result.toDF("part", "community"), ["part"]).drop(
            "part"
        )
    return result


def compare_communities_to_fields(
    assignments: DataFrame, fields: DataFrame
) -> DataFrame:
    """Summarise each account's community and its overlap with a leaderboard field.

    ``community_id`` is the community's smallest account id. ``main_field`` is the most common field
    among its ranked members, and ``main_field_share`` is the fraction of them in that field.
    """
    members = staged(
        assignments.join(fields.toDF("node", "field_name"), "node", "left"), "members"
    )
    member_count = F.col("count")
    main_field = F.min(
        F.when(
            F.isnotnull("field_name"),
            F.struct(-member_count, "field_name", member_count),
        )
    )
    ranked_count = F.sum(F.when(F.isnotnull("field_name"), member_count))
    summaries = (
        members.groupBy("community", "field_name")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("count"))
        .groupBy("community")
        .agg(
            F.min("smallest").alias("community_id"),
            F.sum(member_count).alias("community_size"),
            main_field["field_name"].alias("main_field"),
            (main_field["count"] / ranked_count).alias("main_field_share"),
        )
    )
    return lookup(members, summaries, ["community"]).selectExpr(
        "node AS account_id", "field_name", *summaries.columns[1:]
    )


def _build_initial_graph(ties: DataFrame) -> DataFrame:
    """Build an edge list with columns ``node``, ``degree``, ``neighbour`` and ``weight``.

    Each node also gets a zero-weight self-loop, so its current community is always a candidate.
    """
    degrees = ties.groupBy("node").count()
    return (
        lookup(ties, degrees, ["node"], sizes=degrees)
        .selectExpr("node", "count AS degree", "neighbour", "1L AS weight")
        .union(degrees.selectExpr("node", "count", "node", "0L"))
    )


@contextmanager
def _partition_graph(graph: DataFrame, size: int) -> Iterator[_Level]:
    """Partition a staged graph of ``size`` edges and persist it until the context exits."""
    spark = graph.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, size // LEAST_PART_TIES)
    # Use at least two partitions: Spark would reshuffle a single partition for every join.
    parts = max(parallelism, size // MOST_PART_TIES + 1, 2)
    partition_id = _get_partition_id(
        f"if(degree > {HUB_DEGREE}, neighbour, node)", parts
    )
    packed_edges = (
        graph.dropna()
        .withColumn("part", partition_id)
        .repartitionById(parts, "part")
        .withColumns(
            {
                "home": _get_partition_id("node", parts),
                "neighbour_home": _get_partition_id("neighbour", parts),
            }
        )
        .groupBy("part")
        .applyInArrow(sweeps.pack_ties, "part int, ties array<binary>")
        .repartitionById(parts, "part")
    )
    routes = exchange_messages(sweeps.ask_for_labels, parts, packed_edges)
    try:
        # Spark only uses a persisted DataFrame's partitioning once it has been materialised.
        packed_edges.persist().count()
        routes.persist().count()
        yield _Level(
            packed_edges,
            routes,
            parts,
            not graph.filter(f"degree > {HUB_DEGREE}").isEmpty(),
        )
    finally:
        routes.unpersist()
        packed_edges.unpersist()


def _get_partition_id(node: str, parts: int) -> Column:
    return F.expr(f"pmod(hash({node}), {parts})")


def _group_assignments_by_partition(level: _Level, assignments: DataFrame) -> DataFrame:
    """Collect each partition's labels and pending moves into a list."""
    partition_id = F.coalesce("part", _get_partition_id("node", level.parts)).alias(
        "part"
    )
    return (
        assignments.select(partition_id, "labels", "node", "prefers")
        .repartitionById(level.parts, "part")
        .groupBy("part")
        .agg(F.expr("collect_list(struct(labels, node, prefers))"))
    )


def _build_neighbourhood_mapper(
    level: _Level, assignments: DataFrame
) -> Callable[[Callable, str], DataFrame]:
    """Apply pending moves and return a function that maps over each partition's ``Neighbourhood``."""
    parts = level.parts
    node_inputs = (level.routes, _group_assignments_by_partition(level, assignments))
    labels = exchange_messages(sweeps.send_labels, parts, *node_inputs)
    volume_requests = exchange_messages(
        partial(sweeps.ask_for_volumes, parts), parts, *node_inputs
    )
    inputs = (
        level.ties,
        labels,
        exchange_messages(sweeps.send_volumes, parts, volume_requests),
    )

    def map_neighbourhoods(func: Callable, schema: str) -> DataFrame:
        return map_graph_partitions(
            lambda *args: func(Neighbourhood(parts, *args)), schema, *inputs
        )

    return map_neighbourhoods


def _optimize_level(
    level: _Level, total_weight: int, tolerance: float
) -> DataFrame | None:
    """Run sweeps on one level until it converges. Return None if it had already converged."""
    singletons = map_graph_partitions(sweeps.alone, _ASSIGNMENT_SCHEMA, level.routes)
    best = _evaluate_assignment(level, singletons, total_weight)
    move_percent = MOVE_PERCENT
    for sweep in count():
        if best.in_reach < tolerance:
            return best.nodes.filter("node IS NULL") if sweep else None
        is_sampled = f"pmod(xxhash64(node, 'sweep {sweep}'), 100) < {move_percent}"
        candidate = _evaluate_assignment(
            level, best.nodes.filter(f"node IS NULL OR {is_sampled}"), total_weight
        )
        if candidate.reached > best.reached:
            best = candidate
        else:
            move_percent = max(move_percent * 2 // 3, MIN_MOVE_PERCENT)


def _evaluate_assignment(
    level: _Level, assignments: DataFrame, total_weight: int
) -> _CommunityAssignment:
    """Score an assignment and propose the next moves.

    Modularity is measured relative to the level's initial singleton communities.
    """
    map_neighbourhoods = _build_neighbourhood_mapper(level, assignments)
    nodes = map_neighbourhoods(
        methodcaller("moves", HUB_DEGREE, total_weight), _ASSIGNMENT_SCHEMA
    )
    if level.has_hubs:
        hub_candidates = map_neighbourhoods(
            methodcaller("hub_choices", HUB_DEGREE), _HUB_CANDIDATE_SCHEMA
        )
        nodes = nodes.unionByName(
            _select_hub_moves(hub_candidates, total_weight), allowMissingColumns=True
        )
    metrics = Observation()
    nodes = nodes.observe(
        metrics, F.expr("sum(fit) AS now"), F.expr("2 * sum(gain) AS more")
    )
    nodes = staged(nodes.drop("fit", "gain"), "sweep")
    return _CommunityAssignment(
        nodes, *(round(metrics.get[name] or 0, 10) for name in ("now", "more"))
    )


def _select_hub_moves(choices: DataFrame, total_weight: int) -> DataFrame:
    """Sum each hub's candidate weights across partitions and select its best move as for any node."""
    is_own, degree = F.col("is_own"), F.col("degree")
    volume_without_node = F.col("volume") - F.when(is_own, degree).otherwise(0)
    score = sweeps.fit(F.col("weight"), degree, volume_without_node, total_weight)
    candidate = F.struct(score.alias("fit"), "is_own", "community")
    return (
        choices.groupBy("node", "degree", "community", "volume", "is_own")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(F.max(F.when(is_own, score)).alias("fit"), F.max(candidate).alias("best"))
        .selectExpr(
            "node", "best.community AS prefers", "fit", "best.fit - fit AS gain"
        )
    )


def _get_memberships(level: _Level, assignments: DataFrame) -> DataFrame:
    inputs = level.routes, _group_assignments_by_partition(level, assignments)
    return map_graph_partitions(
        sweeps.members, "node bigint, community bigint", *inputs
    )


def _coarsen_graph(level: _Level, assignments: DataFrame) -> DataFrame:
    partial_edges = _build_neighbourhood_mapper(level, assignments)(
        Neighbourhood.coarse_ties, _EDGE_SCHEMA
    )
    return partial_edges.groupBy("node", "degree", "neighbour").agg(
        F.sum("weight").alias("weight")
    )
