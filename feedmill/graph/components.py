"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node merges into the node with the smallest hash among itself and its neighbours. This shrinks
any graph by a constant factor, so even a long path takes a logarithmic number of steps, each on
fewer edges than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.graph.links import symmetrize_links
from feedmill.operators.lookup import lookup
from feedmill.sources.scratch import staged, stage_with_count

# With an unchanged seed, a hub relabelled as its min-hash neighbour absorbs its other neighbours in
# the next step. Periodic reseeding preserves the convergence guarantee for all other topologies.
STEPS_PER_ROUND = 4


def components(links: DataFrame) -> DataFrame:
    """Return one row per linked account, with its component's smallest id and size."""
    edges, num_edges = stage_with_count(
        _to_undirected_edges(links, "follower", "followed"), "ties"
    )
    merges: list[DataFrame] = []
    while num_edges or not merges:
        merges.append(_select_merge_targets(edges, seed=len(merges) // STEPS_PER_ROUND))
        edges, num_edges = stage_with_count(_contract_edges(edges, merges[-1]), "ties")

    labels = staged(_compose_merges(merges), "components")
    summaries = labels.groupBy("target").agg(
        F.min("node").alias("component_id"), F.count("*").alias("count")
    )
    return lookup(labels, summaries, ["target"], sizes=summaries).selectExpr(
        "node AS account_id", "component_id", "count AS component_size"
    )


def _to_undirected_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = links.select(
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )
    return ordered.filter("low != high").distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with its merge ``target`` and its degree as ``count``."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    target = F.when(hash_node("best") < hash_node("node"), F.col("best")).otherwise(
        F.col("node")
    )
    return (
        symmetrize_links(edges)
        .groupBy("node")
        .agg(
            F.min_by("neighbour", hash_node("neighbour")).alias("best"),
            F.count("*").alias("count"),
        )
        .select("node", target.alias("target"), "count")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        mapping = merge_targets.toDF(endpoint, f"new_{endpoint}", "count")
        edges = lookup(edges, mapping.drop("count"), [endpoint], sizes=mapping)
    return _to_undirected_edges(edges, "new_low", "new_high")


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve each original node to its final target, starting from the later, smaller merges."""
    labels = merges[-1].select("node", "target")
    for merge_targets in reversed(merges[:-1]):
        labels = lookup(
            merge_targets.select("node", "target"),
            labels.toDF("target", "final"),
            ["target"],
            "left",
        ).select("node", F.coalesce("final", "target").alias("target"))
    return labels
