"""Similarity join for large clusters of similar sets, such as the pages of one site.

A shared template makes their LSH bands collide, so sketches would not prune any pairs. Instead:

1. Shingles that occur in exactly the same sets are merged into one weighted *passage*. Each page
   reduces to a few passages, and the weight two pages share is exactly their intersection size.
2. Passages are sorted by ascending frequency for prefix filtering: two matching sets must share a
   passage near the start of both (Bayardo, Ma and Srikant, 2007). Each cluster is partitioned by
   that passage, and oversized partitions again by the next, while this reduces the candidate pairs.
3. The remaining candidates are compared in bounded tiles, which emit one root per set, never pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm.tables import staged, stage_and_count
from feedmill.llm.tasks import flat_map_groups, flat_map_texts
from feedmill.operators.lookup import assign_salt, lookup
from feedmill.operators.sieve import bloom_filter_rows

# Target number of sets per tile side, reduced if their total passage count exceeds TILE_PASSAGES.
TILE_SETS = 256
TILE_PASSAGES = 1 << 18

# Maximum number of split rounds. Clusters that are still oversized just use more tiles.
MAX_SPLITS = 6

_PASSAGES_PER_BATCH = 2048


def find_cluster_roots(members: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, root)`` edges that connect each ``is_stray`` node to all of its matches.

    ``members`` has one row per ``node``, with its cluster id (``crowd``), packed ``shingles``,
    ``n_shingles`` and ``is_stray`` flag. Nodes match if they are in the same cluster and their
    Jaccard similarity is at least ``percent``.
    """
    rows = staged(_to_passages(members), "passage-sets")
    finalized_dfs = []
    for _ in range(MAX_SPLITS):
        sizes, n_oversized = stage_and_count(
            _sizes(rows), "crowd-sizes", where="rows > 1"
        )
        if not n_oversized:
            break
        subclusters = _split_by_next_passage(
            _join_cluster_sizes(rows, sizes.filter("rows > 1")), percent
        )
        split_costs = (
            _sizes(subclusters, "part")
            .groupBy("crowd")
            .agg(F.sum("cost").alias("cost_of_parts"))
        )
        # A split that does not reduce cost may still eliminate a passage common to every set.
        split_plan = sizes.join(split_costs, "crowd", "left").withColumn(
            "splits", F.expr("rows > 1 AND coalesce(cost_of_parts, 0) < 1.5 * cost")
        )
        split_plan, n_to_split = stage_and_count(
            split_plan, "crowd-splits", where="splits"
        )
        if not n_to_split:
            break
        finalized_dfs.append(
            _join_cluster_sizes(rows, split_plan.filter("NOT splits")).select(
                *rows.columns
            )
        )
        subclusters = _split_by_next_passage(
            _join_cluster_sizes(rows, split_plan.filter("splits")), percent
        )
        rows = staged(
            subclusters.withColumn("crowd", F.col("part")).select(*rows.columns),
            "parts",
        )
    return _searched(reduce(DataFrame.union, [*finalized_dfs, rows]), percent)


def _to_passages(members: DataFrame) -> DataFrame:
    """Build each set's shared ``passages``, rarest first, with weight suffix sums in ``left``."""

    def explode_shingles(shingle_sets: list[bytes], nodes: pa.Array) -> list:
        node_ids = np.repeat(
            nodes.to_numpy(), [len(packed) // 8 for packed in shingle_sets]
        )
        return [node_ids, np.frombuffer(b"".join(shingle_sets), np.int64)]

    shingle_sets = members.select("shingles", "node")
    postings = flat_map_texts(
        shingle_sets, explode_shingles, "node bigint, shingle bigint"
    )
    signature_aggs = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias(
        "company"
    )
    passages = (
        postings.groupBy("shingle")
        .agg(*signature_aggs)
        .filter("holders > 1")
        .groupBy("holders", "company")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )
    passages = staged(passages.drop("company"), "passages")
    sizes = passages.selectExpr("shingle", "holders AS count")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("left", "shingle", "weight")), asc=False
    )
    # A trailing zero-weight sentinel represents having no further passage in common.
    sentinel = F.expr("named_struct('left', 0L, 'shingle', 0L, 'weight', 0L)")
    return (
        lookup(
            bloom_filter_rows(postings, passages, ["shingle"]),
            passages,
            ["shingle"],
            sizes=sizes,
        )
        .withColumn("left", F.sum("weight").over(frequency_window))
        .groupBy("node")
        .agg(
            F.array_append(sorted_passages, sentinel).alias("passages"),
            F.expr("0L AS matched"),
        )
        .join(members.drop("shingles"), "node")
    )


def _sizes(rows: DataFrame, *within: str) -> DataFrame:
    """Compute the tile grid dimensions and ``cost`` of each cluster that may have a new match."""
    n_passages = F.size("passages")

    def count_blocks(lengths: Column) -> Column:
        estimate = F.greatest(
            F.count(lengths) / TILE_SETS, F.sum(lengths) / TILE_PASSAGES
        )
        return F.least(F.ceil(estimate), F.count(lengths)).cast("int")

    sizes = rows.groupBy("crowd", *within).agg(
        F.count("*").alias("count"),
        F.min("n_shingles").alias("smallest"),
        count_blocks(F.when(F.col("is_stray"), n_passages)).alias("rows"),
        count_blocks(n_passages).alias("columns"),
        F.sum(n_passages).alias("entries"),
        (F.count("*") * (F.count_if("is_stray") + TILE_SETS / 8)).alias("cost"),
    )
    return sizes.filter("count > 1 AND rows > 0")


def _join_cluster_sizes(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    return lookup(rows, sizes, ["crowd"], sizes=sizes)


def _split_by_next_passage(rows: DataFrame, percent: int) -> DataFrame:
    """Explode each set into one row per passage that could be the next it shares with a match."""

    def can_meet_threshold(passage: Column) -> Column:
        max_overlap = F.col("matched") + passage["left"]
        size = F.col("n_shingles")
        min_union = size + F.greatest(F.col("smallest") - max_overlap, F.lit(0))
        return 100 * max_overlap >= percent * min_union

    candidates = rows.select(
        "*",
        F.posexplode(F.filter("passages", can_meet_threshold)).alias("place", "next"),
    )
    return candidates.withColumns(
        {
            "part": F.xxhash64("crowd", "next.shingle"),
            "matched": F.expr("matched + next.weight"),
            "passages": F.expr(
                "slice(passages, least(place + 2, size(passages)), size(passages))"
            ),
        }
    )


def _searched(rows: DataFrame, percent: int) -> DataFrame:
    """Compare each block of ``is_stray`` nodes (a grid row) with every block of cluster members.

    The resulting tiles are hashed into buckets and processed one bucket at a time.
    """
    sizes = staged(_sizes(rows), "crowd-sizes")
    n_entries = sizes.agg(F.sum(F.expr("2 * entries * rows"))).first()[0] or 0
    n_buckets = max(
        n_entries // TILE_PASSAGES, rows.sparkSession.sparkContext.defaultParallelism
    )
    tiles_sql = """array_union(
        transform(sequence(0L, rows - 1), one -> one * columns + column),
        if(is_stray, transform(sequence(0L, columns - 1), one -> row * columns + one), array()))"""
    grid_coords = {
        axis: assign_salt(["node"], F.col(f"{axis}s")).cast("bigint")
        for axis in ("row", "column")
    }
    tiled = (
        _join_cluster_sizes(rows, sizes)
        .withColumns(grid_coords)
        .withColumn("cell", F.explode(F.expr(tiles_sql)))
    )
    tiled = tiled.select(F.xxhash64("crowd", "cell").alias("tile"), *rows.columns)
    buckets = tiled.withColumn("bundle", F.pmod("tile", F.lit(n_buckets))).groupBy(
        "bundle"
    )
    return flat_map_groups(
        buckets, lambda bucket: _find_roots(bucket, percent), "node bigint, root bigint"
    )


def _find_roots(bucket: pa.Table, percent: int) -> list:
    edges = [np.empty((2, 0), np.int64)]
    for nodes, sizes, overlaps in _compute_tile_overlaps(bucket.sort_by("tile")):
        adjacency = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
        np.fill_diagonal(adjacency, True)
        roots, min_labels = None, np.arange(len(nodes))
        while not np.array_equal(roots, min_labels):
            roots = min_labels[min_labels]
            min_labels = np.where(adjacency, roots, len(nodes)).min(axis=1)
        edges.append(np.stack([nodes, nodes[roots]])[:, adjacency.sum(axis=1) > 1])
    return list(np.hstack(edges))


def _compute_tile_overlaps(
    bucket: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's nodes, their set sizes and the pairwise counts of known shared shingles."""
    tiles, nodes, sizes, matched = (
        bucket[name].to_numpy() for name in ("tile", "node", "n_shingles", "matched")
    )
    lengths = pc.list_value_length(bucket["passages"]).to_numpy()
    _, shingles, weights = (
        field.to_numpy() for field in pc.list_flatten(bucket["passages"]).flatten()
    )
    offsets = np.append(0, np.cumsum(lengths))
    tile_starts = np.unique(tiles, return_index=True)[1]
    for start, end in zip(tile_starts, [*tile_starts[1:], len(tiles)]):
        tile_slice = slice(offsets[start], offsets[end])
        n_nodes = end - start
        _, unique_indices, col_indices = np.unique(
            shingles[tile_slice], return_index=True, return_inverse=True
        )
        row_indices = np.repeat(np.arange(n_nodes), lengths[start:end])
        overlaps = np.full((n_nodes, n_nodes), float(matched[start]))
        for batch_start in range(0, len(unique_indices), _PASSAGES_PER_BATCH):
            batch_weights = weights[tile_slice][
                unique_indices[batch_start : batch_start + _PASSAGES_PER_BATCH]
            ]
            in_batch = (col_indices >= batch_start) & (
                col_indices < batch_start + len(batch_weights)
            )
            incidence = np.zeros((n_nodes, len(batch_weights)))
            incidence[row_indices[in_batch], col_indices[in_batch] - batch_start] = 1
            overlaps += incidence * batch_weights @ incidence.T
        yield nodes[start:end], sizes[start:end], overlaps
