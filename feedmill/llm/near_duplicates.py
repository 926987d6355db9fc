"""Near-duplicate detection using HyperMinHash LSH, verified against full shingle sets.

1. Documents with identical sets are collapsed into one *node*, so exact duplicates add no work.
2. Nodes that match on a band of registers share an LSH bucket. The bucket's *leader* is the member
   with the largest total bucket size, which among edited copies is the one closest to the original.
3. All buckets with the same leader form a *neighbourhood*, which is partitioned into bounded blocks
   with the leader replicated to each. Each block is searched by graph traversal: sketches select the
   candidates and the full sets verify them. The output is one root per member rather than pairs.
4. If a neighbourhood spans several blocks, nodes not connected to the leader (``is_stray``) may
   still have matches in other blocks. Those with too many unique shingles to reach the threshold
   are pruned. The rest are compared against every block if they fit into a few blocks. A larger
   number indicates templated text and is handled by ``templates``. As a result, no bucket is capped
   and no candidate is lost.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.graph.components import components
from feedmill.llm import hyperminhash as sketching
from feedmill.llm.tables import (
    select_with_doc_key,
    join_by_document,
    staged,
    stage_and_count,
    variant,
)
from feedmill.llm.tasks import (
    as_bytes,
    to_list_array,
    flat_map_groups,
    with_text_columns,
)
from feedmill.llm.templates import find_cluster_roots
from feedmill.operators.lookup import explode_salts, assign_salt
from feedmill.operators.sieve import bloom_filter_rows

# Target number of sets per block. Blocks hold fewer if the sets would exceed the shingle budget.
BLOCK_SETS = 128
BLOCK_SHINGLES = 1 << 21

# Up to this many blocks of is_stray nodes, replicating the members for each block is cheaper than
# searching for shared passages.
FEW_STRAY_BLOCKS = 6

# Maximum number of edges between the roots of different blocks to merge in a single task.
FEW_LINKS = 200_000


def find_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss_rate: float = 1e-5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Every match is verified against the full sets. The threshold is inclusive. LSH misses a pair at
    exactly the threshold with probability ``miss_rate``, and more similar pairs far less often.

    Returns one row per input row: ``doc_id``, ``variant`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether that id is
    the row's ``doc_id``). Other columns are ignored.

    Words are split on ASCII whitespace and A to Z are lowercased. Text is never truncated. Text
    shorter than a shingle counts as one shingle, and text that is null or has no words matches
    nothing. Duplicate rows get identical results. A row with a null id is kept only if every id in
    its group is null. Empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    matcher = _Matcher(
        shingle_words, percent, sketching.band_width(percent / 100, miss_rate)
    )
    sketches = with_text_columns(
        select_with_doc_key(docs),
        matcher.sketched,
        "n_shingles bigint, content binary, bands array<bigint>",
        keep=["doc_id", "variant"],
    )
    sketches = staged(sketches, "sketches")
    nodes = staged(_build_nodes(sketches), "distinct-sets")
    neighbours = staged(_build_neighbourhoods(nodes), "neighbourhoods")

    candidates = nodes.join(neighbours, "node", "left_semi").select(
        "doc_id", "variant", "node"
    )
    candidates = staged(candidates, "wanted-documents")
    texts = bloom_filter_rows(
        select_with_doc_key(docs), candidates, ["doc_id", "variant"]
    )
    texts = join_by_document(texts, candidates, "inner")
    shingle_sets = with_text_columns(
        texts, matcher.sets, "shingles binary, sketch binary", keep=["node"]
    )
    shingle_sets = staged(shingle_sets.dropDuplicates(["node"]), "shingle-sets")

    groups = _merge_components(_find_roots(neighbours, shingle_sets, matcher)).join(
        nodes, "node"
    )
    groups = staged(groups.select("content", "group", "doc_id"), "groups")
    min_doc_ids = staged(
        groups.groupBy("group").agg(F.min("doc_id").alias("first")), "group-ids"
    )
    labels = nodes.select("content", F.col("doc_id").alias("own")).join(
        groups.join(min_doc_ids, "group").select("content", "first"), "content", "left"
    )
    labels = staged(
        labels.selectExpr("content", "coalesce(first, own) AS first"), "labels"
    )
    component_id = F.coalesce("first", "doc_id")
    return sketches.join(labels, "content", "left").select(
        "doc_id",
        "variant",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def deduplicated(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates, returning the rows that ``find_duplicate_groups`` marks as ``kept``.

    All input columns are preserved, regardless of their names. Among rows with the same id and
    text, only the first is kept, ordered by the remaining columns cast to a string.
    """
    kept_keys = (
        find_duplicate_groups(docs, shingle_words, percent)
        .filter("kept")
        .select("doc_id", "variant")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", variant())
    rows = join_by_document(
        rows, staged(kept_keys.distinct(), "kept-documents"), "left_semi"
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "variant").orderBy(tiebreaker)
    )
    return rows.withColumn("turn", row_number).filter("turn = 1").select("row.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct shingle set, represented by its first document."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "variant", "n_shingles", "bands")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("content")
        .agg(first_doc.alias("first"))
    )
    fields = [f"first.{name}" for name in ("doc_id", "variant", "n_shingles", "bands")]
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("node"), "content", *fields
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return one row per (leader, node) pair for nodes that share an LSH bucket.

    The small side of each join is staged so that adaptive query execution can split skewed buckets.
    """
    node_bands = nodes.selectExpr("node", "explode(bands) AS band")
    buckets = staged(node_bands.groupBy("band").count().filter("count > 1"), "buckets")
    members = node_bands.join(buckets, "band").groupBy("node")
    members = members.agg(
        F.sum("count").alias("company"), F.collect_list("band").alias("bands")
    )
    members = staged(
        members.join(nodes.select("node", "content", "n_shingles"), "node"), "members"
    )
    members = members.withColumn("band", F.explode("bands"))
    leader = F.max_by("node", F.struct("company", "content")).alias("leader")
    leaders = staged(members.groupBy("band").agg(leader), "leaders")
    return (
        members.join(leaders, "band").select("leader", "node", "n_shingles").distinct()
    )


def _find_roots(
    neighbours: DataFrame, shingle_sets: DataFrame, matcher: "_Matcher"
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as the verified matches."""
    sizes = neighbours.groupBy("leader").agg(
        _block_count(F.col("n_shingles")).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    sizes, num_multi_block = stage_and_count(
        sizes, "neighbourhood-sizes", where="blocks > 1"
    )
    assigned_block = F.array(assign_salt(["node"], F.col("blocks")))
    block_ids = F.when(
        F.expr("node = leader"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(assigned_block)
    members = neighbours.join(sizes, "leader").join(shingle_sets, "node")
    block_results = flat_map_groups(
        members.withColumn("block", F.explode(block_ids)).groupBy("leader", "block"),
        matcher.search_block,
        "leader bigint, node bigint, n_shingles bigint, smallest bigint, root bigint,"
        " beyond_leader array<bigint>",
    )
    block_results = staged(block_results, "searched-blocks")
    roots = block_results.select("node", "root")
    if num_multi_block:
        non_leaders = block_results.filter(
            "beyond_leader IS NOT NULL AND node != leader"
        )
        candidates = _filter_by_min_overlap(non_leaders, matcher.percent)
        candidates, num_disconnected = stage_and_count(
            candidates, "unsettled", where="is_stray"
        )
        if num_disconnected:
            roots = roots.union(
                _find_cross_block_roots(candidates, shingle_sets, matcher)
            )
    return roots.filter("root IS NOT NULL")


def _filter_by_min_overlap(members: DataFrame, percent: int) -> DataFrame:
    """Keep members that share enough shingles with their neighbourhood to reach the threshold.

    This avoids comparing documents that only have boilerplate in common.
    """
    unique_shingle_counts = (
        members.selectExpr("leader", "node", "explode(beyond_leader) AS shingle")
        .groupBy("leader", "shingle")
        .agg(F.count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1")
        .groupBy("leader", "node")
        .count()
    )
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_overlap, F.lit(0)
    )
    candidates = members.join(unique_shingle_counts, ["leader", "node"], "left")
    candidates = candidates.filter(100 * max_overlap >= percent * min_union)
    return candidates.selectExpr(
        "leader", "node", "n_shingles", "NOT root <=> leader AS is_stray"
    )


def _find_cross_block_roots(
    candidates: DataFrame, shingle_sets: DataFrame, matcher: "_Matcher"
) -> DataFrame:
    """Find roots for nodes not connected to their leader by matching across blocks.

    If these nodes fit into a few blocks (the ``rows`` of a grid), each of those blocks is compared
    with every block of members (the ``columns``).
    """
    grids = candidates.groupBy("leader").agg(
        _block_count(F.when(F.col("is_stray"), F.col("n_shingles"))).alias("rows"),
        _block_count(F.col("n_shingles")).alias("columns"),
    )
    grids, num_templated = stage_and_count(
        grids, "grids", where=f"rows > {FEW_STRAY_BLOCKS}"
    )
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    members = candidates.join(
        grids.filter(num_rows.between(1, FEW_STRAY_BLOCKS)), "leader"
    )
    members = members.join(shingle_sets, "node")
    row_members = members.filter("is_stray").withColumn(
        "row", assign_salt(["node"], num_rows)
    )
    column_members = members.withColumn("column", assign_salt(["node"], num_columns))
    tiles = (
        row_members.withColumn("column", explode_salts(num_columns))
        .unionByName(column_members.withColumn("row", explode_salts(num_rows)))
        .groupBy("leader", "row", "column")
    )
    roots = flat_map_groups(tiles, matcher.search_tile, "node bigint, root bigint")
    if not num_templated:
        return roots

    # Templated text produces many heavily overlapping neighbourhoods, so merge them and search once.
    members = candidates.join(grids.filter(num_rows > FEW_STRAY_BLOCKS), "leader")
    clusters = _merge_components(members.selectExpr("node", "leader AS root")).toDF(
        "node", "crowd"
    )
    members = members.groupBy("node", "n_shingles").agg(
        F.bool_or("is_stray").alias("is_stray")
    )
    members = staged(
        members.join(clusters, "node").join(shingle_sets.drop("sketch"), "node"),
        "crowds",
    )
    return roots.union(find_cluster_roots(members, matcher.percent))


def _block_count(sizes: Column) -> Column:
    required_blocks = F.greatest(
        F.count(sizes) / BLOCK_SETS, F.sum(sizes) / BLOCK_SHINGLES
    )
    return F.least(F.ceil(required_blocks), F.count(sizes)).cast("int")


def _merge_components(roots: DataFrame) -> DataFrame:
    """Assign a ``group`` to each matched ``node``, merging components that share a node."""
    node_roots = staged(
        roots.groupBy("node").agg(F.collect_set("root").alias("roots")), "roots"
    )
    node_roots = node_roots.withColumn("root", F.array_min("roots"))
    links = node_roots.select("root", F.explode("roots").alias("other")).filter(
        "root != other"
    )
    links, num_links = stage_and_count(links.distinct(), "root-links")
    if num_links > FEW_LINKS:
        root_groups = components(links.toDF("follower", "followed"))
        root_groups = root_groups.selectExpr(
            "account_id AS root", "component_id AS group"
        )
    else:
        root_groups = flat_map_groups(
            links.groupBy(), _union_find, "root bigint, group bigint"
        )
    return node_roots.join(root_groups, "root", "left").selectExpr(
        "node", "coalesce(group, root) AS group"
    )


def _union_find(links: pa.Table) -> list:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in zip(links["root"].to_pylist(), links["other"].to_pylist()):
        parents[find_root(src)] = find_root(dst)
    return [list(parents), [find_root(node) for node in parents]]


@dataclass(frozen=True)
class _Matcher:
    """Sketching and matching logic that runs on the executors."""

    shingle_words: int
    percent: int
    band_width: int

    def sketched(self, texts: list[bytes]) -> list:
        shingle_sets = sketching.shingle_sets(texts, self.shingle_words)
        non_empty = shingle_sets.sizes > 0
        keys = sketching.compute_band_keys(
            sketching.compute_registers(shingle_sets)[non_empty], self.band_width
        )
        bands = to_list_array(
            keys.ravel(), np.append(0, np.cumsum(non_empty)) * keys.shape[1]
        )
        content_hashes = [
            hashlib.sha256(shingle_sets[i]).digest()[:16] for i in range(len(texts))
        ]
        return [shingle_sets.sizes, content_hashes, bands]

    def sets(self, texts: list[bytes]) -> list:
        shingle_sets = sketching.shingle_sets(texts, self.shingle_words)
        sketches = [
            sketch.tobytes() for sketch in sketching.compute_registers(shingle_sets)
        ]
        return [[shingle_sets[i].tobytes() for i in range(len(texts))], sketches]

    def search_block(self, block: pa.Table) -> list:
        """Find the root of each member of a block.

        In multi-block neighbourhoods, also return each member's shingles that the leader lacks.
        """
        shingle_sets = _unpack_shingle_sets(block)
        is_leader = block["node"].to_numpy() == block["leader"].to_numpy()
        extra_shingles = [None] * len(block)
        if block["blocks"][0].as_py() > 1:
            leader_shingles = shingle_sets[is_leader.argmax()]
            extra_shingles = [
                np.setdiff1d(shingle_sets[i], leader_shingles, assume_unique=True).view(
                    np.int64
                )
                for i in range(len(block))
            ]
        roots = self._search(block, shingle_sets, is_leader)
        return [
            *block.select(["leader", "node", "n_shingles", "smallest"]).columns,
            roots,
            extra_shingles,
        ]

    def search_tile(self, tile: pa.Table) -> list:
        tile = tile.take(np.unique(tile["node"].to_numpy(), return_index=True)[1])
        is_disconnected = tile["is_stray"].to_numpy()
        roots = self._search(tile, _unpack_shingle_sets(tile), ~is_disconnected)
        is_new_match = is_disconnected & np.asarray(roots.is_valid())
        return [tile["node"].filter(is_new_match), roots.filter(is_new_match)]

    def _search(
        self,
        members: pa.Table,
        shingle_sets: sketching.HashSets,
        in_leader_group: np.ndarray,
    ) -> pa.Array:
        """Return each member's component root, or null if unmatched. Visited members are skipped."""
        nodes = members["node"].to_numpy()
        sizes = shingle_sets.sizes
        sketches = np.frombuffer(b"".join(as_bytes(members["sketch"])), np.uint16)
        sketches = sketches.reshape(len(nodes), -1)
        min_estimate = self.percent / 100 - sketching.error_margin(self.percent / 100)
        roots = np.where(in_leader_group, members["leader"].to_numpy(), nodes)
        is_matched = in_leader_group.copy()
        stack = list(np.flatnonzero(in_leader_group))
        unvisited = np.flatnonzero(~in_leader_group)
        while len(unvisited) > (0 if stack else 1):
            if not stack:
                stack, unvisited = [unvisited[0]], unvisited[1:]
            current = stack.pop()
            estimates = sketching.estimate_jaccard(
                sketches[current], sketches[unvisited], sizes[current], sizes[unvisited]
            )
            matches = unvisited[estimates >= min_estimate]
            if len(matches):
                intersection = shingle_sets.shared(current, matches)
                union = sizes[current] + sizes[matches] - intersection
                matches = matches[100 * intersection >= self.percent * union]
            if len(matches):
                roots[matches], is_matched[matches], is_matched[current] = (
                    roots[current],
                    True,
                    True,
                )
                stack.extend(matches)
                unvisited = unvisited[~is_matched[unvisited]]
        return pa.array(roots, mask=~is_matched)


def _unpack_shingle_sets(members: pa.Table) -> sketching.HashSets:
    packed = as_bytes(members["shingles"])
    values = np.frombuffer(b"".join(packed), np.uint64)
    return sketching.HashSets(
        values, np.cumsum([0, *map(len, packed)]) // values.itemsize
    )
