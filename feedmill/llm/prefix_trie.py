"""Build a trie of conversation prefixes to find shared prefixes and their deduplication savings.

Each prefix is hashed to a 128-bit digest and pre-filtered with a count-min sketch of all digests.
Most prefixes are provably unique to one conversation and become nodes without a shuffle. Only the
remaining candidates are shuffled and grouped exactly.

The trie is never traversed level by level. A node's *owner* is its member with the smallest id, so
a subtree sum is the sum, over its members, of the values each owns at that depth or deeper.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.llm.count_min import CountMin
from feedmill.llm.tables import staged, stage_and_count
from feedmill.operators.lookup import lookup
from feedmill.operators.ordering import SLICE_COLUMN, slice_by_value, with_running_total

_DIGEST_COLUMNS = ("high", "low")
_PREFIX_COLUMNS = ("conv_id", "depth", "length", "chars", *_DIGEST_COLUMNS)
_NODE_KEY = ("conv_id", "depth")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
_NODES_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest member id.

    Each node has ``parent_conv_id``, ``n_convs`` (member conversations), ``n_ends`` (members that
    end at the node) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are totals over its
    subtree, including the node itself. A node saves the length of its last turn's text, in code
    points, for every member but one.

    ``trunk`` holds the root and the nodes with multiple members, and ``tails`` holds the rest.
    ``endings`` maps each ``member`` that ends in the trunk to its terminal node.
    """

    trunk: DataFrame
    tails: DataFrame
    endings: DataFrame

    def nodes(self) -> DataFrame:
        """Return all nodes."""
        return self.trunk.unionByName(self.tails)

    def with_texts(self, turns_df: DataFrame) -> DataFrame:
        """Return all nodes with the ``role`` and ``text`` of their last turn (null for the root).

        ``turns_df`` must be the turns the trie was built from. The result stores each shared turn
        once and, together with ``last_nodes``, is enough to reconstruct the conversations.
        """
        texts_df = number_turns(turns_df).select(*_NODE_KEY, "role", "text")
        return self.nodes().join(texts_df, list(_NODE_KEY), "left")

    def last_nodes(self) -> DataFrame:
        """Return each conversation's id as ``member``, with the key of its terminal node."""
        tail_endings_df = self.tails.filter("n_ends = 1").selectExpr(
            *_NODE_KEY, "conv_id AS member"
        )
        return self.endings.union(tail_endings_df)

    def fingerprinted(self) -> DataFrame:
        """Return all nodes with ``ends_sha256``, a hash of the conversation ids that end there.

        Ids are sorted ascending and comma-joined. Id ranges are serialised in parallel and hashed
        incrementally, so there is no limit on the number of ids per node.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        )
        hashes_df = (
            slice_by_value(self.endings, "member")
            .groupBy(*_NODE_KEY, SLICE_COLUMN)
            .agg(joined_ids.alias("members"))
            .repartition(*_NODE_KEY)
            .sortWithinPartitions(*_NODE_KEY, SLICE_COLUMN)
            .mapInArrow(
                _hash_nodes_in_order, "conv_id bigint, depth bigint, ends_sha256 string"
            )
        )
        trunk_df = self.trunk.join(hashes_df, list(_NODE_KEY), "left")
        tail_hash = F.expr("sha2(if(n_ends = 1, string(conv_id), ''), 256)")
        return trunk_df.fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        ).unionByName(self.tails.withColumn("ends_sha256", tail_hash))


def number_turns(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``role``, ``text``, 1-based ``depth`` and conversation ``length``.

    Turns are ordered by ``turn`` (nulls first), then by role and text (nulls treated as empty).
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Long
    conversations are split into ranges of ``turn`` and numbered in parallel.
    """
    df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
        *[
            F.nvl(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    df = slice_by_value(df.filter(F.isnotnull("conv_id")), "turn")
    df = with_running_total(df, ["conv_id"], ["turn", "role", "text"], F.lit(1))
    return df.withColumnsRenamed({"running": "depth", "total": "length"}).drop("turn")


def build_prefix_trie(
    turns_df: DataFrame, conversations_df: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) turns.

    ``turns_df`` is interpreted as in ``number_turns``. Texts may be empty or of any length, and
    other columns are ignored. ``conversations_df`` may supply additional ``conv_id`` values, which
    end at the root if they have no turns. With no conversations there are no nodes, not even a root.
    """
    prefixes_df, prefix_count = _hash_prefixes(turns_df)
    sketch = CountMin.of(prefixes_df.select(*_DIGEST_COLUMNS), prefix_count)
    broadcast_sketch = turns_df.sparkSession.sparkContext.broadcast(sketch)

    def filter_by_estimate(estimate: int) -> DataFrame:
        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digest_halves = (batch[name].to_numpy() for name in _DIGEST_COLUMNS)
                yield batch.filter(
                    broadcast_sketch.value.estimates(*digest_halves) == estimate
                )

        return prefixes_df.mapInArrow(filter_batches, prefixes_df.schema)

    candidates_df = staged(
        filter_by_estimate(2).union(_root_prefixes(prefixes_df, conversations_df)),
        "doubtful-prefixes",
    )
    grouped_df = _with_node_stats(candidates_df)
    in_trunk = F.expr("n_convs > 1 OR depth = 0")
    shared_df = grouped_df.filter(in_trunk)
    edges_df = _build_edges(shared_df)

    # Each unique prefix emits its child node, because the first node of a tail has a shared parent.
    position_cols = ("conv_id", "depth", "length")
    unique_df = (
        filter_by_estimate(1)
        .select(*position_cols)
        .union(grouped_df.filter(~in_trunk).select(*position_cols))
    )
    children_df = unique_df.filter("depth < length").selectExpr(
        "conv_id", "depth + 1 AS depth", "length", "conv_id AS parent_conv_id"
    )
    tails_df = (
        edges_df.filter("leaves_trunk")
        .drop("leaves_trunk")
        .union(children_df)
        .selectExpr(
            *_NODE_KEY,
            "parent_conv_id",
            "1L AS n_convs",
            "bigint(depth < length) AS n_children",
            "1L AS n_leaves",
            "0L AS saved_tokens",
            "bigint(depth = length) AS n_ends",
        )
    )
    endings_df = shared_df.filter("depth = length").select("owner", "depth", "conv_id")
    return PrefixTrie(
        _build_trunk_nodes(shared_df, edges_df),
        tails_df,
        endings_df.toDF(*_NODE_KEY, "member"),
    )


def _hash_prefixes(turns_df: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per turn with its prefix digest (running XOR of turn hashes), and the count."""
    slice_window = Window.partitionBy("conv_id", SLICE_COLUMN).orderBy("depth")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = number_turns(turns_df).select(
        *("conv_id", SLICE_COLUMN, "depth", "length"),
        F.length("text").cast("bigint").alias("chars"),
        *[
            F.bit_xor(F.xxhash64(F.lit(name), "depth", "role", "text"))
            .over(running_window)
            .alias(name)
            for name in _DIGEST_COLUMNS
        ],
        (F.row_number().over(slice_window) < F.col("depth")).alias("in_later_slice"),
        F.isnull(F.lead("depth").over(slice_window)).alias("ends_slice"),
    )
    df, count = stage_and_count(df, "prefixes")

    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = df.filter("ends_slice AND (in_later_slice OR depth < length)").select(
        "conv_id",
        SLICE_COLUMN,
        *[
            F.bit_xor(name).over(preceding_window).alias(f"{name}_before")
            for name in _DIGEST_COLUMNS
        ],
    )
    later_slices_df = df.filter("in_later_slice").join(
        carry_df, ["conv_id", SLICE_COLUMN]
    )
    later_slices_df = later_slices_df.withColumns(
        {name: F.expr(f"{name} ^ {name}_before") for name in _DIGEST_COLUMNS}
    )
    return (
        df.filter("NOT in_later_slice")
        .select(*_PREFIX_COLUMNS)
        .union(later_slices_df.select(*_PREFIX_COLUMNS)),
        count,
    )


def _root_prefixes(
    prefixes_df: DataFrame, conversations_df: DataFrame | None
) -> DataFrame:
    """Return the empty (depth 0) prefix of every conversation."""
    lengths_df = prefixes_df.filter("depth = 1").select("conv_id", "length")
    if conversations_df is not None:
        extra_ids_df = conversations_df.selectExpr("bigint(conv_id)", "0L").dropna()
        lengths_df = (
            lengths_df.union(extra_ids_df)
            .groupBy("conv_id")
            .agg(F.max("length").alias("length"))
        )
    return lengths_df.selectExpr("conv_id", "0L", "length", "0L", "0L", "0L")


def _with_node_stats(prefixes_df: DataFrame) -> DataFrame:
    """Add the ``owner``, ``n_convs`` and ``n_ends`` of each prefix's node."""
    stats_df = prefixes_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("conv_id").alias("owner"),
        F.count("*").alias("n_convs"),
        F.expr("count_if(depth = length) AS n_ends"),
    )
    stats_df = staged(stats_df, "prefix-groups")
    sizes_df = stats_df.selectExpr(*_DIGEST_COLUMNS, "n_convs AS count")
    return staged(
        lookup(prefixes_df, stats_df, _DIGEST_COLUMNS, sizes=sizes_df).drop(
            *_DIGEST_COLUMNS
        ),
        "grouped-prefixes",
    )


def _build_edges(shared_df: DataFrame) -> DataFrame:
    """Return one row per child of a trunk node, derived from the path of the child's owner."""
    children_df = shared_df.filter("depth < length").selectExpr(
        "conv_id", "depth + 1 AS depth", "length", "owner AS parent_conv_id"
    )
    return (
        children_df.join(shared_df.select(*_NODE_KEY, "owner"), list(_NODE_KEY), "left")
        .filter("owner IS NULL OR owner = conv_id")
        .select(*children_df.columns, F.isnull("owner").alias("leaves_trunk"))
    )


def _build_trunk_nodes(shared_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    # Each member counts as one leaf, unless it is a strict prefix or an extra copy of another.
    owner_metrics = {
        "saved": F.expr("if(owner = conv_id, (n_convs - 1) * chars, 0)"),
        "leafless": F.expr("if(owner = conv_id, n_ends - bigint(n_ends = n_convs), 0)"),
    }
    member_stats_df = _with_suffix_sums(shared_df, owner_metrics).selectExpr(
        "owner AS conv_id",
        "depth",
        "1L AS n_convs",
        "0L AS n_children",
        "1 - leafless AS n_leaves",
        "saved AS saved_tokens",
        "bigint(depth = length) AS n_ends",
    )
    parents_df = edges_df.filter("NOT leaves_trunk").select(
        *_NODE_KEY, "parent_conv_id"
    )
    children_df = edges_df.selectExpr("parent_conv_id", "depth - 1", "1L").toDF(
        *_NODE_KEY, "n_children"
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, True),
        [member_stats_df, parents_df, children_df],
    )
    return combined_df.groupBy(*_NODE_KEY).agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )


def _with_suffix_sums(prefixes_df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Add the sum of each metric over a prefix and all longer prefixes of its conversation."""
    df = slice_by_value(prefixes_df.withColumns(metrics), "depth")
    conv_window = Window.partitionBy("conv_id").orderBy(F.desc(SLICE_COLUMN))
    later_slices_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = [
        F.sum(F.sum(name)).over(later_slices_window).alias(f"{name}_later")
        for name in metrics
    ]
    carry_df = df.groupBy("conv_id", SLICE_COLUMN).agg(*totals).dropna()
    slice_window = Window.partitionBy("conv_id", SLICE_COLUMN).orderBy(F.desc("depth"))
    return df.join(carry_df, ["conv_id", SLICE_COLUMN], "left").withColumns(
        {
            name: F.sum(name).over(slice_window) + F.zeroifnull(f"{name}_later")
            for name in metrics
        }
    )


def _hash_nodes_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_hashes() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node_key, node_rows in groupby(
            rows, lambda row: {name: row[name] for name in _NODE_KEY}
        ):
            digest = hashlib.sha256(next(node_rows)["members"].encode())
            for row in node_rows:
                digest.update(f",{row['members']}".encode())
            yield {**node_key, "ends_sha256": digest.hexdigest()}

    node_hashes = iter_node_hashes()
    while chunk := list(islice(node_hashes, _NODES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
