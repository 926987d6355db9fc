"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree's nodes are variable-length contexts up to a maximum depth. Every context that meets a
minimum count is evaluated, regardless of corpus size. The retained contexts and their next-token
counts grow with the corpus, so they stay in distributed tables.

The root gives a token the probability ``(c + a) / (N + a * (V + 1))``, where one symbol represents
all unknown tokens. A context seen ``n`` times, ``c`` of them before the token, is interpolated with
its parent:

    P(token | context) = weight * max(c - 1, 0) / n + backoff * P(token | shorter context)

``backoff`` normalizes the distribution. The weight maximizes the context's divergence from its
parent, using a leave-one-out estimate that penalizes chance differences.

An *n-gram* (stored under the part name ``runs``) is a context plus the next token. Its key is the
hash of two lower-order keys: that of its context, and that of its *suffix*, which drops the first
token. There are nearly as many n-grams as tokens, so they are shuffled and stored as packed arrays
(see ``shards``).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import shards
from feedmill.llm import words as lexer
from feedmill.llm.shards import CELL_SCHEMA, BitFilter, HashGrouping, Sharding
from feedmill.llm.tables import shuffle_cleanup, staged
from feedmill.llm.tasks import (
    as_bytes,
    split_into_slices,
    flat_map_cogroups,
    flat_map_rows,
    flat_map_groups,
    flat_map_texts,
)
from feedmill.operators.lookup import explode_salts, assign_salt
from feedmill.sources.scratch import Workspace

# Target size of a block of texts for counting and scoring, and target number of keys per shard.
BLOCK_BYTES = 4_500_000
SHARD_KEYS = 1 << 20

# Lookup requests are twice the size of their texts, so scoring runs in waves and frees the shuffle
# data after each one.
WAVES = 3

# Context filters have at most 2 ** FILTER_BITS bits. A saturated filter is slower but still correct.
FILTER_BITS = 27

WEIGHTS = (0.1, 0.3, 0.5, 0.7, 0.9, 1.0)

_END_TOKEN = np.uint64(0xE2D)
_NODES_SCHEMA = "shard bigint, part string, size bigint, data binary"
_BLOCK_SCHEMA = "doc_ids array<bigint>, tokens bigint, data binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Maps a weight index to its weight. Index 0 means the context is not retained.
_WEIGHT_BY_INDEX = np.array([0, *WEIGHTS])


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``nodes`` has one packed row of ``size`` keys per ``shard``, ``depth`` and ``part``. The
    *contexts* part holds each retained context's count, repeats (the sum of ``c - 1`` over its next
    tokens) and weight index. The *counts* part holds the unigram counts and the next-token counts
    of the retained contexts.
    """

    nodes: DataFrame
    shard_bits: int
    depth: int
    train_tokens: int
    vocabulary: int
    pseudo_count: float

    @property
    def contexts(self) -> DataFrame:
        """One row per retained context: ``key``, ``depth``, ``seen`` (its count) and ``weight``."""

        def unpack_contexts(depth: int, data: bytes) -> list:
            keys, context_counts, _, weight_indices = shards.unpacked_by_key(data)
            return [
                keys.view(np.int64),
                [depth] * len(keys),
                context_counts,
                _WEIGHT_BY_INDEX[weight_indices],
            ]

        retained = self.nodes.filter("part = 'contexts'").select("depth", "data")
        return flat_map_rows(
            retained,
            unpack_contexts,
            "key bigint, depth int, seen bigint, weight double",
        )

    def save(self, path: str) -> None:
        """Write the tree to a new directory as Parquet."""
        metadata = dict(vars(self))
        metadata.pop("nodes").write.parquet(f"{path}/nodes")
        metadata_table = pa.Table.from_pylist([metadata])
        self.nodes.sparkSession.createDataFrame(metadata_table).write.parquet(
            f"{path}/tree"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTree":
        """Load a tree written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/nodes"),
            *spark.read.parquet(f"{path}/tree").first(),
        )


def fit(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 3,
    min_divergence: float = 5.0,
    pseudo_count: float = 0.1,
) -> SuffixTree:
    """Fit a suffix tree on the ``text`` column, with one pass over the corpus per level.

    Texts are split on ASCII whitespace, with A to Z lowercased. An end token is appended, which
    also serves as the context of a text's first word. Null texts are treated as empty, long texts
    are not truncated, duplicate rows are counted each time, and other columns are ignored. If the
    input is empty, every token is unknown.

    Every context that occurs at least ``max(min_count, 2)`` times is a candidate. It is retained if
    its count times its divergence from its parent reaches ``min_divergence`` nats; with fewer than
    three occurrences that estimate is never positive. Ties between weights go to the largest.
    Longer contexts are evaluated whether or not their parent was retained.
    """
    spark = docs.sparkSession
    min_count = max(min_count, 2)
    corpus_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 0
    )
    target_shards = max(
        corpus_bytes // 8 // SHARD_KEYS, spark.sparkContext.defaultParallelism
    )
    sharding = Sharding(target_shards.bit_length())

    with shuffle_cleanup(spark), Workspace(spark) as workspace:
        counts = _group_cells_by_shard(docs, partial(_count_tokens, sharding))
        ngrams = workspace.staged(
            flat_map_groups(counts, _sum_token_counts, f"{_NODES_SCHEMA}, total bigint")
        )
        n_tokens, vocab_size = (
            value or 0 for value in ngrams.agg(F.sum("total"), F.sum("size")).first()
        )
        root = _UnigramModel(n_tokens, vocab_size, pseudo_count)
        nodes = [ngrams.drop("total").withColumn("depth", F.lit(0))]

        for depth in range(1, max_depth + 1):
            candidate_filter = spark.sparkContext.broadcast(
                _build_key_filter(ngrams, min_count)
            )
            if not candidate_filter.value.bits.any():
                break
            level = _Level(depth, min_count, min_divergence, root, sharding)
            level_nodes = _build_level(docs, ngrams, level, candidate_filter, workspace)
            candidate_filter.destroy()
            ngrams = level_nodes.filter("part = 'runs'")
            nodes.append(
                level_nodes.filter("part != 'runs'").withColumn("depth", F.lit(depth))
            )
        nodes = staged(reduce(DataFrame.union, nodes).filter("size > 0"), "suffix-tree")
    tree_depth = nodes.agg(F.max("depth")).first()[0] or 0
    return SuffixTree(
        nodes, sharding.bits, tree_depth, n_tokens, vocab_size, pseudo_count
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute the log10 probability of each text, using each token's longest retained context.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigram model only) and
    ``score``. Other columns are ignored. Texts are never truncated, and a null text is scored as
    just the end token. Empty input produces empty output.

    Neither counts nor contexts are broadcast. Texts are batched into blocks within their existing
    partitions, so duplicates do not cause skew. Each block sends one lookup request per tree shard
    for the keys it needs.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.col("doc_id").cast("bigint"))
    root = _UnigramModel(tree.train_tokens, tree.vocabulary, tree.pseudo_count)
    context_filter = _build_key_filter(tree.nodes.filter("part = 'contexts'"), 0)
    scorer = _Scorer(context_filter, tree.depth, root, Sharding(tree.shard_bits))
    scorer = spark.sparkContext.broadcast(scorer)

    with Workspace(spark) as workspace:
        blocks = flat_map_texts(
            texts, _encode_block, _BLOCK_SCHEMA, slice_bytes=BLOCK_BYTES
        )
        blocks = workspace.staged(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        # If the input is much larger than the training corpus, salt each shard across several tasks.
        n_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
        n_salts = F.lit((n_tokens >> tree.shard_bits) // (WAVES * SHARD_KEYS) + 1)
        salted_nodes = tree.nodes.withColumn("lane", explode_salts(n_salts)).groupBy(
            "shard", "lane"
        )

        def score_wave(wave: int) -> DataFrame:
            wave_blocks = blocks.filter(F.pmod(F.hash("block"), F.lit(WAVES)) == wave)
            requests = flat_map_rows(
                wave_blocks["block", "data"],
                lambda *row: scorer.value.ask(*row),
                CELL_SCHEMA,
            )
            requests = requests.withColumn(
                "lane", assign_salt(["block"], n_salts)
            ).groupBy("shard", "lane")
            responses = flat_map_cogroups(
                requests, salted_nodes, _serve_lookups, CELL_SCHEMA
            )
            scores = _cogroup_by_block(
                wave_blocks,
                responses,
                lambda *tables: scorer.value.score(*tables),
                _SCORES_SCHEMA,
            )
            return staged(scores, "scores")

        return reduce(DataFrame.union, map(score_wave, range(WAVES)))


def _cogroup_by_block(
    blocks: DataFrame, responses: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return flat_map_cogroups(
        blocks.groupBy("block"), responses.groupBy("block"), func, schema
    )


def _group_cells_by_shard(docs: DataFrame, count_func: Callable) -> GroupedData:
    return flat_map_texts(
        docs.select("text"), count_func, CELL_SCHEMA, BLOCK_BYTES
    ).groupBy("shard")


def _build_level(
    docs: DataFrame,
    lower_order: DataFrame,
    level: "_Level",
    candidate_filter: Broadcast,
    output_workspace: Workspace,
) -> DataFrame:
    """Build a level's *contexts*, *counts* and *runs* (repeated n-grams with their probabilities).

    N-grams are partitioned by their own key, so a context with many next tokens is spread across
    all shards. Each n-gram shard then acts as a block and looks up the statistics it needs in the
    lower-order shards.
    """
    ngram_schema = "block bigint, data binary"
    with Workspace(docs.sparkSession) as workspace:
        counts = _group_cells_by_shard(
            docs, lambda texts: level.count(texts, candidate_filter.value)
        )
        ngrams = workspace.staged(flat_map_groups(counts, level.add_up, ngram_schema))

        requests = flat_map_rows(ngrams, level.ask, CELL_SCHEMA).groupBy("shard")
        responses = flat_map_cogroups(
            requests, lower_order.groupBy("shard"), level.tell, CELL_SCHEMA
        )
        ngrams = workspace.staged(
            _cogroup_by_block(ngrams, responses, level.inherit, ngram_schema)
        )

        partial_stats = flat_map_rows(ngrams, level.weigh, CELL_SCHEMA).groupBy("shard")
        selections = output_workspace.staged(
            flat_map_groups(partial_stats, level.judge, f"{CELL_SCHEMA}, size bigint")
        )
        weight_responses = selections.filter("block >= 0")
        retained = selections.filter("block < 0")
        ngram_nodes = output_workspace.staged(
            _cogroup_by_block(ngrams, weight_responses, level.refine, _NODES_SCHEMA)
        )
    return ngram_nodes.union(retained.selectExpr("shard", "'contexts'", "size", "data"))


def _build_key_filter(nodes: DataFrame, min_count: int) -> BitFilter:
    """Build a bit filter of the keys in ``nodes`` whose count is at least ``min_count``."""
    n_keys = nodes.agg(F.sum("size")).first()[0] or 0
    width = min(n_keys.bit_length() + 5, FILTER_BITS)

    def build_segment(data: bytes) -> list:
        keys, counts, *_ = shards.unpacked_by_key(data)
        slots = (keys[counts >= min_count] >> np.uint64(64 - width)).view(np.int64)
        if not len(slots):
            return [[], []]
        flags = np.zeros(slots[-1] - (slots[0] & ~7) + 1, bool)
        flags[slots - (slots[0] & ~7)] = True
        return [slots[:1] >> 3, [np.packbits(flags, bitorder="little").tobytes()]]

    # Shards cover disjoint key ranges, so one level's segments only add up to the filter's size.
    segments = flat_map_rows(
        nodes.select("data"), build_segment, "first bigint, bits binary"
    ).toArrow()
    bits = np.zeros(1 << width - 3, np.uint8)
    for offset, segment in zip(
        segments["first"].to_pylist(), as_bytes(segments["bits"])
    ):
        bits[offset : offset + len(segment)] |= np.frombuffer(segment, np.uint8)
    return BitFilter(bits, width)


@dataclass(frozen=True)
class _UnigramModel:
    tokens: int
    vocabulary: int
    pseudo_count: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        smoothed_total = self.tokens + self.pseudo_count * (self.vocabulary + 1)
        return (counts + self.pseudo_count) / smoothed_total


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count of each text, including end tokens."""
    words = lexer.split(texts, lower=True)
    return np.insert(words.hashes(), words.bounds[1:], _END_TOKEN), words.counts + 1


def _has_context(sizes: np.ndarray, depth: int) -> np.ndarray:
    """Mark tokens with at least ``depth`` preceding tokens, counting an end token before each text."""
    mask = np.ones(sizes.sum(), bool)
    doc_starts = np.cumsum(sizes) - sizes
    for offset in range(depth - 1):
        mask[doc_starts[sizes > offset] + offset] = False
    return mask


def _count_tokens(sharding: Sharding, texts: list[bytes]) -> list:
    tokens = HashGrouping(
        np.concatenate(
            [_hash_tokens(text_slice)[0] for text_slice in split_into_slices(texts)]
        )
    )
    return sharding.cells(0, tokens.keys, tokens.counts())


def _sum_token_counts(cells: pa.Table) -> list:
    keys, counts = shards.unpack_cells(cells)
    tokens = HashGrouping(keys)
    data = shards.pack_with_delta_keys(tokens.keys, tokens.sums(counts))
    return [cells["shard"][:1], [b"counts"], [len(tokens.keys)], [data], [counts.sum()]]


@dataclass(frozen=True)
class _Level:
    """Executor-side steps for building one level of the tree, in execution order."""

    depth: int
    min_count: int
    min_divergence: float
    root: _UnigramModel
    sharding: Sharding

    def count(self, texts: list[bytes], candidate_filter: BitFilter) -> list:
        """Count a block's n-grams. Suffixes are derivable from key and context, so are not shuffled."""

        def extract_ngrams(text_slice: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            suffixes, sizes = _hash_tokens(text_slice)
            for _ in range(self.depth - 1):
                suffixes = lexer.chain_hashes(np.roll(suffixes, 1), suffixes)
            contexts = np.roll(suffixes, 1)
            indices = np.flatnonzero(
                candidate_filter.passes(contexts) & _has_context(sizes, self.depth)
            )
            return (
                lexer.chain_hashes(contexts[indices], suffixes[indices]),
                contexts[indices],
            )

        keys, contexts = map(
            np.concatenate, zip(*map(extract_ngrams, split_into_slices(texts)))
        )
        ngrams = HashGrouping(keys)
        return self.sharding.cells(
            0, ngrams.keys, contexts[ngrams.examples()], ngrams.counts()
        )

    def add_up(self, cells: pa.Table) -> list:
        """Sum the n-gram counts and drop singletons, whose mass goes to the backoff term."""
        keys, contexts, counts = shards.unpack_cells(cells)
        ngrams = HashGrouping(keys)
        counts = ngrams.sums(counts)
        indices = np.flatnonzero(counts > 1)
        data = shards.pack_with_delta_keys(
            ngrams.keys[indices], contexts[ngrams.examples()[indices]], counts[indices]
        )
        return [cells["shard"][:1], [data]] if len(indices) else [[], []]

    def ask(self, block_id: int, data: bytes) -> list:
        """Build lookup requests for contexts and suffixes, with each context's repeats in this block."""
        keys, contexts, counts = shards.unpacked_by_key(data)
        lower_order = _lower_order_ngrams(keys, contexts)
        repeats = lower_order.sums(np.concatenate([counts - 1, np.zeros_like(counts)]))
        return self.sharding.cells(block_id, lower_order.keys, repeats)

    def tell(self, requests: pa.Table, lower_order: pa.Table) -> list:
        """Return each requested n-gram's count, repeats as a context and, if stored, probability."""
        if not len(requests):
            return [[]] * 3
        lookup_keys, repeats = shards.unpack_cells(requests)
        key_groups = HashGrouping(lookup_keys)
        counts, *probs = _lookup_node_values(
            lower_order, key_groups.keys, 1 + (self.depth > 1)
        )
        columns = (counts, key_groups.sums(repeats), *probs)
        group_ids = key_groups.numbers()
        return shards.build_response_cells(
            requests, *[column[group_ids] for column in columns]
        )

    def inherit(self, block: pa.Table, responses: pa.Table) -> list:
        """Join the lookup responses to the n-grams and drop the candidate filter's false positives."""
        keys, contexts, counts = shards.unpack_cells(block)
        context_indices, suffix_indices = np.split(
            _lower_order_ngrams(keys, contexts).numbers(), 2
        )
        lower_order_counts, repeats, *stored_probs = shards.answered(responses)
        probs = (
            stored_probs[0].view(float)
            if stored_probs
            else self.root.probabilities(lower_order_counts)
        )
        lower_order_counts = lower_order_counts[context_indices]
        repeats = repeats[context_indices]
        columns = (
            keys,
            contexts,
            counts,
            lower_order_counts,
            repeats,
            probs[suffix_indices],
        )
        indices = np.flatnonzero(lower_order_counts >= self.min_count)
        data = shards.pack_with_delta_keys(*[column[indices] for column in columns])
        return [block["block"], [data]] if len(indices) else [[], []]

    def weigh(self, block_id: int, data: bytes) -> list:
        """Sum the leave-one-out log-likelihood ratios against the parent, per context and weight."""
        _, contexts, counts, context_counts, repeats, parent_probs = (
            shards.unpacked_by_key(data)
        )
        gain = ((counts - 2) / parent_probs.view(float) - (repeats - 1)) / (
            context_counts - 1
        )
        with np.errstate(divide="ignore"):
            log_ratios = [counts * np.log1p(weight * gain) for weight in WEIGHTS]
        by_context = HashGrouping(contexts.view(np.uint64))
        totals = (
            context_counts[by_context.examples()],
            repeats[by_context.examples()],
            *map(by_context.sums, [counts, *log_ratios]),
        )
        return self.sharding.cells(block_id, by_context.keys, *totals)

    def judge(self, partial_stats: pa.Table) -> list:
        """Select and return each context's weight index, and emit retained contexts as block -1."""
        keys, context_counts, repeats, counts, *log_ratios = shards.unpack_cells(
            partial_stats
        )
        by_context = HashGrouping(keys)
        context_counts = context_counts[by_context.examples()]
        repeats = repeats[by_context.examples()]
        singletons = context_counts - by_context.sums(counts)
        repeat_fraction = np.where(singletons > 0, repeats / (context_counts - 1), 0)
        divergences = np.round(
            [
                by_context.sums(log_ratio.view(float))
                + singletons * np.log1p(-weight * repeat_fraction)
                for weight, log_ratio in zip(WEIGHTS, log_ratios)
            ],
            4,
        )
        is_retained = divergences.max(axis=0) >= self.min_divergence
        weight_indices = (len(WEIGHTS) - divergences[::-1].argmax(axis=0)) * is_retained
        columns = by_context.keys, context_counts, repeats, weight_indices
        retained_data = shards.pack_with_delta_keys(
            *[column[is_retained] for column in columns]
        )
        shard_ids, block_ids, data = shards.build_response_cells(
            partial_stats, weight_indices[by_context.numbers()]
        )
        return [
            [*shard_ids, shard_ids[0]],
            [*block_ids, -1],
            [*data, retained_data],
            [*[0] * len(shard_ids), is_retained.sum()],
        ]

    def refine(self, block: pa.Table, weight_responses: pa.Table) -> list:
        """Emit the retained counts, and each n-gram's interpolated probability for the next level."""
        keys, contexts, counts, context_counts, repeats, parent_probs = (
            shards.unpack_cells(block)
        )
        (weight_indices,) = shards.answered(weight_responses)
        weight_indices = weight_indices[
            HashGrouping(contexts.view(np.uint64)).numbers()
        ]
        probs = _interpolate_probabilities(
            parent_probs.view(float), counts, context_counts, repeats, weight_indices
        )
        indices = np.flatnonzero(weight_indices)
        retained_data = shards.pack_with_delta_keys(keys[indices], counts[indices])
        parts = [retained_data, shards.pack_with_delta_keys(keys, counts, probs)]
        return [
            block["block"].to_pylist() * 2,
            [b"counts", b"runs"],
            [len(indices), len(keys)],
            parts,
        ]


def _lower_order_ngrams(keys: np.ndarray, contexts: np.ndarray) -> HashGrouping:
    contexts = contexts.view(np.uint64)
    return HashGrouping(
        np.concatenate([contexts, lexer.unchain_hashes(keys, contexts)])
    )


def _interpolate_probabilities(
    parent_probs: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    repeats: np.ndarray,
    weight_indices: np.ndarray,
) -> np.ndarray:
    mass_per_count = _WEIGHT_BY_INDEX[weight_indices] / context_counts
    return (
        mass_per_count * np.maximum(counts - 1, 0)
        + (1 - mass_per_count * repeats) * parent_probs
    )


def _lookup_node_values(
    nodes: pa.Table, lookup_keys: np.ndarray, columns: int
) -> list[np.ndarray]:
    """Look up the first ``columns`` value columns for sorted, distinct keys. Missing keys get 0."""
    values = [np.zeros(len(lookup_keys), np.int64) for _ in range(columns)]
    for data in as_bytes(nodes["data"]):
        keys, *stored_columns = shards.unpacked_by_key(data)
        indices = lexer.find_sorted_indices(lookup_keys, keys)
        for column, stored_column in zip(values, stored_columns):
            column[indices[indices >= 0]] = stored_column[indices >= 0]
    return values


def _serve_lookups(requests: pa.Table, nodes: pa.Table) -> list:
    """Return each requested key's count, plus its repeats and weight index if it is a context."""
    if not len(requests):
        return [[]] * 3
    key_groups = HashGrouping(*shards.unpack_cells(requests))
    is_context = pc.equal(nodes["part"], "contexts")
    context_counts, repeats, weight_indices = _lookup_node_values(
        nodes.filter(is_context), key_groups.keys, 3
    )
    (counts,) = _lookup_node_values(
        nodes.filter(pc.invert(is_context)), key_groups.keys, 1
    )
    group_ids = key_groups.numbers()
    return shards.build_response_cells(
        requests,
        *[
            column[group_ids]
            for column in (counts | context_counts, repeats, weight_indices)
        ],
    )


def _encode_block(texts: list[bytes], doc_ids: pa.Array) -> list:
    """Dictionary-encode a block of texts as distinct token hashes, token ids and text lengths."""
    hashes, sizes = map(
        np.concatenate, zip(*map(_hash_tokens, split_into_slices(texts)))
    )
    tokens = HashGrouping(hashes)
    data = shards.pack_with_delta_keys(
        tokens.keys, tokens.numbers().astype(np.int64), sizes
    )
    return [[doc_ids.to_pylist()], [len(hashes)], [data]]


@dataclass(frozen=True)
class _Scorer:
    """The two passes over a block from ``_encode_block``: build lookup requests, then score."""

    retained: BitFilter
    depth: int
    root: _UnigramModel
    sharding: Sharding

    def ask(self, block_id: int, data: bytes) -> list:
        words, token_ids, sizes = shards.unpacked_by_key(data)
        keys = np.concatenate(
            [words, *[keys for *_, keys in self._states(words, token_ids, sizes)]]
        )
        keys.sort()
        return self.sharding.cells(block_id, keys[np.diff(keys, prepend=~keys[:1]) > 0])

    def score(self, block: pa.Table, responses: pa.Table) -> list:
        words, token_ids, sizes = shards.unpack_cells(block)
        states = list(self._states(words, token_ids, sizes))
        keys_by_depth = [words, *[keys for *_, keys in states]]
        ids_by_depth = np.split(
            HashGrouping(np.concatenate(keys_by_depth)).numbers(),
            np.cumsum([*map(len, keys_by_depth)]),
        )
        counts, repeats, weight_indices = shards.answered(responses)

        lower_order_ids, doc_starts = (
            ids_by_depth[0][token_ids],
            np.cumsum(sizes) - sizes,
        )
        probs = self.root.probabilities(counts[ids_by_depth[0]])[token_ids]
        base_scores = np.add.reduceat(np.log10(probs), doc_starts)
        n_known = np.add.reduceat(
            (counts[ids_by_depth[0]] > 0)[token_ids], doc_starts, dtype=np.int64
        )
        for (positions, needs_lookup, _), level_ids in zip(states, ids_by_depth[1:]):
            ngram_ids = np.zeros_like(lower_order_ids)
            ngram_ids[needs_lookup] = level_ids
            positions = positions[weight_indices[lower_order_ids[positions - 1]] > 0]
            context_stats = [
                column[lower_order_ids[positions - 1]]
                for column in (counts, repeats, weight_indices)
            ]
            probs[positions] = _interpolate_probabilities(
                probs[positions], counts[ngram_ids[positions]], *context_stats
            )
            lower_order_ids = ngram_ids
        scores = np.add.reduceat(np.log10(probs), doc_starts)
        return [pc.list_flatten(block["doc_ids"]), sizes, n_known, base_scores, scores]

    def _states(
        self, words: np.ndarray, token_ids: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the token positions, lookup mask and lookup keys for each depth below the root.

        The positions are those of tokens whose context may be retained. An n-gram is looked up
        either for its count after such a context, or because it may be a retained context itself.
        """
        ngrams = words[token_ids]
        is_context = self.retained.passes(words)[token_ids]
        for depth in range(1, self.depth + 1):
            follows_context = np.roll(is_context, 1) & _has_context(sizes, depth)
            ngrams = lexer.chain_hashes(np.roll(ngrams, 1), ngrams)
            is_context = self.retained.passes(ngrams) if depth < self.depth else False
            needs_lookup = follows_context | is_context
            yield np.flatnonzero(follows_context), needs_lookup, ngrams[needs_lookup]
