"""Corpus-wide exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every
residue. Any two occurrences of a passage therefore land on cover positions at a common offset
within one period, wherever each starts (Burkhardt and Kärkkäinen, 2003). So only the short n-grams
at cover positions, the *anchors*, are counted across the corpus: five per 21 words. Each anchor is
extended to its *context*, the words of all full windows that contain it. If a context is
duplicated, so are all its windows. An anchor that occurs in different contexts is *mixed*, and only
windows around mixed anchors are counted individually.

Hashes are shuffled as arrays to bounded-size shards for counting. Both counting passes report the
*unique* entries, and a document's remaining contexts and windows are treated as duplicates.
Occurrences are never paired or collected, so even a passage with a billion copies emits only one
entry per batch of texts.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import words as lexer
from feedmill.llm.tables import (
    VARIANT_TYPE,
    select_with_compact_doc_key,
    join_by_document,
    staged,
)
from feedmill.llm.tasks import (
    as_bytes,
    to_list_array,
    from_list_array,
    split_into_slices,
    flat_map_groups,
    flat_map_texts,
    with_text_columns,
)

# The perfect difference set of order four: every nonzero difference modulo 21 occurs exactly once.
PERIOD = 21
DIFFERENCE_COVER = (0, 1, 4, 14, 16)

# Bytes of input text per shard. Tasks also hash and emit text in batches of this size.
SHARD_BYTES = 8 << 20

# Entry flags: another entry matches both hashes (_COPIED), or only the ``high`` hash (_MIXED).
_COPIED, _MIXED = 1, 2

_POSITION_FIELDS = {
    "doc_id": "bigint",
    "variant": VARIANT_TYPE,
    "start": "int",
    "flags": "tinyint",
}
_ENTRY_FIELDS = {"high": "bigint", "low": "bigint", **_POSITION_FIELDS}
_MASKS_SCHEMA = f"doc_id bigint, variant {VARIANT_TYPE}, lone binary, mixed binary"
_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, spans {lexer.SPANS_TYPE}"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    period: int = PERIOD,
    cover: tuple[int, ...] = DIFFERENCE_COVER,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and matched exactly; windows are compared by 128-bit hash.
    All occurrences are removed, including repeats within a document, so no tie-breaking is needed.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the removed ``spans`` as half-open ranges of word indices. Other columns are ignored. A null
    text has no words and stays null. Texts shorter than the window are unchanged, and long texts
    are not truncated. Duplicate rows count as copies of each other; ids may be null or non-unique.
    Empty input produces empty output.
    """
    finder = _DuplicateFinder(window, period, cover)
    docs = select_with_compact_doc_key(docs)
    shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // SHARD_BYTES + 1

    # The masks are much smaller than the texts, so use a hash join to avoid sorting the texts.
    anchor_masks = staged(
        _count_hashes(docs, finder.anchors, shards, scatter=True), "anchors"
    )
    docs = join_by_document(docs, anchor_masks.hint("shuffle_hash"))
    window_masks = _count_hashes(
        docs.filter(F.length(F.nvl("mixed", F.lit(b""))) > 0), finder.windows, shards
    )
    window_masks = window_masks.selectExpr("doc_id", "variant", "lone AS lone_windows")
    deduplicated = with_text_columns(
        join_by_document(docs, window_masks.hint("shuffle_hash")).withColumn(
            "has_text", F.isnotnull("text")
        ),
        finder.cut,
        _RESULT_SCHEMA,
        reads=["text", "lone", "mixed", "lone_windows"],
        keep=["doc_id", "has_text"],
    )
    return deduplicated.withColumn(
        "text", F.when(F.col("has_text"), F.col("text"))
    ).drop("has_text")


def _count_hashes(
    docs: DataFrame, hashed: Callable, shards: int, scatter: bool = False
) -> DataFrame:
    """Count the hash pairs produced by ``hashed`` and return two word bitmasks per document.

    ``lone`` marks entries for which no duplicate was found. ``mixed`` marks at least one copy of
    each entry whose high hash also occurs with a different low hash.

    With ``scatter``, a high hash known to be mixed is spread across shards to avoid skew. Copies
    may then land in different shards, in which case they are all marked as mixed.
    """
    emit_entries = partial(_emit_entries, hashed, shards, scatter)
    entries = flat_map_texts(
        docs, emit_entries, _packet_schema(_ENTRY_FIELDS), SHARD_BYTES
    )
    positions = flat_map_groups(
        entries.groupBy("shard"),
        partial(_reduce_shard, shards),
        _packet_schema(_POSITION_FIELDS),
    )
    return flat_map_groups(positions.groupBy("shard"), _build_masks, _MASKS_SCHEMA)


def _emit_entries(
    hashed: Callable,
    shards: int,
    scatter: bool,
    texts: list[bytes],
    ids: pa.Array,
    variants: pa.Array,
    *masks: pa.Array,
) -> list:
    """Hash a batch of texts, deduplicate the entries and pack them by target shard."""
    slice_entries, offset = [], 0
    for text_slice in split_into_slices(texts):
        words = lexer.split(text_slice)
        word_indices, high, low = hashed(
            words, *(mask.slice(offset, len(text_slice)) for mask in masks)
        )
        doc_indices = np.searchsorted(words.bounds, word_indices, side="right") - 1
        slice_entries.append(
            (high, low, doc_indices + offset, word_indices - words.bounds[doc_indices])
        )
        offset += len(text_slice)
    high, low, doc_indices, starts = map(np.concatenate, zip(*slice_entries))
    distinct, flags = _deduplicate_entries(high, low, np.zeros(len(high), np.int8))

    high = high[distinct].view(np.int64)
    low = low[distinct].view(np.int64)
    shard_keys = np.where(_is_run_start(high), high, low) if scatter else high
    positions = [
        ids.take(doc_indices[distinct]),
        variants.take(doc_indices[distinct]),
        starts[distinct].astype(np.int32),
    ]
    return _pack_by_shard(shard_keys, shards, [high, low, *positions, flags])


def _reduce_shard(shards: int, packets: pa.Table) -> list:
    """Return the positions of a shard's unique and mixed entries, resharded by document key."""
    high, low, *positions, flags = _unpack_packets(packets, _ENTRY_FIELDS)
    distinct, flags = _deduplicate_entries(*map(np.asarray, (high, low, flags)))
    should_emit = flags != _COPIED
    ids, variants, starts = (column.take(distinct[should_emit]) for column in positions)

    doc_keys = np.array(ids.fill_null(0)).view(np.uint64)
    if variants.null_count < len(variants):
        filled_variants = variants.fill_null(0)
        doc_keys ^= np.frombuffer(filled_variants.buffers()[1], np.uint64)[
            : 2 * len(filled_variants) : 2
        ]
    shard_keys = lexer.chain_hashes(doc_keys, doc_keys).view(np.int64)
    return _pack_by_shard(
        shard_keys, shards, [ids, variants, starts, flags[should_emit]]
    )


def _build_masks(packets: pa.Table) -> list:
    """Build the ``lone`` and ``mixed`` bitmasks for each document, without trailing zero bytes."""
    positions = pa.table(
        _unpack_packets(packets, _POSITION_FIELDS), names=list(_POSITION_FIELDS)
    )
    docs = positions.group_by(["doc_id", "variant"], use_threads=False).aggregate(
        [("start", "list"), ("flags", "list")]
    )
    (starts, bounds), (flags, _) = from_list_array(docs["start_list"]), from_list_array(
        docs["flags_list"]
    )
    doc_indices = np.repeat(np.arange(len(docs)), np.diff(bounds))

    def pack_masks(is_marked: np.ndarray) -> list[bytes]:
        byte_sizes = np.maximum.reduceat(
            np.where(is_marked, starts // 8 + 1, 0), bounds[:-1]
        )
        offsets = np.append(0, np.cumsum(byte_sizes))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[8 * offsets[doc_indices[is_marked]] + starts[is_marked]] = True
        data = np.packbits(bits).tobytes()
        return [data[start:end] for start, end in zip(offsets[:-1], offsets[1:])]

    return [
        docs["doc_id"],
        docs["variant"],
        pack_masks(flags & _COPIED == 0),
        pack_masks(flags & _MIXED > 0),
    ]


def _deduplicate_entries(
    high: np.ndarray, low: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one entry index per distinct hash pair, in hash order, with its updated flags."""
    order = np.argsort(high)
    is_run_start = _is_run_start(high[order])
    run_ids = np.cumsum(is_run_start) - 1
    is_mixed_run = np.zeros(len(order), bool)
    is_mixed_run[
        run_ids[
            (_is_run_start(low[order]) & ~is_run_start) | (flags[order] & _MIXED > 0)
        ]
    ] = True
    is_mixed = is_mixed_run[run_ids]
    order[is_mixed] = order[is_mixed][
        np.lexsort((low[order[is_mixed]], run_ids[is_mixed]))
    ]

    pair_starts = np.flatnonzero(is_run_start | _is_run_start(low[order]))
    is_duplicate = (np.diff(pair_starts, append=len(order)) > 1) | (
        flags[order[pair_starts]] & _COPIED > 0
    )
    return order[pair_starts], (
        is_duplicate * _COPIED + is_mixed[pair_starts] * _MIXED
    ).astype(np.int8)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _packet_schema(columns: dict[str, str]) -> str:
    return ", ".join(
        [
            "shard int",
            *(f"{name} array<{data_type}>" for name, data_type in columns.items()),
        ]
    )


def _pack_by_shard(shard_keys: np.ndarray, shards: int, columns: list) -> list:
    """Partition the columns by shard key, returning one row of arrays per non-empty shard."""
    shard_ids = (shard_keys % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(_is_run_start(shard_ids[order]))
    bounds = np.append(shard_starts, len(order))
    return [
        shard_ids[order[shard_starts]],
        *(to_list_array(pc.take(column, order), bounds) for column in columns),
    ]


def _unpack_packets(packets: pa.Table, columns: dict[str, str]) -> list[pa.Array]:
    return [pc.list_flatten(packets[name]).combine_chunks() for name in columns]


@dataclass(frozen=True)
class _DuplicateFinder:
    """The three passes over a slice of texts: hash anchors, hash windows and remove duplicates.

    The two hashing passes return word indices with their high and low hashes.
    """

    window: int
    period: int
    cover: tuple[int, ...]

    def __post_init__(self):
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period:
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )
        if self.window < self.period:
            raise ValueError("the window must be at least as long as the period")

    @property
    def anchor(self) -> int:
        """Anchor length: the most words that fit in a window from any start in its first period."""
        return self.window - self.period + 1

    def anchors(self, words: lexer.Words) -> tuple[np.ndarray, ...]:
        starts = self._anchor_starts(words)
        doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        ngram_hashes = lexer.run_hashes(words.hashes(), self.anchor)
        radius = self.period - 1
        words_before = np.minimum(starts - words.bounds[doc_indices], radius)
        words_after = np.minimum(
            words.bounds[doc_indices + 1] - self.anchor - starts, radius
        )
        # Contexts are clipped at text boundaries, so the hash also encodes the anchor's offset.
        context_hashes = (words_before * self.period + words_after).view(np.uint64)
        for offset in (*range(-radius, radius, self.anchor), radius):
            context_hashes = lexer.chain_hashes(
                context_hashes,
                ngram_hashes[starts + np.clip(offset, -words_before, words_after)],
            )
        return starts, ngram_hashes[starts], context_hashes

    def windows(
        self, words: lexer.Words, _: pa.Array, mixed_masks: pa.Array
    ) -> tuple[np.ndarray, ...]:
        is_window_start = self._extended(words, _unpack_masks(words, mixed_masks))
        word_indices = np.flatnonzero(
            _any_in_window(is_window_start[::-1], self.window)[::-1]
        )
        hashes = replace(
            words, starts=words.starts[word_indices], ends=words.ends[word_indices]
        ).hashes()
        starts = np.flatnonzero(is_window_start[word_indices])
        hash_halves = [
            lexer.run_hashes(seed, self.window)[starts] for seed in (hashes, ~hashes)
        ]
        return word_indices[starts], *hash_halves

    def cut(
        self,
        texts: list[bytes],
        unique_anchor_masks: pa.Array,
        mixed_masks: pa.Array,
        unique_window_masks: pa.Array,
    ) -> list:
        words = lexer.split(texts)
        is_anchor = np.zeros(len(words.starts), bool)
        is_anchor[self._anchor_starts(words)] = True
        is_duplicate = self._extended(
            words, is_anchor & ~_unpack_masks(words, unique_anchor_masks)
        )
        is_duplicate |= self._extended(
            words, _unpack_masks(words, mixed_masks)
        ) & ~_unpack_masks(words, unique_window_masks)
        starts = np.flatnonzero(is_duplicate)
        doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self.window
        )
        starts -= words.bounds[doc_indices]

        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for doc_index, first, last in zip(
            doc_indices[is_span_start],
            starts[is_span_start],
            starts[np.roll(is_span_start, -1)],
        ):
            spans[doc_index].append((int(first), int(last) + self.window))
        cleaned_texts = [
            words.without(doc_index, *text_and_spans)
            for doc_index, text_and_spans in enumerate(zip(texts, spans))
        ]
        removed_counts = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        return [cleaned_texts, words.counts, removed_counts, spans]

    def _anchor_starts(self, words: lexer.Words) -> np.ndarray:
        n_starts = np.where(
            words.counts >= self.window, words.counts - self.anchor + 1, 0
        )
        doc_indices, period_indices = lexer.enumerate_groups(
            -(-n_starts // self.period)
        )
        starts = period_indices[:, None] * self.period + np.unique(
            np.mod(self.cover, self.period)
        )
        return (starts + words.bounds[doc_indices, None])[
            starts < n_starts[doc_indices, None]
        ]

    def _extended(self, words: lexer.Words, anchor_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the start positions of windows that contain a marked anchor."""
        n_windows = np.maximum(words.counts - self.window + 1, 0)
        run_lengths = np.column_stack([n_windows, words.counts - n_windows]).ravel()
        is_valid_start = np.repeat(np.tile([True, False], len(n_windows)), run_lengths)
        return _any_in_window(anchor_mask, self.period) & is_valid_start


def _any_in_window(mask: np.ndarray, length: int) -> np.ndarray:
    """Return, for each position ``i``, whether any of ``mask[i : i + length]`` is set."""
    mask, covered = mask.copy(), 1
    while covered < length:
        step = min(covered, length - covered)
        mask[:-step] |= mask[step:]
        covered += step
    return mask


def _unpack_masks(words: lexer.Words, masks: pa.Array) -> np.ndarray:
    """Unpack a slice's per-document bitmasks into one boolean per word."""
    masks = as_bytes(masks)
    bit_sizes = 8 * np.array([len(mask) for mask in masks])
    bits = np.unpackbits(np.frombuffer(b"".join(masks), np.uint8)).view(bool)
    is_marked = np.zeros(len(words.starts), bool)
    lengths = np.minimum(bit_sizes, words.counts)
    for word_offset, bit_offset, length in zip(
        words.bounds, np.cumsum(bit_sizes) - bit_sizes, lengths
    ):
        is_marked[word_offset : word_offset + length] = bits[
            bit_offset : bit_offset + length
        ]
    return is_marked
