"""Detect and remove passages of benchmark items in training text."""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.automaton import (
    ItemAutomaton,
    NgramCandidates,
    group_hits_by_text,
    tokenize_and_normalise,
)
from feedmill.llm.shards import BitFilter
from feedmill.llm.tasks import (
    SLICE_BYTES,
    as_bytes,
    quoted,
    flat_map_groups,
    with_text_columns,
)
from feedmill.llm.words import SPANS_TYPE, Words
from feedmill.operators.ordering import slice_by_range, with_running_total
from feedmill.sources import files
from feedmill.sources.scratch import new_scratch_path

# Number of automata cached per worker, and log2 of the n-gram filter's maximum size in bits.
AUTOMATON_CACHE_SIZE = 4
FILTER_BITS = 27

_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, items array<string>"
_SPAN_REMOVAL_SCHEMA = "cut string, is_emptied boolean"
_AUTOMATON_SCHEMA = "automaton binary, grams array<bigint>, sizes array<int>"


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 1 << 20,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate each text with the word spans that match a benchmark item (``item_id``, ``text``).

    A match must be at least ``min_words`` words long or cover ``min_coverage`` of its item.
    Returns the ``keep`` columns (default: all) plus ``n_words``, ``n_hit``, ``spans`` (word index
    ranges, end exclusive) and ``items`` (distinct matched item ids, sorted as strings).

    Documents are not shuffled: tasks build automata from about ``automaton_bytes`` of items each,
    and matching tasks cache a few at a time. Texts are streamed without truncation, and a null
    text has no words. Duplicate rows get identical results. Items that tie for a passage are all
    listed; an item without words matches nothing, and one with a null id matches but is not
    listed. If ``items`` is empty, nothing matches. Existing columns named like an output column
    are replaced. Empty input gives an empty result.
    """
    automata = _build_automata(items, min_words, min_coverage, automaton_bytes)
    slice_bytes = automata.slice_bytes
    return with_text_columns(
        docs,
        _make_span_marker(automata),
        _MATCH_SCHEMA,
        keep=keep,
        slice_bytes=slice_bytes,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove the spans found by ``with_contamination`` from ``text``.

    Spans from all automata are removed together, repeating until removal creates no new matches,
    so ``automaton_bytes`` does not affect the result. Rows that lose all their words are dropped.
    Clean, empty and null texts are left unchanged, as are all other columns.
    """
    automata = _build_automata(items, min_words, min_coverage, automaton_bytes)
    df = docs.select(F.struct("*").withField("text", F.lit("")).alias("rest"), "text")
    cleaned_df = with_text_columns(
        df,
        _make_span_remover(automata),
        _SPAN_REMOVAL_SCHEMA,
        slice_bytes=automata.slice_bytes,
    )
    df = cleaned_df.filter("NOT is_emptied").select(
        "rest", F.coalesce("cut", "text").alias("text")
    )
    columns = [
        name if name == "text" else f"rest.{quoted(name)}" for name in docs.columns
    ]
    return df.select(*columns)


@dataclass(frozen=True)
class _DistributedAutomata:
    """Automata distributed to executors as Spark files, with one filter over all their n-grams.

    Few of a text's n-grams pass the filter, and an automaton is loaded only if it contains one.
    """

    names: Sequence[str] = ()
    gram_sizes: Sequence[int] = ()
    filter_name: str = ""

    @property
    def slice_bytes(self) -> int:
        """Bytes of text per slice, raised to amortise reloads when the automata exceed the cache."""
        return 8 << 20 if len(self.names) > AUTOMATON_CACHE_SIZE else SLICE_BYTES

    def matches(self, words: Words) -> tuple[list[list[tuple[int, int]]], list[set]]:
        """Return each text's matched spans and item ids, as one automaton over all items would."""
        candidates = NgramCandidates(
            words,
            self.gram_sizes,
            lambda ngrams: _load_filter(self.filter_name).passes(ngrams),
        )
        hits = (
            hit
            for name in self.names
            if (candidate_ranges := candidates.stretches(_load_ngrams(name)))
            for hit in _load_automaton(name).hits(candidates, candidate_ranges)
        )
        return group_hits_by_text(words, hits)


@lru_cache(maxsize=AUTOMATON_CACHE_SIZE)
def _load_automaton(name: str) -> ItemAutomaton:
    return pickle.loads(_read_spark_file_value(name, "automaton").as_buffer())


@lru_cache(maxsize=8 * AUTOMATON_CACHE_SIZE)
def _load_ngrams(name: str) -> np.ndarray:
    return _read_spark_file_value(name, "grams").values.to_numpy().view(np.uint64)


@lru_cache(maxsize=1)
def _load_filter(name: str) -> BitFilter:
    return pickle.loads(_read_spark_file_value(name, "filter").as_buffer())


def _read_spark_file_value(name: str, column: str) -> pa.Scalar:
    with pq.ParquetFile(SparkFiles.get(name)) as file:
        return file.read([column], use_threads=False)[column][0]


def _make_span_marker(automata: _DistributedAutomata):
    def mark_spans(texts: list[bytes]) -> list:
        words = tokenize_and_normalise(texts)
        spans, item_ids = automata.matches(words)
        hit_counts = [
            sum(end - start for start, end in text_spans) for text_spans in spans
        ]
        return [
            words.counts,
            hit_counts,
            spans,
            [sorted(ids - {None}) for ids in item_ids],
        ]

    return mark_spans


def _make_span_remover(automata: _DistributedAutomata):
    def remove_spans(texts: list[bytes]) -> list:
        cleaned_texts: list[bytes | None] = [None] * len(texts)
        is_emptied = [False] * len(texts)
        pending = dict(enumerate(texts))
        while pending:
            words = tokenize_and_normalise(list(pending.values()))
            spans, _ = automata.matches(words)
            for index, (row, word_count) in enumerate(
                zip(list(pending), words.counts.tolist())
            ):
                if spans[index]:
                    cleaned_texts[row] = pending[row] = words.without(
                        index, pending[row], spans[index]
                    )
                else:
                    is_emptied[row] = cleaned_texts[row] is not None and word_count == 0
                    del pending[row]
        return [cleaned_texts, is_emptied]

    return remove_spans


def _build_automata(
    items: DataFrame, min_words: int, min_coverage: float, automaton_bytes: int
) -> _DistributedAutomata:
    """Build automata on the executors, each from at most ``automaton_bytes`` of items plus one item."""
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    items = items.filter(F.length("text") > 0).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if not total_bytes:
        return _DistributedAutomata()
    shard_id = F.lit(0)
    if total_bytes > automaton_bytes:
        sort_columns = items.columns
        items = with_running_total(
            slice_by_range(items, [], sort_columns), [], sort_columns, F.length("text")
        )
        shard_id = F.expr(f"(running - 1) DIV {automaton_bytes}")

    def build_automaton(shard: pa.Table) -> list:
        ids = shard["item_id"].to_pylist()
        texts = as_bytes(shard["text"])
        automaton = ItemAutomaton(ids, texts, min_words, min_coverage)
        return [
            [pickle.dumps(automaton)],
            [automaton.grams.view(np.int64)],
            [automaton.gram_sizes],
        ]

    shards = items.select(shard_id.alias("portion"), "item_id", "text").groupBy(
        "portion"
    )
    automata_df, file_names = _distribute_to_executors(
        flat_map_groups(shards, build_automaton, _AUTOMATON_SCHEMA)
    )
    ngram_count, ngram_sizes = automata_df.agg(
        F.sum(F.size("grams")), F.flatten(F.collect_set("sizes"))
    ).first()
    _, (filter_name,) = _distribute_to_executors(
        _build_ngram_filter(automata_df, min(ngram_count.bit_length() + 8, FILTER_BITS))
    )
    return _DistributedAutomata(file_names, sorted(set(ngram_sizes)), filter_name)


def _distribute_to_executors(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Distribute one Parquet file per row to the executors; return the written rows and file names."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "automata")
    df.write.option("maxRecordsPerFile", 1).parquet(scratch_dir)
    # List files from row metadata, since Spark also writes a file for an empty first partition.
    written_df = spark.read.schema(df.schema).parquet(files.literal(scratch_dir))
    data_files = written_df.select(
        "_metadata.file_path", "_metadata.file_name"
    ).collect()
    # Let Spark fetch the files: Python tasks may not support the shared directory's file system.
    for file in data_files:
        spark.sparkContext.addFile(file.file_path)
    return written_df, [file.file_name for file in data_files]


def _build_ngram_filter(automata_df: DataFrame, index_bits: int) -> DataFrame:
    """Build the n-gram filter as a single row. The final task receives one row per 64-bit word."""

    def assemble_filter(bitmap_words: pa.Table) -> list:
        bitmap = np.zeros(1 << index_bits - 6, "<i8")
        bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return [[pickle.dumps(BitFilter(bitmap.view(np.uint8), index_bits))]]

    ngrams = automata_df.select(F.explode_outer("grams").alias("gram")).fillna(0)
    bit_positions = ngrams.select(
        F.shiftrightunsigned("gram", 64 - index_bits).alias("slot")
    )
    bitmap_words = bit_positions.groupBy(F.shiftright("slot", 6).alias("place"))
    bitmap_words = bitmap_words.agg(F.expr("bit_or(1L << int(slot & 63)) AS bits"))
    return flat_map_groups(bitmap_words.groupBy(), assemble_filter, "filter binary")
