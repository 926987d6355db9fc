"""Queries that apply the training-data operators to the tables in a data directory.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``benchmark`` has ``item_id`` and ``text``;
``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import cascade, language, suffix_tree, tables, tokens
from feedmill.llm.bin_slack import pack_windows
from feedmill.llm.decontamination import with_contamination
from feedmill.llm.main_text import with_main_text
from feedmill.llm.near_duplicates import find_duplicate_groups
from feedmill.llm.packing import SequenceCapacity, pack
from feedmill.llm.substrings import remove_duplicate_substrings
from feedmill.llm.surrogates import get_session_key, with_surrogates


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    docs_df = tables.read(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = language.fit(docs_df.filter("NOT held_out"))
    return language.with_language(docs_df, model, keep=["doc_id", "held_out"])


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs_df = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs_df, get_session_key(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    deduped_df = remove_duplicate_substrings(
        tables.read(spark, data_dir, "documents"), window=35
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s++|(?<! ))", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    capacity = SequenceCapacity()
    pieces_df = tokens.word_pieces(
        tables.read(spark, data_dir, "documents"), capacity.tokens
    )
    return pack(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def window_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 1024
) -> DataFrame:
    """Return each document piece's position in windows packed by minimum bin slack."""
    pieces_df = tokens.byte_pieces(tables.read(spark, data_dir, "documents"), capacity)
    return pack_windows(pieces_df, capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity of four-word shingles."""
    docs_df = tables.read(spark, data_dir, "documents")
    return find_duplicate_groups(docs_df, shingle_words=4, percent=80).drop("variant")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and if it is kept."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs_df = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    results_df = cascade.with_filter_results(
        docs_df, cascade.ordered(docs_df, report=metric_cols), metric_cols
    )
    base_failed = cascade.TOO_SHORT.rejects(F.col) | cascade.REPETITIVE.rejects(F.col)
    return results_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    docs_df, benchmark_df = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(
        docs_df, benchmark_df, min_words=10, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a model fit on the 90% that are not ``held_out``."""
    docs_df = tables.read(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = suffix_tree.fit(docs_df.filter(~held_out))
    return suffix_tree.score_documents(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = with_main_text(
        tables.read(spark, data_dir, "pages"), keep=["page_id", "url"]
    )
    return pages_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by id. Null ids get no fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
