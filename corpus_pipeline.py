"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All but
the last preserve the ``documents`` schema and update ``n_chars`` when the text changes. Stages
accept nulls, duplicate rows, extra columns and empty tables; see their operators for details.

``python corpus_pipeline.py DATA OUTPUT`` writes the training sequences for a data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm import language, tables, tokens
from feedmill.llm.decontamination import decontaminate
from feedmill.llm.near_duplicates import deduplicated
from feedmill.llm.packing import SequenceCapacity, pack, build_sequences
from feedmill.llm.surrogates import pseudonymise, get_session_key
from feedmill.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not confidently classified as a labelled language.

    If the corpus has no language labels to train on, only documents without letters are dropped.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicated(docs, shingle_words=5, percent=80)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark table, and drop documents left empty as a result."""
    return _update_char_counts(
        decontaminate(docs, tables.read(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, without dropping any rows."""
    return _update_char_counts(pseudonymise(docs, get_session_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence."""
    capacity = SequenceCapacity()
    chunks = tokens.word_pieces(docs, capacity.tokens)
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")), capacity)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet in the shared directory."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.staged(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    build_sequences(run_pipeline(build_session(), args.data)).write.parquet(args.output)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    char_count = F.when(
        F.isnotnull("n_chars"), F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    return docs.withColumn("n_chars", F.coalesce(char_count, "n_chars"))


if __name__ == "__main__":
    main()
