"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Covers null and empty text, unusual whitespace, non-Latin scripts and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÀB c d 漢字 😀",
    "x" * 70_000,
    "a\x00b \x00",
]


def prose(seed: int, word_count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(word_count)]


def documents(spark, texts):
    """Create a multi-partition DataFrame of the texts, with document IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df, *column_names):
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def load_corpus_into_duckdb(corpus_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{corpus_dir}/{name}.parquet')"
        )
    return connection


def find_hash_collision(spark) -> tuple[str, str]:
    """Return two texts of different lengths that have the same 32-bit hash."""
    texts_df = spark.range(400_000).selectExpr(
        "concat(id, repeat(concat(' w', id), id % 50)) AS text"
    )
    pairs_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(F.min("text"), F.max("text"))
        .toDF("_", "one", "two")
    )
    return pairs_df.orderBy(F.expr("abs(length(one) - length(two))").desc()).first()[1:]
