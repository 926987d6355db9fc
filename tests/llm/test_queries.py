"""Tests for the built-in queries on the sample corpus, using reference SQL or corpus labels."""

import html
import re
import zlib

import pyarrow as pa
import pytest

from feedmill.llm import queries
from feedmill.statements import load_statement
from tests.llm.corpus import load_corpus_into_duckdb
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def corpus(folder):
    return load_corpus_into_duckdb(folder)


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passages",
        "near_duplicate_groups",
        "quality_verdicts",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, folder, corpus, name):
    result = getattr(queries, name)(spark, folder)
    expected = corpus.sql(load_statement(name))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, folder, corpus):
    doc_ids = [
        doc_id for (doc_id,) in corpus.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in doc_ids]
    corpus.register("folds", pa.table({"doc_id": doc_ids, "held_out": held_out}))
    rows = queries.language_model_scores(spark, folder).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        corpus.sql(load_statement("unigram_scores")).fetchall(),
    )
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_identifies_language_of_held_out_documents(spark, folder, corpus):
    labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.document_languages(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) > 0.98 * len(is_correct)


def test_replaces_pii_and_secrets_and_preserves_other_texts(spark, folder, corpus):
    originals = dict(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    sensitive_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|AKIA\w+|[0-9a-f]{18,}"
    )
    rows = queries.pseudonymised_documents(spark, folder).collect()
    assert len(rows) == len(originals) and any(row.n_replaced for row in rows)
    for doc_id, text, n_replaced in rows:
        assert not any(
            value in text for value in sensitive_pattern.findall(originals[doc_id])
        )
        assert (text == originals[doc_id]) == (n_replaced == 0)
        assert re.search(r"\d", originals[doc_id]) or not n_replaced


def test_packed_sequences_are_nearly_full(spark, folder):
    packed = queries.packed_pieces(spark, folder)
    lengths = [
        length for _, length in packed.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) // 4096 + 2


def test_extracts_article_text_from_pages(spark, folder, corpus):
    def extract_article(page):
        blocks = re.split(
            "<p>", page.partition("<article>")[2].partition("</article>")[0]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = corpus.sql(
        "SELECT page_id, url, html FROM pages ORDER BY page_id"
    ).fetchall()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(queries.page_texts(spark, folder)) == expected
