"""Tests that each pipeline stage takes effect and preserves clean documents, on synthetic text."""

import pytest

import corpus_pipeline
from feedmill.llm import tables
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = " ".join(prose(0, 15))
CLEAN, OTHER, LONG = (
    " ".join(prose(seed, size)) for seed, size in ((1, 80), (2, 80), (3, 50_000))
)
TEXTS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, CLEAN),
    (3, f"{CLEAN} more"),
    (4, None),
    (5, ""),
    (6, "1 2 3"),
    (7, f"{OTHER} {BENCHMARK_ITEM}"),
    (8, BENCHMARK_ITEM),
    (9, "write to ann@example.com today"),
    (None, LONG),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, len(text or ""))
        for doc_id, text in TEXTS
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    docs = with_conflicting_columns(docs, "score", "kept", "n_replaced", "ids")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in cleaning_stages:
        docs = tables.staged(stage(spark, docs, folder), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    assert ids_by_stage == [
        [1, 1, 2, 3, 7, 8, 9, None],
        [1, 7, 8, 9, None],
        *[[1, 7, 9, None]] * 2,
    ]

    texts = dict(collect_sorted(docs, "doc_id", "text"))
    assert (texts[1], texts[7], texts[None]) == (CLEAN, f"{OTHER} ", LONG)
    assert "ann@" not in texts[9] and texts[9].endswith("@example.com today")
    assert not docs.filter("n_chars != length(text)").count()
    packed = packing_stage(spark, docs, folder)
    assert collect_sorted(packed.filter("piece = 0"), "doc_id") == [
        (1,),
        (7,),
        (9,),
        (None,),
    ]
    assert not packed.filter(
        "length(ids) != 4 * length OR offset + length > 4096"
    ).count()


def test_language_filter_keeps_valid_texts_in_unlabelled_corpus(spark, folder):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, CLEAN), (2, "1 2 3"), (3, None)])
    assert collect_sorted(
        corpus_pipeline.keep_identified(spark, docs, folder), "doc_id"
    ) == [(1,)]


def test_empty_corpus_produces_no_sequences(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert not corpus_pipeline.run_pipeline(spark, folder).count()
