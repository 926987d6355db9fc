"""Test decontamination, checking automaton matches against a brute-force n-gram search."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.automaton import ItemAutomaton, tokenize_and_normalise
from feedmill.llm.decontamination import decontaminate, with_contamination
from feedmill.session import defaults
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"
SENTENCES_STRATEGY = st.lists(
    st.lists(st.sampled_from("abC"), max_size=14).map(", ".join), max_size=5
)


def reference_contamination(text, items, min_words=10, min_coverage=1.0):
    def split_words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        ngram_size = min(min_words, math.ceil(min_coverage * len(item_words)))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), matched_positions, matched_ids


@given(
    SENTENCES_STRATEGY,
    SENTENCES_STRATEGY.filter(len),
    st.integers(1, 6),
    st.sampled_from([0.5, 1.0]),
)
@settings(deadline=None, max_examples=400)
def test_automaton_matches_reference(items, texts, min_words, min_coverage):
    automaton = ItemAutomaton(
        range(len(items)), [*map(str.encode, items)], min_words, min_coverage
    )
    spans_per_text, ids_per_text = automaton.matches(
        tokenize_and_normalise([*map(str.encode, texts)])
    )
    for text, spans, matched_ids in zip(texts, spans_per_text, ids_per_text):
        matched_positions = {position for span in spans for position in range(*span)}
        assert (matched_positions, matched_ids) == reference_contamination(
            text, enumerate(items), min_words, min_coverage
        )[1:]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_edge_cases_match_reference_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    first_passage = prose(1, 30)
    second_passage = prose(2, 12)
    items = [
        (10, " ".join(first_passage)),
        (9, " ".join(first_passage[5:20])),
        (9, " ".join(first_passage[5:20])),
        (None, " ".join(second_passage)),
        (3, "Short, item!"),
        (4, None),
        (5, "..."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "-".join(first_passage[3:16]).upper(),
        " ".join(first_passage[:9]),
        " ".join(["a short item and", *second_passage]),
        " ".join([*prose(3, 100_000), *first_passage[-10:]]),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "spans", "items"
    )
    result_df = with_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), automaton_bytes=automaton_bytes
    )
    expected = [
        (
            doc_id,
            word_count,
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
        for doc_id, (word_count, matched_positions, matched_ids) in (
            (row_id, reference_contamination(text, items)) for row_id, text in rows
        )
    ]
    assert collect_sorted(result_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_decontaminate_removes_all_matches_and_preserves_clean_texts(spark):
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "red green blue")])
    texts = [
        "Say: red, GREEN blue. Done",
        "red red green blue green blue x",
        "Red green blue!",
    ]
    docs_df = documents(spark, [*texts, "red green", "", None])
    cleaned_df = decontaminate(
        with_conflicting_columns(docs_df, "rest", "cut"), items_df
    )
    assert cleaned_df.columns == ["doc_id", "text", "rest", "cut", "odd.name"]
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (0, "Say: . Done"),
        (1, " x"),
        (3, "red green"),
        (4, ""),
        (5, None),
    ]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 12])
def test_decontaminate_gives_same_result_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    prefix, overlap, suffix = (
        " ".join(prose(*args)) for args in [(1, 5), (2, 10), (3, 5)]
    )
    items = [
        f"{prefix} {overlap}",
        f"{overlap} {suffix}",
        "red green blue",
        "one two three",
    ]
    texts = [
        f"x {prefix} {overlap} {suffix} y",
        "x red one two three green blue y",
        "x one red green blue two three y",
        "red one two three green blue",
    ]
    docs_df = documents(spark, texts)
    items = make_df(spark, ITEMS_SCHEMA, enumerate(items))
    cleaned_df = decontaminate(docs_df, items, automaton_bytes=automaton_bytes)
    assert collect_sorted(cleaned_df) == [(0, "x  y"), (1, "x  y"), (2, "x  y")]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 12])
def test_items_are_neither_collected_nor_broadcast(spark, automaton_bytes, monkeypatch):
    docs_df = documents(spark, ["red green blue and one two three"])
    items_df = make_df(
        spark, ITEMS_SCHEMA, [(1, "red green blue"), (2, "one two three")]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            ItemAutomaton, "__init__", lambda *_: pytest.fail("built outside a task")
        )
        patch.setattr(
            spark.sparkContext, "broadcast", lambda _: pytest.fail("broadcast")
        )
        annotated_df = with_contamination(
            docs_df, items_df, automaton_bytes=automaton_bytes
        )
        cleaned_df = decontaminate(docs_df, items_df, automaton_bytes=automaton_bytes)
    assert collect_sorted(annotated_df, "n_hit", "items") == [(6, ["1", "2"])]
    assert collect_sorted(cleaned_df) == [(0, " and ")]


def test_more_partitions_than_automata(spark):
    docs_df = documents(spark, ["some words"])
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "some words")])
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted(
            with_contamination(docs_df, items_df), "n_hit", "items"
        ) == [(2, ["1"])]


def test_empty_tables(spark):
    docs_df = documents(spark, ["some words"])
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "some words")])
    assert collect_sorted(
        with_contamination(docs_df, items_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert not with_contamination(docs_df.limit(0), items_df).count()
    assert not decontaminate(docs_df.limit(0), items_df).count()
