"""Anchor-based substring deduplication matches a brute-force count of all windows."""

import random
from collections import Counter

import pytest

from feedmill.llm import substrings
from feedmill.llm.substrings import PERIOD, remove_duplicate_substrings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_hash_collision,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted, sum_shuffle_metric


def reference_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def sliding_windows(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, words in tokenized for ngram in sliding_windows(words)
    )
    for doc_id, words in tokenized:
        starts = [
            i for i, ngram in enumerate(sliding_windows(words)) if counts[ngram] > 1
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_reference(docs, rows, window=35, **cover):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in remove_duplicate_substrings(docs, window, **cover).collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


def test_finds_duplicate_passages_at_every_offset_pair(spark):
    texts = []
    for left_offset in range(PERIOD):
        for right_offset in range(PERIOD):
            passage = prose(
                left_offset * PERIOD + right_offset,
                35 - (left_offset == right_offset == 3),
            )
            texts += [
                " ".join(
                    [*prose(-len(texts) - side - 9000, offset), *passage, f"end{side}"]
                )
                for side, offset in enumerate((left_offset, right_offset))
            ]
    assert_matches_reference(documents(spark, texts), list(enumerate(texts)))


def test_small_vocabulary_with_custom_difference_cover(spark, huge):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_reference(
        documents(spark, texts), list(enumerate(texts)), 12, period=7, cover=(0, 1, 3)
    )


def test_handles_edge_case_rows(spark):
    duplicate_text = " ".join(prose(1, 40))
    long_doc_words = prose(2, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (20, " ".join(prose(3, 40))),
        (None, " ".join(prose(4, 50))),
        (None, " ".join(long_doc_words[-40:])),
        (21, " ".join(long_doc_words)),
        (22, "la " * 35),
        (23, "lo " * 36),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "variant", "start", "n_words"
    )
    assert_matches_reference(docs, rows)
    assert not remove_duplicate_substrings(docs.limit(0)).count()


def test_preserves_whitespace_around_removed_spans(spark):
    passage = " ".join(prose(5, 35))
    docs = documents(spark, [f"Title\n\n{passage}\nThe  end.", passage, None])
    assert collect_sorted(
        remove_duplicate_substrings(docs), "doc_id", "text", "spans"
    ) == [
        (0, "Title\n\n\nThe  end.", [(1, 36)]),
        (1, "", [(0, 35)]),
        (2, None, []),
    ]


def test_rejects_invalid_difference_cover(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        remove_duplicate_substrings(documents(spark, []), period=7, cover=(0, 1, 2))


def test_distinguishes_texts_with_same_doc_id(spark):
    text_a, text_b = find_hash_collision(spark)
    rows = [
        (None, text_a),
        (None, text_b),
        *[(7, " ".join(prose(n // 2, 40))) for n in range(3)],
    ]
    assert_matches_reference(make_df(spark, DOCS_SCHEMA, rows), rows)


def test_windows_inside_long_duplicate_are_not_shuffled(spark):
    texts = [
        " ".join([*prose(-n - 1, 50 + n), *prose(100 + n // 2, 20_000)])
        for n in range(6)
    ]
    docs = documents(spark, texts)
    assert sum_shuffle_metric(remove_duplicate_substrings(docs), "dataSize") < 4 * sum(
        map(len, texts)
    )
    assert_matches_reference(docs, list(enumerate(texts)))


def test_finds_duplicates_and_excerpts_across_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 2000)
    rng, source = random.Random(3), prose(6, 3000)
    texts = [" ".join(source[:1500])] * 3
    for n in range(150):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([15, 34, 35, 36, 60])]
        words = [
            *prose(1000 + n, n % 30),
            *excerpt,
            *prose(2000 + n, n % 7),
            *prose(7, 25),
        ]
        texts += [" ".join(words)] * (1 + (n % 10 == 0))
    assert_matches_reference(documents(spark, texts), list(enumerate(texts)))
