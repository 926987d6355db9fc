"""Test that search matches brute-force BM25 while scoring few phrase-document pairs."""

import math
import random
from collections import Counter

import pytest

from feedmill.analytics import search as searching
from feedmill.analytics.search import search
from feedmill.cli import main
from tests import samples as make
from tests.support import assert_same_rows, make_df, collect_sorted

TEXTS_SCHEMA = "kind string, record_id string, content string"


def count_bigrams(text: str | None) -> Counter:
    normalized = (text or "").encode().lower().decode()
    return Counter(zip(normalized, normalized[1:]))


def reference_search(rows: list[tuple], phrases: list[str], top_k: int) -> list[tuple]:
    documents = [
        (kind, record_id, count_bigrams(text))
        for kind, record_id, text in rows
        if count_bigrams(text)
    ]
    doc_freqs = Counter(term for *_, term_freqs in documents for term in term_freqs)
    avg_doc_length = sum(term_freqs.total() for *_, term_freqs in documents) / len(
        documents
    )

    def score_bm25(phrase: str, term_freqs: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / avg_doc_length)
        return sum(
            math.log(
                1 + (len(documents) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * 2.2
            * term_freqs[term]
            / (term_freqs[term] + length_norm)
            for term in count_bigrams(phrase)
        )

    results = []
    for phrase in set(phrases):
        scored = [
            (kind, record_id, score_bm25(phrase, term_freqs))
            for kind, record_id, term_freqs in documents
        ]
        top_hits = sorted(scored, key=lambda hit: (-round(hit[2], 6), *hit))[:top_k]
        results += [
            (phrase, rank, *hit) for rank, hit in enumerate(top_hits, start=1) if hit[2]
        ]
    return results


def test_search_is_exact_despite_candidate_pruning(spark, huge, monkeypatch):
    """Documents use random characters with skewed frequencies; a third of them are identical."""
    rng = random.Random(3)
    alphabet = "aB 云🎈\nÄcdefghijklmnopqrstu"

    def generate_text(length: int) -> str:
        return "".join(
            rng.choices(alphabet, [1 / (n + 1) for n in range(len(alphabet))], k=length)
        )

    contents = [generate_text(rng.randrange(40)) for _ in range(1000)]
    contents += [*["Ab ab"] * 500, None, generate_text(9000)]
    rows = [
        (rng.choice(["post", "comment"]), str(n), content)
        for n, content in enumerate(contents)
    ]
    phrases = [generate_text(rng.randrange(2, 8)) for _ in range(60)]
    phrases += ["aB", "AB", "aB", "ä云", "zz", "a", ""]

    candidate_counts = []
    original_candidates = searching.candidates

    def spy_candidates(*dfs):
        pairs_df = original_candidates(*dfs)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(searching, "candidates", spy_candidates)
    result_df = search(make_df(spark, TEXTS_SCHEMA, rows), phrases, hits=5)
    assert_same_rows(result_df.collect(), reference_search(rows, phrases, 5))
    assert candidate_counts[0] < len(reference_search(rows, phrases, len(rows))) / 5


def test_search_cli_writes_top_hits(spark, make_dataset, open_store, tmp_path):
    data = make_dataset(
        stored_posts=[
            make.stored_post("p", 1, content="Green tea"),
            make.stored_post("q", 1),
        ],
        stored_comments=[
            make.stored_comment(comment_id, "p", content="green TEA")
            for comment_id in "dc"
        ],
    )
    store_args = ["--store", open_store().root, "--earlier", data.folder]
    main(
        [
            "search",
            *store_args,
            "tea",
            "zz",
            "--hits",
            "2",
            "--output",
            f"{tmp_path}/found",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/found")
    assert collect_sorted(result_df.drop("score")) == [
        ("tea", 1, "comment", "c"),
        ("tea", 2, "comment", "d"),
    ]
    assert (
        collect_sorted(result_df, "score")
        == [(pytest.approx(2 * math.log(1 + 0.5 / 3.5)),)] * 2
    )
