"""Tests that duplicate groups match brute force and sketches estimate Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from feedmill.llm import hyperminhash as sketching
from feedmill.llm import near_duplicates, templates
from feedmill.llm.near_duplicates import deduplicated, find_duplicate_groups
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_hash_collision,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def reference_near_duplicates(texts, shingle_size, threshold_pct=80):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            min_id, max_id = sorted((groups[left], groups[right]))
            groups = [min_id if group == max_id else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate copies at varying edit distances, sliding windows, boilerplate and edge cases."""
    rng = random.Random(4)
    original = prose(1, 120)
    window_source = prose(2, 400)
    boilerplate = prose(3, 80)
    texts = [original] * 3
    for _ in range(70):
        edit_positions = set(rng.sample(range(120), rng.randrange(1, 6)))
        texts.append(
            [
                rng.choice("xyz") if i in edit_positions else word
                for i, word in enumerate(original)
            ]
        )
    texts += [window_source[start : start + 100] for start in range(0, 300, 8)]
    texts += [boilerplate + prose(10 + n, n) for n in range(0, 60, 2)]
    texts += [prose(100 + n // 2, 3 + n // 2 + n % 2) for n in range(40)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "A  b\nc",
        "a b C",
        "É",
        "é",
    ]


def get_duplicate_groups(docs, shingle_size, threshold_pct=80):
    result = find_duplicate_groups(docs, shingle_size, threshold_pct)
    return collect_sorted(result, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("size, percent", [(4, 80), (5, 60)])
def test_groups_match_brute_force(spark, size, percent):
    texts = generate_near_duplicate_texts()
    assert get_duplicate_groups(
        documents(spark, texts), size, percent
    ) == reference_near_duplicates(texts, size, percent)


def test_large_groups_stay_connected_across_blocks(spark, huge, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 3)
    monkeypatch.setattr(near_duplicates, "FEW_LINKS", 0)
    texts = generate_near_duplicate_texts()
    assert get_duplicate_groups(
        documents(spark, texts), 4
    ) == reference_near_duplicates(texts, 4)


def test_groups_templated_pages_exactly_without_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 40)
    monkeypatch.setattr(near_duplicates, "FEW_STRAY_BLOCKS", 1)
    monkeypatch.setattr(templates, "TILE_SETS", 16)
    rng = random.Random(2)
    passages = [prose(n, 38 + n % 5, 10**6) for n in range(1, 90)]
    texts = [
        " ".join(sum(rng.sample(passages, 3), prose(0, 300, 10**6))) for _ in range(600)
    ]
    pair_counts = []
    original_search = templates._searched

    def search_spy(df, percent):
        pair_counts.append(
            df.groupBy("crowd").count().selectExpr("sum(count * count)").first()[0]
        )
        return original_search(df, percent)

    monkeypatch.setattr(templates, "_searched", search_spy)
    expected = reference_near_duplicates(texts, 4)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 550
    assert get_duplicate_groups(documents(spark, texts), 4) == expected
    assert pair_counts[0] < len(texts) ** 2 / 10


def test_null_id_rows_resolve_hash_collisions_and_ties_deterministically(spark):
    text_a, text_b = find_hash_collision(spark)
    rows = [
        (None, text_a, "b"),
        (None, text_a, "a"),
        (None, text_a, "c"),
        (None, text_b, "d"),
    ]
    deduplicated_df = deduplicated(
        make_df(spark, f"{DOCS_SCHEMA}, source string", rows).repartition(3)
    )
    assert collect_sorted(deduplicated_df, "source", "text") == [
        ("a", text_a),
        ("d", text_b),
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for n in range(1, 200):
        words = prose(n, 5 * n + 3, vocabulary=10**9)
        texts += [" ".join(words), " ".join(words[: 4 * n + 3])]
    actual = get_duplicate_groups(documents(spark, texts), 4)
    assert [group for _, _, group, _ in actual] == [
        n - n % 2 for n in range(len(texts))
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    text = " ".join(prose(1, 50))
    other_text = " ".join(prose(2, 50))
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (None, other_text),
        (8, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "variant", "row", "kept", "turn"
    )
    assert collect_sorted(
        find_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (5, 5, True),
        (5, 5, True),
        (7, 5, False),
        (8, 8, True),
        (None, 5, False),
        (None, None, True),
    ]
    deduplicated_df = deduplicated(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (5, text),
        (8, None),
        (None, other_text),
    ]
    assert not deduplicated(docs.limit(0)).count()


@pytest.mark.parametrize("size", [60, 1000, 200_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.8])
def test_jaccard_estimates_and_band_collision_rates_match_theory(size, similarity):
    rng = np.random.default_rng(size)
    num_exclusive = round(size * (1 - similarity) / 2)
    estimates, collision_rates = [], []
    for _ in range(40):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        pair = [np.sort(union[num_exclusive:]), np.sort(union[:-num_exclusive])]
        hash_sets = sketching.HashSets(
            np.concatenate(pair), np.arange(3) * (size - num_exclusive)
        )
        sketches = sketching.compute_registers(hash_sets)
        estimates += [
            *sketching.estimate_jaccard(
                sketches[0], sketches[1:], size, hash_sets.sizes[1:]
            )
        ]
        collision_rates.append(
            np.equal(*sketching.compute_band_keys(sketches, 6)).mean()
        )
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert np.mean(collision_rates) == pytest.approx(similarity**6, abs=0.035)
