"""Tests that filtered search matches brute-force scoring and prunes candidate pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm import segment_search
from feedmill.llm.hard_negatives import (
    mine_hard_negatives,
    mine_from_index,
    quantise_embeddings,
)
from feedmill.llm.segment_search import (
    Block,
    SegmentIndex,
    compute_segment_stats,
    prune_candidate_pairs,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted

EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_hard_negatives(rows, anchor_ids) -> list[tuple]:
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in values])
        for vec_id, label, values in rows
    }
    mined = []
    for anchor_id in anchor_ids:
        anchor_label, anchor_vector = vectors[anchor_id]
        scored = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, values)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, values) in vectors.items()
            if vec_id != anchor_id
        )
        for pos_score, pos_id in [
            (-sort_key, vec_id) for sort_key, vec_id, same_label in scored if same_label
        ][:5]:
            negatives = [
                (vec_id, pos_score, -sort_key)
                for sort_key, vec_id, same_label in scored
                if not same_label
                and 30 * pos_score <= -100 * sort_key <= 90 * pos_score
            ]
            mined += [
                (anchor_id, pos_id, rank, *negative)
                for rank, negative in enumerate(negatives[:10], 1)
            ]
    return sorted(mined)


def make_block(vectors: np.ndarray) -> Block:
    return Block(
        np.arange(len(vectors)),
        np.zeros(len(vectors)),
        vectors,
        compute_segment_stats(vectors),
    )


@pytest.mark.parametrize("width, spread", [(70, 0.2), (3, 0.006), (8, 4e5)])
def test_negatives_match_brute_force(spark, monkeypatch, width, spread):
    """Cover frequent ties (few dimensions, small values) and scores beyond float precision."""
    monkeypatch.setattr(segment_search, "WAVE_COMPONENTS", 2400)
    rng = np.random.default_rng(width)
    vectors = rng.normal(0, spread, (2500, width))
    vectors[::3] = vectors[0]
    rows = [
        (n, int(rng.integers(4)), vector.tolist()) for n, vector in enumerate(vectors)
    ]
    mined = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 50 == 0
    )
    expected = reference_hard_negatives(rows, range(0, 2500, 50))
    assert expected and collect_sorted(mined) == expected


def test_score_band_is_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29, 6: 90, 7: -10}
    rows = [(n, int(n not in (1, 7)), [score / 256]) for n, score in scores.items()]
    embeddings = spark.createDataFrame([(0, 0, [1 / 256]), *rows], EMBEDDINGS_SCHEMA)
    assert collect_sorted(mine_hard_negatives(embeddings, F.col("vec_id") == 0)) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
    ]


@pytest.mark.parametrize("largest", [2, 300, 2**27])
def test_pruning_has_no_false_negatives(largest):
    vectors = np.random.default_rng(1).integers(-largest, largest, (200, 64))
    vectors[:50] = vectors[:50, :1]
    block = make_block(vectors)
    for queries in (vectors, -vectors, vectors[::-1]):
        scores = (vectors * queries).sum(axis=1).astype(float)
        candidates, _ = prune_candidate_pairs(
            make_block(queries), block, np.eye(200, dtype=bool), scores, scores
        )
        assert len(candidates) == 200


def test_prunes_most_pairs_far_from_score_band():
    block = make_block(np.random.default_rng(2).normal(0, 32, (400, 64)).astype(int))
    min_scores = 0.6 * np.square(block.vectors).sum(axis=1)
    candidates, _ = prune_candidate_pairs(
        block, block, np.ones((400, 400), bool), min_scores, np.full(400, np.inf)
    )
    assert 400 <= len(candidates) < 0.02 * 400**2


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 0, [1.0, 1.0]),
        (1, 0, [1.0]),
        (2, 1, [0.5, 0.0, 9.0]),
        (3, 1, []),
        (4, 5, [0.5]),
    ]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [0.5, 0.0, 1e30]]
    invalid_rows = [(None, 1, [0.5]), (5, None, [0.5])]
    invalid_rows += [(6 + n, 1, vector) for n, vector in enumerate(invalid_vectors)]
    embeddings = spark.createDataFrame(
        [*valid_rows, *valid_rows, *invalid_rows], EMBEDDINGS_SCHEMA
    )
    embeddings = with_conflicting_columns(
        embeddings, "vector", "score", "shard", "rank"
    )
    assert collect_sorted(
        mine_hard_negatives(embeddings, F.lit(True))
    ) == reference_hard_negatives(valid_rows, range(5))
    assert not mine_hard_negatives(embeddings.limit(0), F.lit(True)).count()


def test_saved_index_is_reusable_unless_segment_lengths_change(
    spark, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(5).normal(0, 0.2, (200, 40))
    rows = [(n, n % 3, vector.tolist()) for n, vector in enumerate(vectors)]
    index_path = str(tmp_path / "index [1]")
    SegmentIndex.of(
        quantise_embeddings(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), 256)
    ).save(index_path)

    mined = mine_from_index(
        SegmentIndex.load(spark, index_path), F.col("vec_id") % 20 == 7
    )
    assert collect_sorted(mined) == reference_hard_negatives(rows, range(7, 200, 20))
    monkeypatch.setattr(segment_search, "SEGMENT_LENGTHS", (16, 4))
    with pytest.raises(ValueError, match="build the index again"):
        SegmentIndex.load(spark, index_path)
