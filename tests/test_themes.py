"""Test that truncated SVD matches NumPy and that the theme model recovers synthetic themes."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from feedmill.models.subspace import compute_truncated_svd, project_vectors
from feedmill.models.themes import TOLERANCE, author_themes
from tests import samples as make

VECTORS_SCHEMA = "id int, indices array<int>, values array<double>"


def make_sparse_vectors_df(spark, matrix):
    rows = [
        (n, row.nonzero()[0].tolist(), row[row != 0].tolist())
        for n, row in enumerate(matrix)
    ]
    return spark.createDataFrame(rows, VECTORS_SCHEMA).repartition(3)


def get_dominant_themes(themes_df) -> dict[int, int]:
    return {row.uid: row.theme for row in themes_df.orderBy("share").collect()}


def test_truncated_svd_and_projections_match_numpy(spark):
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(90, 30)) * (rng.random((90, 30)) < 0.2) * 0.8 ** np.arange(30)
    )
    matrix[7] = 0
    svd = compute_truncated_svd(
        make_sparse_vectors_df(spark, matrix), 30, 3, 1e-9, seed=1
    )

    _, singular_values, vt = np.linalg.svd(matrix)
    assert svd.strengths == pytest.approx(singular_values[:3] ** 2)
    assert abs(vt[:3] @ svd.directions) == pytest.approx(np.eye(3), abs=1e-4)
    projections = (
        project_vectors(make_sparse_vectors_df(spark, matrix), svd.directions, "point")
        .orderBy("id")
        .collect()
    )
    assert np.array([row.point for row in projections]) == pytest.approx(
        matrix @ svd.directions
    )


def test_svd_component_count_is_capped_at_matrix_rank(spark):
    rank_one_df = make_sparse_vectors_df(spark, np.tile([0.0, 3.0, 4.0], (5, 1)))
    assert compute_truncated_svd(
        rank_one_df, 3, 2, 1e-3, seed=1
    ).strengths == pytest.approx([125])
    assert compute_truncated_svd(
        rank_one_df.limit(0), 3, 2, 1e-3, seed=1
    ).directions.shape == (3, 0)


def test_themes_are_recovered_from_noise_and_stable_at_tighter_tolerance(make_dataset):
    rng = random.Random(12)
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=3)]
    common_words = words[:500]
    theme_words = [words[500 + 40 * n : 540 + 40 * n] for n in range(5)]
    authors = [*list(range(100)) * 6, *[0] * 300]
    documents = [
        rng.sample(common_words, 12) + rng.sample(theme_words[uid % 5], 4)
        for uid in authors
    ]
    rows = [
        make.stored_post(str(n), uid, content=" ".join(documents[n]))
        for n, uid in enumerate(authors)
    ]
    posts_df = make_dataset(stored_posts=rows)["stored_posts"]

    for tolerance in (TOLERANCE, TOLERANCE**2):
        dominant = get_dominant_themes(author_themes(posts_df, 5, tolerance))
        assert (
            list(Counter((uid % 5, theme) for uid, theme in dominant.items()).values())
            == [20] * 5
        )
        assert len(set(dominant.values())) == 5


@pytest.mark.parametrize("count", [1, 3])
def test_unused_themes_are_empty(make_dataset, count):
    posts_df = make_dataset(stored_posts=[make.stored_post("1", 1, content="tea")])[
        "stored_posts"
    ]
    themes = (
        author_themes(posts_df, count)
        .orderBy("theme")
        .select("main_words", "share")
        .collect()
    )
    assert themes == [("tea", 1.0), ("", 0.0), ("", 0.0)][:count]
