"""Test models against simple baselines on held-out data, and on edge-case inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from feedmill.models import queries
from feedmill.statements import load_statement
from tests import samples as make
from tests.awkward import generate_edge_case_tables
from tests.support import (
    connect_duckdb,
    append_input_file,
    collect_sorted,
    write_tables,
)
from tests.sweeps import CLIQUES, track_sweep_metrics

PAST = make.POSTED_AT - timedelta(days=10)


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def awkward(tmp_path) -> str:
    return write_tables(tmp_path, generate_edge_case_tables(seed=3))


def test_like_count_model_beats_mean_baseline(spark, sample):
    ((train_mean, test_count),) = (
        connect_duckdb(sample)
        .sql(f"""SELECT avg(ln(1 + like_count)) FILTER (created_at < '2022-04-29'),
                   count(*) FILTER (created_at >= '2022-04-29')
            FROM ({load_statement("current_posts")}) WHERE like_count >= 0""")
        .fetchall()
    )
    rows = queries.like_count_model(spark, sample).collect()
    assert len({row.mid for row in rows}) == len(rows) == test_count
    error = math.hypot(*[row.actual - row.predicted for row in rows])
    assert error < 0.6 * math.hypot(*[row.actual - train_mean for row in rows])


def test_like_predictions_do_not_leak_data_after_cutoff(spark, make_dataset):
    train_posts = [
        make.stored_post(str(n), n % 5, created_at=PAST, like_count=n % 5 * 9 + n)
        for n in range(30)
    ]
    data = make_dataset(
        stored_posts=[
            *train_posts,
            *[make.stored_post(f"new{uid}", uid, like_count=3) for uid in (1, 77)],
        ],
        stored_ranks=[make.stored_rank(1, crawled_at=PAST)],
    )
    before = collect_sorted(
        queries.like_count_model(spark, data.folder), "mid", "predicted"
    )
    assert [mid for mid, predicted in before if math.isfinite(predicted)] == [
        "new1",
        "new77",
    ]

    updated_post = make.stored_post(
        "new1", 1, like_count=9000, forward_count=50, crawled_at=make.FETCHED_AT
    )
    append_input_file(data.folder, "stored_posts", [updated_post])
    append_input_file(data.folder, "stored_ranks", [make.stored_rank(1, score=99.0)])
    assert (
        collect_sorted(queries.like_count_model(spark, data.folder), "mid", "predicted")
        == before
    )


@pytest.mark.parametrize("past_posts", [0, 1])
def test_models_handle_empty_or_single_row_training_set(
    spark, make_dataset, past_posts
):
    values = {"content": "山水", "like_count": 0}
    train_posts = [make.stored_post("old", 1, created_at=PAST, **values)] * past_posts
    data = make_dataset(
        stored_posts=[*train_posts, make.stored_post("new", 2, **values)],
        stored_ranks=[make.stored_rank(1)],
    )
    assert collect_sorted(queries.like_count_model(spark, data.folder)) == [
        ("new", 2, 0.0, 0.0)
    ]
    assert collect_sorted(queries.post_field_classifier(spark, data.folder)) == [
        ("new", 2, None, "cooking" if past_posts else None)
    ]


def test_field_classifier_beats_majority_class_baseline(spark, sample):
    rows = queries.post_field_classifier(spark, sample).collect()
    labeled = [row for row in rows if row.actual_field]
    correct_count = sum(row.actual_field == row.predicted_field for row in labeled)
    ((_, majority_count),) = Counter(row.actual_field for row in labeled).most_common(1)
    assert (correct_count - majority_count) / len(labeled) > 0.3
    assert len(rows) > len(labeled) and all(row.predicted_field for row in rows)


def test_field_classifier_uses_only_text_features(spark, make_dataset):
    texts = {"cooking": "米饭热汤", "sport": "足球比赛"}
    old_posts = [
        make.stored_post(f"old{uid}", uid, content=text, created_at=PAST)
        for uid, text in enumerate([*texts.values(), "热汤"])
    ]
    new_posts = [("a", 0, "看足球"), ("b", 1, "看足球"), ("c", 1, ""), ("d", 1, None)]
    data = make_dataset(
        stored_posts=old_posts
        + [make.stored_post(mid, uid, content=text) for mid, uid, text in new_posts],
        stored_ranks=[
            make.stored_rank(uid, field_name=name) for uid, name in enumerate(texts)
        ],
    )
    assert collect_sorted(queries.post_field_classifier(spark, data.folder)) == [
        ("a", 0, "cooking", "sport"),
        ("b", 1, "sport", "sport"),
        ("old2", 2, None, "cooking"),
    ]


def test_commenter_segments_are_compact_and_converged(spark, sample):
    rows = np.array(queries.commenter_segments(spark, sample).drop("uid").collect())
    log_counts = np.log1p(rows[:, :3])
    labels = rows[:, 3]
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        < 0.5 * (features**2).sum()
    )


def test_accounts_with_identical_features_share_a_segment(spark, make_dataset):
    def make_comment(uid, fans_count):
        counts = {"fans_count": fans_count, "followers_count": 3, "post_count": 10}
        return make.stored_comment(str(uid), "p", uid, **counts)

    data = make_dataset(
        stored_comments=[
            make_comment(1, 5),
            make_comment(2, 5),
            make_comment(3, 900),
            make_comment(4, -1),
            make_comment(5, None),
        ]
    )
    segments = dict(
        collect_sorted(queries.commenter_segments(spark, data.folder), "uid", "segment")
    )
    assert sorted(segments) == [1, 2, 3] and segments[1] == segments[2] != segments[3]


def validate_and_score_suggestions(spark, folder) -> tuple[int, int]:
    """Validate all suggestions and return hit counts for the model and a popularity baseline."""
    connection = connect_duckdb(folder)
    edges = {
        row[:2] for row in connection.sql(load_statement("follow_graph")).fetchall()
    }
    author_rows = connection.sql(
        "SELECT uid FROM stored_edges WHERE friendship = 'followers'"
    )
    authors = {uid for (uid,) in author_rows.fetchall()}
    held_out = {
        (src, dst) for src, dst in edges if src in authors and (src + dst) % 5 == 0
    }
    train_edges = edges - held_out
    follower_counts = Counter(dst for _, dst in train_edges)
    popular = sorted(
        follower_counts, key=lambda account: (-follower_counts[account], account)
    )

    suggestions = defaultdict(dict)
    for uid, rank, account, hit in queries.follow_suggestions(spark, folder).collect():
        assert hit == ((uid, account) in held_out) and rank not in suggestions[uid]
        suggestions[uid][rank] = account
    assert set(suggestions) <= authors

    hits = baseline_hits = 0
    for uid in authors:
        candidates = [
            dst for dst in popular if dst != uid and (uid, dst) not in train_edges
        ]
        suggested = set(suggestions[uid].values())
        assert suggested <= set(candidates) and len(suggested) == len(candidates[:10])
        assert sorted(suggestions[uid]) == list(range(1, len(suggested) + 1))
        hits += sum((uid, dst) in held_out for dst in suggested)
        baseline_hits += sum((uid, dst) in held_out for dst in candidates[:10])
    return hits, baseline_hits


def test_suggestions_beat_popularity_baseline(spark, sample):
    hits, baseline_hits = validate_and_score_suggestions(spark, sample)
    assert hits > 1.5 * baseline_hits


def test_every_author_gets_all_available_suggestions_up_to_limit(
    spark, make_dataset, huge
):
    """One author follows almost every account, and another has only a held-out edge."""
    edges = [make.stored_edge(1, account, "followers") for account in range(10, 50)]
    edges += [make.stored_edge(account, 99) for account in (1, *range(10, 51))]
    edges += [make.stored_edge(2, 13, "followers"), make.stored_edge(3, 3, "followers")]
    validate_and_score_suggestions(spark, make_dataset(stored_edges=edges).folder)


def test_suggestion_training_does_not_shuffle_edges_every_iteration(
    spark, make_dataset, huge, monkeypatch
):
    shuffle_records = track_sweep_metrics(monkeypatch)
    edges = [make.stored_edge(src, dst, "followers") for src, dst in CLIQUES]
    validate_and_score_suggestions(spark, make_dataset(stored_edges=edges).folder)
    assert 0 < max(shuffle_records) < len(CLIQUES) / 2


def test_suggestion_training_iteration_shuffles_few_bytes_per_account(
    spark, make_dataset, huge, monkeypatch
):
    shuffle_bytes = track_sweep_metrics(monkeypatch, "shuffleBytesWritten")
    num_accounts = 4000
    edges = [make.stored_edge(fan // 20 * 20, fan) for fan in range(num_accounts)]
    edges.append(make.stored_edge(1, 20, "followers"))
    validate_and_score_suggestions(spark, make_dataset(stored_edges=edges).folder)
    assert 0 < sum(shuffle_bytes) / len(shuffle_bytes) < 8 * num_accounts


def test_theme_model_separates_disjoint_vocabularies(spark, make_dataset):
    rng = random.Random(10)
    vocabularies = {
        1: "tea rice soup bread salt pan",
        2: "goal ball team match coach net",
    }
    posts = [
        make.stored_post(
            f"{uid}-{n}", uid, content=" ".join(rng.sample(words.split(), 4))
        )
        for uid, words in vocabularies.items()
        for n in range(150)
    ]
    posts += [make.stored_post("none", 1), make.stored_post("signs", 3, content="?!")]
    themes = queries.post_theme_model(
        spark, make_dataset(stored_posts=posts).folder, 2
    ).collect()

    assert sorted((row.uid, row.theme, row.posts) for row in themes) == [
        (uid, theme, 150) for uid in (1, 2) for theme in (0, 1)
    ]
    for uid, words in vocabularies.items():
        minor, dominant = sorted(
            (row for row in themes if row.uid == uid), key=lambda row: row.share
        )
        assert dominant.share > 0.8 and dominant.share + minor.share == pytest.approx(1)
        assert set(dominant.main_words.split()[:6]) == set(words.split())


def test_theme_model_finds_rare_word_theme_in_large_vocabulary(spark, make_dataset):
    rng = random.Random(11)
    words = ["".join(letters) for letters in itertools.product("abcdefghi", repeat=4)]
    common_words = words[:4500]
    rare_words = words[4500:4540]
    documents = [(1, rng.sample(common_words, 300)) for _ in range(750)]
    documents += [(2, rng.sample(rare_words, 20)) for _ in range(40)] + [
        (3, ["unique"])
    ]
    posts = [
        make.stored_post(str(n), uid, content=" ".join(tokens))
        for n, (uid, tokens) in enumerate(documents)
    ]
    themes = queries.post_theme_model(
        spark, make_dataset(stored_posts=posts).folder, 3
    ).collect()

    for uid in (1, 2, 3):
        assert sum(row.share for row in themes if row.uid == uid) == pytest.approx(1)
    dominant = max((row for row in themes if row.uid == 2), key=lambda row: row.share)
    assert dominant.share > 0.8 and set(dominant.main_words.split()) & set(rare_words)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.like_count_model, "predicted"),
        (queries.post_field_classifier, "predicted_field"),
        (queries.commenter_segments, "segment"),
        (queries.post_theme_model, "share"),
    ],
)
def test_models_return_valid_predictions_for_edge_cases(spark, awkward, query, column):
    predictions = [row[column] for row in query(spark, awkward).collect()]
    assert predictions and all(
        isinstance(value, str) or math.isfinite(value) for value in predictions
    )
