"""Test that approximate aggregations stay within their documented error bounds."""

import math
import random
from collections import defaultdict
from datetime import timedelta

from feedmill.analytics import queries
from tests import samples as make


def generate_skewed_comments() -> list[dict]:
    rng = random.Random(11)
    return [
        make.stored_comment(
            str(comment_id),
            rng.choice(["hot"] * 30 + ["quiet", "gone"]),
            uid=rng.randrange(15_000),
            depth=rng.choice([1] * 8 + [2, 3]),
            created_at=make.POSTED_AT + timedelta(days=rng.choice([0, 1, 2, 9])),
            like_count=rng.choice([None, -1, *[int(rng.paretovariate(0.4))] * 8]),
        )
        for comment_id in range(40_000)
    ]


def test_approx_author_reach_is_within_error_bound(spark, make_dataset):
    comments = generate_skewed_comments()
    author_by_post = {"hot": 1, "quiet": 2}
    commenter_ids = defaultdict(list)
    for row in comments:
        if row["depth"] == 1 and row["parent_id"] in author_by_post:
            day = row["created_at"].date()
            for period in ("all", str(day - timedelta(days=day.weekday()))):
                commenter_ids[author_by_post[row["parent_id"]], period].append(
                    row["uid"]
                )

    posts = [make.stored_post(mid, uid) for mid, uid in author_by_post.items()]
    data = make_dataset(
        stored_comments=comments + comments[:500], stored_posts=posts * 2
    )
    results = queries.approx_author_reach(spark, data.folder).collect()
    assert sorted(row[:2] for row in results) == sorted(commenter_ids)
    for author, period, comment_count, approx_distinct in results:
        exact_distinct = len(set(commenter_ids[author, period]))
        assert comment_count == len(commenter_ids[author, period])
        assert abs(approx_distinct - exact_distinct) <= 0.03 * exact_distinct


def test_approx_like_quantiles_are_within_rank_error_bound(spark, make_dataset):
    comments = generate_skewed_comments()
    likes = defaultdict(list, {("post", make.POSTED_AT.date()): [4]})
    for row in comments:
        if row["depth"] < 3 and row["like_count"] not in (None, -1):
            kind = "comment" if row["depth"] == 1 else "reply"
            likes[kind, row["created_at"].date()].append(row["like_count"])

    posts = [
        make.stored_post("a", 1, like_count=4),
        make.stored_post("b", 1, like_count=-1),
    ]
    data = make_dataset(stored_comments=comments + comments[:500], stored_posts=posts)
    results = queries.approx_like_quantiles(spark, data.folder).collect()
    assert sorted(row[:2] for row in results) == sorted(likes)
    for kind, day, record_count, *estimates, max_likes in results:
        values = sorted(likes[kind, day])
        assert (record_count, max_likes) == (
            len(values),
            values[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * record_count), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * record_count)]
            )
