"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta

import pytest

from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans.parameters import DEFAULT_DAYS
from feedmill.registry import discover_queries
from feedmill.schemas import POSTS
from tests import samples as make
from tests.support import collect_sorted, settings

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(name: str) -> str:
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "999",
        }
        with settings(spark, conf):
            QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "marker", "copies"),
    [
        ("captured_comments", "StructField(closed,", 2),
        ("edge_quota", "StructField(closed,", 1),
        ("post_bodies", "StructField(closed,", 1),
        ("feed_items", "cur_visible", 1),
        ("personal_profile_fields", "icon_pf_", 1),
    ],
)
def test_filters_and_projections_do_not_duplicate_parsing(plan, name, marker, copies):
    """Comment pages have one schema per depth, but each row is parsed with only one of them."""
    assert plan(name).count(marker) == copies


@pytest.mark.parametrize(
    "name", ["page_skip_audit", "feed_repeats", "comment_cursor_chains"]
)
def test_pages_are_parsed_once_before_reuse_in_joins(plan, name):
    assert "body" not in plan(name)


def test_filters_are_pushed_down_to_scan(plan):
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan("pending_authors")))
    assert (
        "EqualTo(board_date,20220418)" in pushed_filters
        and "EqualTo(start_date,2022-04-29)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "reply_worklist",
        "comment_coverage",
        "comment_delay",
        "fan_makeup",
        "fan_comment_share",
    ],
)
def test_reports_prune_text_columns_and_avoid_single_partition(plan, name):
    plan_text = plan(name)
    assert not re.search(r"ReadSchema: .*(content|description):", plan_text)
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)
    # Subqueries are exempt: they build the Bloom filters, whose size is bounded.
    assert "SinglePartition" not in plan_text.partition("===== Subqueries")[0]


@pytest.mark.parametrize("name", ["edge_quota", "topic_daily_trends"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_bloom_filter_drops_unmatched_rows_without_shuffle(spark, huge, capsys):
    df = spark.range(200_000).selectExpr("string(id) AS parent_id", "'text' AS body")
    matching_df = df.filter("int(parent_id) % 100 = 0")
    filtered_df = bloom_filter_rows(df, matching_df, ["parent_id"])
    assert (
        matching_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 2 * matching_df.count()
    )
    filtered_df.explain("formatted")
    assert "Exchange" not in capsys.readouterr().out.partition("===== Subqueries")[0]


def test_date_range_prunes_partitions_and_limits_shuffled_posts(
    make_dataset, open_store, huge, capsys
):
    days = [make.POSTED_AT - timedelta(days=offset % 20) for offset in range(400)]
    posts = [make.stored_post(str(n), 1, created_at=day) for n, day in enumerate(days)]
    data = make_dataset(stored_posts=posts)
    store = open_store(data)
    store.table(POSTS).append(data["stored_posts"])

    store.posts_dated(DEFAULT_DAYS).explain("formatted")
    plan_text = capsys.readouterr().out
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan_text))
        == 2
    )
    assert re.search(r"PartitionFilters: .*day.*2022-04-29", plan_text)
    assert store.posts_dated(DEFAULT_DAYS).count() == 80
    assert 80 <= store.posts_on(DEFAULT_DAYS).count() < 100


def test_date_range_filter_uses_only_latest_record(spark, make_dataset, huge):
    recrawled_at = make.CRAWLED_AT + timedelta(days=1)
    out_of_range = make.POSTED_AT - timedelta(days=30)
    data = make_dataset(
        stored_ranks=[make.stored_rank(1)],
        stored_posts=[
            make.stored_post("left", 1),
            make.stored_post(
                "left", 1, created_at=out_of_range, crawled_at=recrawled_at
            ),
            make.stored_post("came", 1, created_at=out_of_range),
            make.stored_post("came", 1, crawled_at=recrawled_at),
        ],
        stored_comments=[
            make.stored_comment("stays", "came", reply_count=3),
            make.stored_comment("moved", "came"),
            make.stored_comment("moved", "left", crawled_at=recrawled_at),
            make.stored_comment("reply", "stays", depth=2),
        ],
    )
    assert collect_sorted(QUERIES["comment_worklist"](spark, data.folder)) == [
        ("came", 1, make.POSTED_AT, 1)
    ]
    assert collect_sorted(QUERIES["reply_worklist"](spark, data.folder)) == [
        ("stays", "came", 1, 1, 2)
    ]
