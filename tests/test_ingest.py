"""Test ingest stages: completion logging, failure tracking, quarantine, idempotency and resume."""

from functools import partial

import pytest

from feedmill.ingest.boards import load_boards
from feedmill.ingest.comments import load_comments, load_replies
from feedmill.ingest.counters import get_counter_table, merge_counters
from feedmill.ingest.edges import load_edges
from feedmill.ingest.posts import load_posts
from feedmill.ingest.profiles import load_profiles
from feedmill.ingest.run import CollectionRun, RunStopped
from feedmill.ingest.stage import finalize_stage
from feedmill.plans.parameters import DATED_STAGES, BoardPeriod, DateRange
from feedmill.schemas import COMMENTS_L1, COMMENTS_L2, COMPLETION_LOG, POSTS, QUARANTINE
from feedmill.session import run_concurrently
from feedmill.store.warehouse import Store
from tests import samples as make
from tests.support import make_df, append_input_file, collect_sorted

DAYS = DateRange(make.START, make.END)


def authors(spark, *uids):
    return make_df(spark, "uid bigint", [(uid,) for uid in uids])


def read_completion_log(store) -> list[tuple]:
    return collect_sorted(store.table(COMPLETION_LOG).read(), "info_type", "uid")


def failed(store, stage) -> list[int]:
    return sorted(int(row.uid) for row in store.failed_authors(stage).read().collect())


def read_quarantine(store) -> list[tuple]:
    return collect_sorted(store.table(QUARANTINE).read(), "source_table", "reason")


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateRange.parse("2022-05-02", "2022-05-01"),
        lambda: DateRange.parse("2022-5-1", "2022-05-01"),
        lambda: BoardPeriod.parse("day", "2022-04-18"),
        lambda: BoardPeriod.parse("week", "2022-04"),
        lambda: BoardPeriod.parse("month", "2022-04-18"),
        lambda: BoardPeriod.parse("week", "2022-02-30"),
        lambda: CollectionRun(None, None, DAYS, stages=["second"]),
        lambda: CollectionRun(None, None, DAYS, edge_quota=-1),
    ],
)
def test_invalid_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_load_boards(make_dataset, open_store):
    partial_entry = {"uid": "5", "screen_name": "new", "score": 1.0, "rank": 9}
    entries = [
        make.entry(1),
        make.entry(2, rank_up_down=None),
        make.entry(3, score=None),
        partial_entry,
    ]
    data = make_dataset(
        stored_ranks=[make.stored_rank(1)],
        board_pages=[
            make.board_page(1, make.first_board_page(entries)),
            make.board_page(
                2, make.later_board_page([make.entry(2, 30), make.entry(4, 31)])
            ),
            make.board_page(3, make.ERROR_PAGE),
            make.board_page(2, make.later_board_page([make.entry(6)]), field_id=2),
        ],
    )
    inserted = load_boards(open_store(data), data["board_pages"])
    assert collect_sorted(inserted, "uid", "curr_rank", "field_name") == [
        (2, 1, "cooking"),
        (4, 31, "cooking"),
    ]
    assert load_boards(open_store(data), data["board_pages"]).isEmpty()
    reasons = [reason for _, reason in read_quarantine(open_store())]
    assert reasons == ["missing_field_name", "missing_score", "not_json"]


def test_existing_profile_is_never_overwritten(make_dataset, open_store):
    data = make_dataset(
        profile_pages=[
            make.profile_page(1, None),
            make.profile_page(1, make.profile_detail_html("昵称", "first"), minute=5),
            make.profile_page(2, "an error page", badge="approve_co"),
            make.profile_page(3, "no name here"),
        ]
    )

    def load():
        inserted = finalize_stage(
            open_store(), load_profiles(open_store(), data["profile_pages"])
        )
        return collect_sorted(inserted, "uid", "screen_name"), failed(
            open_store(), "info"
        )

    assert load() == ([(1, "first"), (2, "")], [3])
    retries = [
        make.profile_page(uid, make.profile_detail_html("昵称", "second"))
        for uid in (1, 3)
    ]
    append_input_file(data.folder, "profile_pages", retries)
    assert load() == ([(3, "second")], [])
    assert load() == ([], [])


def test_edge_lists_are_filled_exactly_to_quota(make_dataset, open_store):
    data = make_dataset(
        stored_edges=[make.stored_edge(1, 11)] * 2,
        edge_pages=[
            make.edge_page(1, [make.user(14), make.user(15)], page=2),
            make.edge_page(
                1, [make.user(11), make.user(12, name=None), make.user(13)], minute=9
            ),
            make.edge_page(2, [make.user(21), make.user(22)], total=1),
            make.edge_page(3, [], body=make.ERROR_PAGE),
        ],
    )

    def load(quota):
        store = open_store(data)
        return collect_sorted(
            finalize_stage(store, load_edges(store, data["edge_pages"], quota)),
            "uid",
            "id",
        )

    assert load(3) == [(1, 13), (1, 14), (2, 21)]
    assert load(3) == []
    assert load(4) == [(1, 15)]
    assert failed(open_store(), "friend") == [3]
    reasons = [reason for _, reason in read_quarantine(open_store())]
    assert reasons == ["missing_name", "not_json", "over_quota", "over_quota"]


def test_author_completion_requires_all_posts(spark, make_dataset, open_store):
    items = [
        make.item("a"),
        make.item("pin", pinned=True),
        make.item("b", "2022-05-02 00:00"),
    ]
    data = make_dataset(
        completion_log=[make.completion_record(6, "post")],
        feed_pages=[
            make.feed_page(1, body=None),
            make.feed_page(1, items),
            make.feed_page(2, body=make.ERROR_PAGE),
            make.feed_page(3, [make.item("c")]),
            make.feed_page(4, [make.item("d")]),
            make.feed_page(6, [make.item("f")]),
            *[make.feed_page(uid, chunk=1) for uid in (1, 3, 4)],
        ],
        long_texts=[
            make.long_text("a", ""),
            make.long_text("c", body="{"),
            make.long_text("f"),
        ],
    )

    def load():
        store = open_store(data)
        authors_df = authors(spark, 1, 2, 3, 4, 5, 6)
        result = load_posts(
            store, data["feed_pages"], data["long_texts"], authors_df, DAYS
        )
        return collect_sorted(finalize_stage(store, result), "mid", "content")

    assert load() == [("a", None)]
    assert (read_completion_log(open_store()), failed(open_store(), "post")) == (
        [("post", 1)],
        [2, 3],
    )
    quarantined = read_quarantine(open_store())
    assert [reason for _, reason in quarantined] == [
        "cut_off",
        "missing_body",
        "missing_body",
        "no_body",
        "outside_range",
        "not_json",
    ]

    append_input_file(
        data.folder,
        "long_texts",
        [make.long_text("c", "late"), make.long_text("d", "later")],
    )
    assert load() == [("c", "late"), ("d", "later")]
    assert load() == []
    assert read_completion_log(open_store()) == [("post", 1), ("post", 3), ("post", 4)]
    assert (failed(open_store(), "post"), read_quarantine(open_store())) == (
        [2],
        quarantined,
    )


def test_author_completion_requires_end_of_feed(spark, make_dataset, open_store):
    data = make_dataset(
        feed_pages=[
            make.feed_page(1, [make.item("a")]),
            make.feed_page(2, [make.item("c")]),
            make.feed_page(2, chunk=2),
        ],
        long_texts=[make.long_text(mid) for mid in "abcd"],
    )

    def load():
        store = open_store(data)
        authors_df = authors(spark, 1, 2)
        result = load_posts(
            store, data["feed_pages"], data["long_texts"], authors_df, DAYS
        )
        return collect_sorted(
            finalize_stage(store, result), "mid"
        ), read_completion_log(store)

    assert load() == ([("a",), ("c",)], [])
    repeated_pages = [
        make.feed_page(1, [make.item("b")], chunk=chunk) for chunk in (1, 2)
    ]
    append_input_file(
        data.folder,
        "feed_pages",
        [*repeated_pages, make.feed_page(2, [make.item("d")], chunk=1)],
    )
    assert load() == ([("b",), ("d",)], [("post", 1), ("post", 2)])


@pytest.mark.parametrize(
    ("depth", "load_level"), [(1, load_comments), (2, load_replies)]
)
def test_first_page_is_required_when_count_is_unknown(
    spark, make_dataset, open_store, depth, load_level
):
    counts = {1: -1, 2: None, 3: 0}
    data = make_dataset(
        stored_posts=[
            make.stored_post(f"1-{n}", n, comment_count=counts[n]) for n in counts
        ],
        stored_comments=[
            make.stored_comment(f"2-{n}", f"1-{n}", reply_count=counts[n])
            for n in counts
        ],
    )

    def load():
        store = open_store(data)
        result = load_level(store, data["comment_pages"], authors(spark, *counts), DAYS)
        return collect_sorted(finalize_stage(store, result), "comment_id"), [
            uid for _, uid in read_completion_log(store)
        ]

    assert load() == ([], [3])
    late_pages = [
        make.comment_page(depth, f"{depth}-{n}", [make.comment(f"late {n}")])
        for n in (1, 2)
    ]
    append_input_file(data.folder, "comment_pages", late_pages)
    assert load() == ([("late 1",), ("late 2",)], [1, 2, 3])


def test_author_completion_requires_complete_threads(spark, make_dataset, open_store):
    data = make_dataset(
        stored_posts=[
            make.stored_post(f"p{uid}", uid, comment_count=5 - uid)
            for uid in range(1, 6)
        ],
        stored_comments=[make.stored_comment("old", "elsewhere", depth=3)],
        comment_pages=[
            make.comment_page(
                1, "p1", [make.comment("a"), make.comment("old")], max_id=8
            ),
            make.comment_page(1, "p1", [make.comment("b", user=None)], cursor=8),
            make.comment_page(1, "p2", body=make.NO_REPLIES_RESPONSE),
            make.comment_page(1, "p3", [make.comment("c")], max_id=8),
        ],
    )

    def load():
        store = open_store(data)
        result = load_comments(
            store, data["comment_pages"], authors(spark, 1, 2, 3, 4, 5), DAYS
        )
        return collect_sorted(finalize_stage(store, result), "comment_id"), dict(
            result.outcomes.collect()
        )

    incomplete_authors = {2: "failed", 3: "waiting", 4: "waiting"}
    assert load() == (
        [("a",), ("c",)],
        {1: "finished", 5: "finished", **incomplete_authors},
    )
    assert load() == ([], incomplete_authors)
    assert read_completion_log(open_store()) == [
        ("first_comment", 1),
        ("first_comment", 5),
    ]
    assert failed(open_store(), "first_comment") == [2]
    assert [reason for _, reason in read_quarantine(open_store())] == [
        "missing_uid",
        "refused",
    ]


def test_no_replies_response_is_not_a_failure(spark, make_dataset, open_store):
    data = make_dataset(
        completion_log=[make.completion_record(3, "second")],
        stored_posts=[make.stored_post(f"p{uid}", uid) for uid in (1, 2, 3)],
        stored_comments=[
            make.stored_comment(f"c{uid}", f"p{uid}", reply_count=1)
            for uid in (1, 2, 3)
        ],
        comment_pages=[
            make.comment_page(2, "c1", body=make.NO_REPLIES_RESPONSE),
            make.comment_page(2, "c2", body='{"ok":0,"msg":"busy"}'),
            make.comment_page(2, "c3", [make.comment("r")]),
        ],
    )
    store = open_store(data)
    result = load_replies(store, data["comment_pages"], authors(spark, 1, 2, 3), DAYS)
    assert finalize_stage(store, result).isEmpty()
    assert (read_completion_log(store), failed(store, "second_comment")) == (
        [("second_comment", 1)],
        [2],
    )


def stop_and_restart(data, root: str, stop_in: str) -> None:
    def stop_at_stage(result):
        if result.stage == stop_in:
            raise RunStopped

    authors_df = authors(data.spark, 1, 2)
    with pytest.raises(RunStopped):
        CollectionRun(Store(data.spark, root), data, DAYS).for_authors(
            authors_df, stop_at_stage
        )
    store = Store(data.spark, root)
    completed = sorted(
        (stage, 1) for stage in DATED_STAGES[: DATED_STAGES.index(stop_in)]
    )
    assert read_completion_log(store) == completed

    report = CollectionRun(store, data, DAYS).for_authors(authors_df)
    assert collect_sorted(report.filter("skipped"), "stage", "uid") == completed
    for spec, key in [(POSTS, "p"), (COMMENTS_L1, "c"), (COMMENTS_L2, "r")]:
        assert collect_sorted(store.table(spec).read(), *spec.key) == [(key,)]
    # The second author's posts are still pending, so their comment stages cannot complete either.
    assert read_completion_log(store) == sorted((stage, 1) for stage in DATED_STAGES)


def test_run_resumes_after_interruption_in_any_stage(spark, make_dataset, tmp_path):
    data = make_dataset(
        feed_pages=[
            make.feed_page(1, [make.item("p")]),
            make.feed_page(1, chunk=1),
            make.feed_page(2, body=""),
        ],
        long_texts=[make.long_text("p")],
        comment_pages=[
            make.comment_page(1, "p", [make.comment("c")]),
            make.comment_page(2, "c", [make.comment("r"), make.comment("c")]),
        ],
    )
    scenarios = [
        partial(stop_and_restart, data, str(tmp_path / stage), stage)
        for stage in DATED_STAGES
    ]
    run_concurrently(spark, *scenarios)


def test_older_captures_never_overwrite_newer_counters(spark, make_dataset, tmp_path):
    data = make_dataset(
        stored_posts=[
            make.stored_post("a", 1, like_count=50),
            make.stored_post("b", 1, like_count=-1),
        ],
        feed_pages=[
            make.feed_page(
                2, [make.item(mid, counts=(0, 0, likes)) for mid in "ac"], minute=likes
            )
            for likes in (7, 9)
        ],
    )
    table = get_counter_table(spark, str(tmp_path / "counters"))
    pages = data["feed_pages"]

    def merge(captures):
        merged = merge_counters(table, data["stored_posts"], captures)
        return collect_sorted(merged, "mid", "uid", "like_count", "action")

    assert merge(pages) == [
        ("a", 1, 9, "updated"),
        ("b", 1, -1, "kept"),
        ("c", 2, 9, "inserted"),
    ]
    unchanged = [("a", 1, 9, "kept"), ("b", 1, -1, "kept"), ("c", 2, 9, "kept")]
    assert merge(pages.filter("minute(fetched_at) = 7")) == unchanged
    assert merge(pages) == unchanged
