"""Tests for pending author requests, the fetch queue, and reopening work marked complete too early."""

import json

from feedmill.ingest.run import CollectionRun
from feedmill.plans import queries
from feedmill.plans.awaiting import repair_log
from feedmill.plans.fetching import build_pending_requests
from feedmill.plans.parameters import DATED_STAGES, DEFAULT_DAYS
from feedmill.schemas import COMPLETION_LOG
from tests import samples as make
from tests.support import make_df, append_input_file, collect_sorted


def test_lists_every_pending_request_type(spark, make_dataset):
    data = make_dataset(
        stored_ranks=[make.stored_rank(uid) for uid in (1, 2, 3)],
        completion_log=[make.completion_record(3, "post")],
        profile_pages=[
            make.profile_page(1, make.profile_detail_html("昵称", "writer")),
            make.profile_page(2, None),
        ],
        feed_pages=[
            make.feed_page(1, [make.item("new"), make.item("p")]),
            make.feed_page(1, chunk=1, body=""),
            make.feed_page(1, chunk=2),
        ],
        stored_posts=[make.stored_post("p", 1), make.stored_post("loop", 3)],
        stored_comments=[make.stored_comment("c", "p", reply_count=0)],
        comment_pages=[
            make.comment_page(1, "p", max_id=8),
            *[make.comment_page(1, "p", cursor=8, body=None) for _ in range(2)],
            make.comment_page(1, "loop", max_id=-1),
        ],
    )
    assert collect_sorted(queries.awaited_requests(spark, data.folder)) == [
        ("first_comment", 1, "thread", "p", None, None, 8, 2),
        ("info", 2, "profile", "2", None, None, None, 1),
        ("info", 3, "profile", "3", None, None, None, 0),
        ("post", 1, "body", "new", None, None, None, 0),
        ("post", 1, "feed", "1", 1, 1, None, 1),
        ("post", 2, "feed", "2", 1, 0, None, 0),
        ("second_comment", 1, "thread", "c", None, None, -1, 0),
    ]


def test_incomplete_board_is_queued_without_catalog(spark, make_dataset):
    data = make_dataset(
        stored_ranks=[make.stored_rank(1, period_type="month")],
        board_pages=[make.board_page(2, make.later_board_page(), period_type="month")],
    )
    queue = collect_sorted(queries.fetch_queue(spark, data.folder))
    assert [(table, json.loads(request)["page"]) for table, request in queue] == [
        ("board_pages", page) for page in (1, 3, 4, 5)
    ]


def test_draining_queue_completes_every_author(spark, make_dataset, open_store):
    def fake_fetch(table: str, request: dict) -> dict:
        if table == "profile_pages":
            return make.profile_page(1, make.profile_detail_html("昵称", "writer"))
        if table == "feed_pages":
            return make.feed_page(1, [make.item("p")], chunk=request["chunk"])
        if table == "long_texts":
            return make.long_text(request["mid"])
        parent_id = request["parent_id"]
        return make.comment_page(
            request["depth"], parent_id, [make.comment(f"{parent_id}+")]
        )

    data = make_dataset()
    authors = make_df(spark, "uid bigint", [(1,)])
    store, request_batches = open_store(data), []
    while queue := collect_sorted(
        build_pending_requests(data, store, authors, DEFAULT_DAYS, 20)
    ):
        request_batches.append([table for table, _ in queue])
        assert len(request_batches) <= 4
        for table, request in queue:
            append_input_file(
                data.folder, table, [fake_fetch(table, json.loads(request))]
            )
        CollectionRun(store, data, DEFAULT_DAYS).for_authors(authors)

    assert request_batches == [
        ["feed_pages", "profile_pages"],
        ["feed_pages", "long_texts"],
        *[["comment_pages"]] * 2,
    ]
    assert collect_sorted(store.comments(), "comment_id") == [("p+",), ("p++",)]
    assert {row.info_type for row in store.completions().collect()} == set(DATED_STAGES)


def test_repair_log_removes_unfinished_and_downstream_stages(make_dataset, open_store):
    stages = ("post", "first_comment", "second")
    data = make_dataset(
        completion_log=[
            make.completion_record(uid, stage)
            for uid in (1, 2, 3, 3)
            for stage in stages
        ],
        feed_pages=[make.feed_page(1, [make.item("a")]), make.feed_page(2)],
        stored_posts=[make.stored_post("p", 2), make.stored_post("uncaptured", 3)],
        stored_comments=[make.stored_comment(comment_id, "p") for comment_id in "cd"],
        comment_pages=[
            make.comment_page(2, comment_id, max_id=5) for comment_id in "cd"
        ],
    )
    log = open_store().table(COMPLETION_LOG)
    log.replace(data["completion_log"])

    def repair_and_collect_reopened():
        report_df = repair_log(log, data, data["stored_posts"], data["stored_comments"])
        return collect_sorted(
            report_df.filter("reopened"), "uid", "stage", "unfinished"
        )

    assert repair_and_collect_reopened() == [
        (1, "first_comment", 0),
        (1, "post", 1),
        (1, "second_comment", 0),
        (2, "second_comment", 2),
    ]
    assert repair_and_collect_reopened() == []
    assert collect_sorted(log.read(), "uid", "info_type") == sorted(
        [(2, "post"), (2, "first_comment"), *[(3, stage) for stage in stages * 2]]
    )
