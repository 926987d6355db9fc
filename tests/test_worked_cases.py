"""Query tests on a small synthetic dataset with hand-computed expected results."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from feedmill.schemas import QUARANTINE
from feedmill.store.table import Table
from feedmill.store.warehouse import Store
from tests import samples as make
from tests.samples import CRAWLED_AT, END, FETCHED_AT, POSTED_AT, START
from tests.support import (
    collect_sorted,
    run_queries_concurrently,
    settings,
    write_tables,
)

LATER = CRAWLED_AT + timedelta(days=1)
EVE = POSTED_AT - timedelta(days=1)
EARLY = datetime(2022, 4, 20)
REFETCHED_AT = FETCHED_AT + timedelta(minutes=5)
OLD_PAGE = make.wrap_in_script(
    '<li action-type="itemClick" action-data="uid=7&fnick=a,b&">'
)


def after(seconds: int) -> datetime:
    return POSTED_AT + timedelta(seconds=seconds)


def day(month: int, day_of_month: int) -> date:
    return date(2022, month, day_of_month)


def format_missing_ranks(*present_ranks: int) -> str:
    return ",".join(str(rank) for rank in range(1, 101) if rank not in present_ranks)


def make_stored_tables() -> dict[str, list[dict]]:
    post = make.stored_post
    comment = make.stored_comment
    edge = make.stored_edge
    both_topics = "#tea#,#rain#"
    return {
        "stored_ranks": [
            make.stored_rank(1, 2),
            make.stored_rank(1, 5, board_date="20220411", score=40.0),
            make.stored_rank(
                1, 7, period_type="month", board_date="202203", field_id=2
            ),
            *[make.stored_rank(2, 1)] * 2,
        ],
        "stored_posts": [
            post("a", 1, like_count=3),
            post("a", 1, content_topics=both_topics, pictures="x", crawled_at=LATER)
            | {"forward_count": 1, "comment_count": 5, "like_count": 10},
            post("b", 1, created_at=EVE, content_topics="#tea#", like_count=-1),
            post("c", 2, content_topics=both_topics, comment_count=0, like_count=4),
            post("d", 3, created_at=EARLY, like_count=2),
        ],
        "stored_comments": [
            comment(
                "c1",
                "a",
                10,
                created_at=after(60),
                content="Buy it NOW please",
                like_count=2,
            )
            | {"screen_name": "ann"},
            comment("c2", "a", 11, created_at=after(7200), content="buy it now  please")
            | {"floor_number": 4, "like_count": 5},
            comment("c3", "c", 10, created_at=after(10), content="@reader @ann hi")
            | {"screen_name": "ann"},
            comment("c4", "c", 11, created_at=after(-1), floor_number=2)
            | {"followers_count": 4, "fans_count": 9, "post_count": -1},
            *[comment("c5", "gone", 12, content="BUY it now please", floor_number=2)]
            * 2,
            comment(
                "r1", "c1", 1, depth=2, created_at=after(9000), screen_name="writer"
            ),
            comment("r2", "lost", 12, depth=2),
        ],
        "stored_edges": [
            edge(1, 10, verified=True, location="north town")
            | {"statuses_count": 3, "followers_count": 6, "friends_count": 2},
            edge(1, 2, location="north", statuses_count=-1, followers_count=9),
            edge(1, 2, "followers"),
            edge(2, 1, "followers", crawled_at=LATER),
        ],
        "completion_log": [
            make.completion_record(1, "post"),
            make.completion_record(1, "second"),
            make.completion_record(2, "post", day(4, 20), END),
            make.completion_record(2, "post", day(5, 2), day(5, 3)),
            make.completion_record(2, "post", day(5, 6), day(5, 6)),
            make.completion_record(2, "post", day(5, 9), day(5, 8)),
        ],
    }


def captures() -> dict[str, list[dict]]:
    """Build the raw capture tables, with capture_id starting at 1 in each table."""
    details_html = make.profile_detail_html("昵称", "A nn") + make.profile_detail_html(
        "所在地", "north town"
    )
    comments = [
        make.comment("c1", like_count="1.2万"),
        make.comment("new", like_count=77),
        "junk",
    ]
    comment_page = make.comment_page(
        1, "a", [*comments, make.comment("c2", like_count="")], max_id=9
    )
    tables = {
        "board_pages": [
            make.board_page(
                1, make.first_board_page([make.entry(4)], [(1, "a & b"), (3, "art")])
            ),
            make.board_page(2, make.ERROR_PAGE),
        ],
        "profile_pages": [
            make.profile_page(
                1,
                details_html + make.count_cells_html("1", "2万", "x"),
                badge="approve",
            ),
            make.profile_page(
                1, details_html + make.count_cells_html(fans="3万"), 5, page_id="0088"
            ),
            make.profile_page(
                2,
                '<h1 class="username">Tea Co</h1>',
                badge="approve_co",
                counts=make.count_cells_html(),
            ),
            make.profile_page(3, None, page_id="x"),
        ],
        "edge_pages": [
            make.edge_page(1, [make.user(21), make.user(10)], page=2, total=45),
            make.edge_page(1, [make.user(10), 7, make.user(20)]),
            make.edge_page(2, [], body='{"ok":0}'),
            make.edge_page(3, [], layout="html", body=OLD_PAGE),
            make.edge_page(3, [], layout="html", body=OLD_PAGE, friendship="followers"),
        ],
        "feed_pages": [
            make.feed_page(
                2, [make.item("top", pinned=True), make.item("e", images=2)]
            ),
            make.feed_page(
                2, [make.item("e", "today", counts=("1.5千", None, "赞"))], chunk=1
            ),
            make.feed_page(3, body=None),
        ],
        "long_texts": [
            make.long_text("e", body=""),
            make.long_text(
                "e", 'a #t 1# <a href="u?a&amp;b">b</a><img alt="[x\ny]">☞c>d'
            ),
            make.long_text("wide", "🎈" * 3001),
        ],
        "comment_pages": [
            comment_page | {"body": comment_page["body"].replace(": 77", ": 1e3")},
            make.comment_page(2, "c3", body="{}"),
        ],
    }
    return {
        name: [
            row | {"capture_id": capture_id} for capture_id, row in enumerate(rows, 1)
        ]
        for name, rows in tables.items()
    }


def files() -> list[dict]:
    def make_profile_records(file_date: str, *rows: tuple) -> list[dict]:
        records = [dict(zip(("uid", "screen_name", "fans_num"), row)) for row in rows]
        return make.file_records(
            f"users_info-{file_date}.csv", ",", make.PROFILE_HEADER, records
        )

    return [
        *make_profile_records(
            "20220401", (1, "ann", "1千"), (2, "bo", 5), (-1, "nobody", 0)
        ),
        *make_profile_records("20220420", (1, "Ann", 1200), (3, "cy", "nan")),
        *make.file_records(
            "week_top_100.csv", ",", ["uid", "n"], [[2, "云\n"], [2, ""]]
        ),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = make_stored_tables() | captures() | {"export_records": files()}
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture
def written_by(spark, folder, tmp_path):
    """Run a query with an isolated checkpoint directory and return the output path for a label."""

    def run_query(query_name: str, label: str) -> Path:
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
                run_queries_concurrently(spark, folder, [query_name])[
                    query_name
                ].result()
        (path,) = tmp_path.glob(f"feedmill/{label}-*")
        return path

    return run_query


def test_invalid_payloads_are_quarantined_with_raw_body(spark, written_by):
    store = Store(spark, str(written_by("payload_quarantine", "store")))
    assert collect_sorted(
        store.table(QUARANTINE).read(), "source_table", "source_id", "body"
    ) == [
        ("board_pages", "2", make.ERROR_PAGE),
        ("comment_pages", "2", "{}"),
        ("edge_pages", "3", '{"ok":0}'),
        ("long_texts", "1", ""),
    ]


def test_failed_authors_are_written_as_text(written_by):
    text_by_stage = {
        stage_dir.name: "".join(
            part_file.read_text() for part_file in stage_dir.glob("*/part-*")
        )
        for stage_dir in written_by("failed_authors", "store").glob("failed_authors/*")
    }
    assert text_by_stage == {
        "info": "3\n",
        "friend": "2\n",
        "post": "3\n",
        "first_comment": "",
        "second_comment": "2\n",
    }


def test_legacy_edge_export_writes_csv_with_headers(written_by):
    export_dir = written_by("old_edge_export", "list-files")
    for edge_type in ("fans", "follows"):
        csv_texts = [
            part_file.read_text() for part_file in export_dir.glob(f"{edge_type}/*.csv")
        ]
        readers = [csv.reader(text.splitlines()) for text in csv_texts]
        assert {tuple(next(reader)) for reader in readers} == {
            ("uid", f"{edge_type}_id", f"{edge_type}_nick")
        }
        assert [record for reader in readers for record in reader] == [
            ["3", "7", "a,b"]
        ]
