"""Tests for publishing store tables as SQL views, and for stores with a legacy layout."""

import re
from datetime import timedelta

import pytest

from feedmill.cli import main
from feedmill.plans.parameters import DEFAULT_PERIOD, BoardPeriod
from feedmill.schemas import COMPLETION_LOG, EDGES, LEADERBOARD
from feedmill.store import catalog
from feedmill.store.maintenance import move_period
from feedmill.store.table import Table
from feedmill.store.warehouse import Store
from tests import samples as make
from tests.support import collect_sorted

LONG_AGO = make.POSTED_AT - timedelta(days=30)


@pytest.fixture
def data(make_dataset):
    return make_dataset(
        stored_ranks=[make.stored_rank(1), make.stored_rank(2, board_date="20220411")],
        stored_edges=[make.stored_edge(1, 2)],
        stored_posts=[
            make.stored_post("new", 1),
            make.stored_post("it's", 2, created_at=LONG_AGO),
        ],
        completion_log=[make.completion_record(1, "post")],
    )


def test_published_view_reflects_appends_corrections_and_overwrites(
    spark, data, tmp_path
):
    store = Store(spark, str(tmp_path / "it's a store"))
    store.publish({"leaderboard": "boards", "edges": "links"})

    def run_sql(query: str) -> list[tuple]:
        return collect_sorted(spark.sql(query))

    assert run_sql("SELECT uid FROM boards UNION ALL SELECT uid FROM links") == []
    Store(spark, store.root).table(LEADERBOARD).append(data["stored_ranks"])
    assert run_sql("SELECT uid, period FROM boards") == [
        (1, "week-20220418"),
        (2, "week-20220411"),
    ]
    move_period(
        store.table(LEADERBOARD), DEFAULT_PERIOD, BoardPeriod("week", "20220424")
    )
    assert run_sql("SELECT uid, board_date FROM boards") == [
        (1, "20220424"),
        (2, "20220411"),
    ]

    for write, count in [(Table.append, 1), (Table.append, 2), (Table.replace, 1)]:
        write(store.table(EDGES), data["stored_edges"])
        assert run_sql("SELECT count(*) FROM links") == [(count,)]


def test_sql_command_sees_changes_from_another_process(
    spark, data, open_store, tmp_path, monkeypatch
):
    store_args = ["--store", open_store().root]
    main(["publish", *store_args, "completion_log=work"])
    spark.sql("DROP VIEW work")
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "follow", lambda *_: None)
        open_store().table(COMPLETION_LOG).append(data["completion_log"])
    query = "SELECT uid FROM work WHERE info_type = :stage"
    main(
        [
            "sql",
            *store_args,
            query,
            "--value",
            "stage=post",
            "--output",
            f"{tmp_path}/found",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/found")) == [(1,)]


def test_publish_rejects_invalid_or_conflicting_names(spark, open_store):
    spark.sql("CREATE VIEW someone_elses AS SELECT 1 AS one")
    for view_names in [
        {"posts": "someone_elses"},
        {"posts": "a; b"},
        {"none": "x"},
        {"posts": "x", "edges": "X"},
    ]:
        with pytest.raises(ValueError):
            open_store().publish(view_names)
    assert collect_sorted(spark.table("someone_elses")) == [(1,)]
