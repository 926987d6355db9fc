"""Test incremental exports of new and corrected rows to a database and to a directory."""

from datetime import date
from pathlib import Path

import pytest
from feedmill.plans.parameters import BoardPeriod
from feedmill.sources import database as databases
from feedmill.store.maintenance import move_period
from tests.support import make_df, collect_sorted

CORRECT_PERIOD = BoardPeriod("week", "20220424")


@pytest.fixture
def database(spark):
    with databases.configured_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def stop_once(monkeypatch):
    """Use small transactions and return a function that makes the second subsequent commit fail."""
    monkeypatch.setattr(databases, "ROWS_PER_TRANSACTION", 4)
    original_commit = databases.Database._commit
    failure_flags = []

    def flaky_commit(database, *args):
        if failure_flags and failure_flags.pop():
            raise ConnectionError("the test cuts the connection")
        return original_commit(database, *args)

    monkeypatch.setattr(databases.Database, "_commit", flaky_commit)
    return lambda: failure_flags.extend([True, False])


def profiles(spark, *uids: int):
    return make_df(
        spark, "uid bigint, screen_name string", [(uid, "writer") for uid in uids]
    )


def test_interrupted_update_resumes_and_updates_each_row_once(
    spark, database, stop_once
):
    ranks = [(uid, week) for uid in range(6) for week in (1, 2, 3)]
    ranks_df = make_df(spark, "uid bigint, week bigint", ranks)
    database.create("ranks", ranks_df, ["uid", "week"], unique=False)
    database.append_all("ranks", ranks_df, "loaded")
    changes = ranks_df.selectExpr(
        "uid AS old_uid", "week AS old_week", "week + 1 AS week"
    )

    def update() -> int:
        return database.update(
            "ranks", changes, {"uid": "old_uid", "week": "old_week"}, {}, "1"
        )

    stop_once()
    with pytest.raises(ConnectionError):
        update()
    assert update() > 0 and update() == 0
    assert collect_sorted(database.read("ranks")) == [
        (uid, week + 1) for uid, week in ranks
    ]
