"""Tests for JDBC appends, using an embedded in-process database."""

import pytest

from feedmill.sources import database as databases
from feedmill.store.table import Table
from tests.support import make_df, settings


@pytest.fixture
def database(spark):
    with databases.configured_database(spark) as embedded_db:
        yield embedded_db


def test_append_deduplicates_rows_from_retried_task(spark, database, monkeypatch):
    monkeypatch.setattr(databases, "ROWS_PER_TRANSACTION", 1)
    df = make_df(
        spark, "mid string, uid bigint", [("1", 7), ("2", 7), ("1", 7), ("2", 7)]
    )
    database.create("posts", df, ["mid"])
    assert database.append_new("posts", df, ["mid"]) == 2
    assert database.row_count("posts") == 2


def test_database_is_configured_from_spark_conf(spark, monkeypatch):
    # The URL and user are placeholders; no connection is opened.
    options = {"url": "jdbc:example://db.example/store", "user": "loader"}
    conf = {databases.SETTING_PREFIX + name: value for name, value in options.items()}
    with settings(spark, conf), databases.configured_database(spark) as db:
        assert (db.url, db.properties) == (options["url"], {"user": "loader"})

    monkeypatch.setattr(databases, "_runs_in_one_process", lambda _: False)
    with pytest.raises(
        ValueError, match="all executors"
    ), databases.configured_database(spark):
        pass
