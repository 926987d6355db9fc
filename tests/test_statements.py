"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from feedmill.registry import discover_queries
from feedmill.statements import has_statement, load_statement
from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_if_huge,
    assert_same_rows,
    connect_duckdb,
    run_queries_concurrently,
    settings,
    write_tables,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def assert_matches_sql(name, folder, futures):
    columns, rows = futures[name].result()
    expected = connect_duckdb(folder).sql(load_statement(name))
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


def get_selected_queries(request, fixture_name: str) -> list[str]:
    """Return query names for the collected tests using a fixture, so ``-k`` runs only those."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    folder = data_root / "sf0.01"
    return folder, run_queries_concurrently(
        spark, folder, get_selected_queries(request, "on_sample")
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    # Some timestamps fall in this time zone's DST gap, which must not affect wall-clock values.
    with as_if_huge(spark), settings(
        spark, {"spark.sql.session.timeZone": "America/St_Johns"}
    ):
        return folder, run_queries_concurrently(
            spark, folder, get_selected_queries(request, "on_awkward")
        )


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"), {})
    return folder, run_queries_concurrently(
        spark, folder, get_selected_queries(request, "on_nothing")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(name, on_sample):
    assert_matches_sql(name, *on_sample)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys(name, on_awkward):
    assert_matches_sql(name, *on_awkward)
    _, rows = on_awkward[1][name].result()
    assert rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(name, on_nothing):
    _, rows = on_nothing[1][name].result()
    if has_statement(name):
        assert_matches_sql(name, *on_nothing)
    else:
        assert not any(value for row in rows for value in row[1:])
