"""Helpers for writing test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import audiences
from feedmill.operators import chains, lookup, ordering, overlap
from feedmill.registry import discover_queries
from feedmill.schemas import INPUT_TABLES, Columns, parse_schema

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns: Columns, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = parse_schema(ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema, row)) for row in rows])
    )


def append_input_file(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(INPUT_TABLES[name], rows), part_path)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name in INPUT_TABLES:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        table_path = Path(folder) / f"{name}.parquet"
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_queries_concurrently(
    spark: SparkSession, folder: str | Path, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named queries in a thread pool, which is much faster as small jobs mostly wait."""

    def run_query(name):
        result = discover_queries()[name](spark, str(folder))
        return result.columns, result.collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is None, round(value, 7) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric over the shuffle exchanges in its physical plan."""

    def sum_metric(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_value + sum(
            sum_metric(plan.children().apply(n)) for n in range(plan.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not all(map(_values_match, actual_row, expected_row)) or len(
            actual_row
        ) != len(expected_row):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing, and treat a few rows as a hot key."""
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, large_scale_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "ROWS_PER_LANE", 3)
        patch.setattr(lookup, "PROBE_ONE_IN", 2)
        patch.setattr(audiences, "MANY_BOARDS", 2)
        patch.setattr(ordering, "VALUE_SLICE_BITS", 2)
        patch.setattr(chains, "SHORT_CHAIN", 3)
        patch.setattr(overlap, "TILE_ROWS", 2)
        yield
