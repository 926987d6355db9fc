"""Register store tables in the Spark session catalog under user-defined names.

No data is copied and no server is required. An external Parquet table points at the table
directory, with the published batch directories as partitions, and a view selects the active
batches. Writers add their partitions before redefining the view, so writes appear atomic to SQL
readers. User-defined names are views over that view and are therefore read-only.

The names are also persisted in the table directory so that later sessions can restore them.
"""

import re
import threading
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from feedmill.schemas import TableSpec, to_ddl
from feedmill.sources import files
from feedmill.store.table import PATCH, Table, kind_of

PARTITIONS_PER_STATEMENT = 500

_TABLE_NAME_PATTERN = re.compile(r"(\w+\.)?\w+", re.ASCII)
_SHOWS = "feedmill.shows"
_THROUGH = "feedmill.through"

_registration_lock = threading.RLock()


def publish(table: Table, spec: TableSpec, name: str) -> None:
    """Expose the table as the view ``name``, optionally qualified with a database.

    Replaces a view published for another store table, but never any other catalog object.
    """
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    spark = table.spark
    view = f"{_get_base_table_name(table, spec)}_rows"
    quoted_name = ".".join(f"`{part}`" for part in name.split("."))
    with _registration_lock:
        name_exists = spark.catalog.tableExists(quoted_name)
        current_view = (
            _get_table_property(spark, quoted_name, _SHOWS) if name_exists else None
        )
        if name_exists and not current_view:
            raise ValueError(f"the catalog already has a table {name}")
        files.create_if_absent(spark, f"{table.path}/_names/{name}")
        _register(table, spec)
        if current_view != view:
            spark.sql(
                f"""CREATE OR REPLACE VIEW {quoted_name} TBLPROPERTIES ('{_SHOWS}' = '{view}')
                AS SELECT * FROM {view}"""
            )


def names(table: Table) -> list[str]:
    """Return the names the table has been published under, across all sessions."""
    marker_paths = files.glob_paths(
        table.spark, f"{files.literal(table.path)}/_names/*"
    )
    return [path.rpartition("/")[2] for path in marker_paths]


def follow(table: Table, spec: TableSpec) -> None:
    """Refresh the table's views with its latest batches, if it is in this session's catalog."""
    has_names = files.exists(table.spark, f"{table.path}/_names")
    if has_names and table.spark.catalog.tableExists(_get_base_table_name(table, spec)):
        with _registration_lock:
            _register(table, spec)


def _register(table: Table, spec: TableSpec) -> None:
    spark = table.spark
    base_table = _get_base_table_name(table, spec)
    batches = table.batches()
    view = f"{base_table}_rows"
    latest_batch = max(map(_parse_batch_value, batches), default="")
    last_registered = (
        _get_table_property(spark, view, _THROUGH)
        if spark.catalog.tableExists(view)
        else None
    )
    if last_registered == latest_batch:
        return

    partition_exprs = [f"{expr} AS {name}" for name, expr in spec.partition_by.items()]
    partition_columns = dict(
        table.read_batches([]).selectExpr("'' AS batch", *partition_exprs).dtypes
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {base_table} ({to_ddl({**spec.columns, **partition_columns})}) USING parquet
        PARTITIONED BY ({", ".join(partition_columns)}) LOCATION {_quote_sql_string(files.qualify_path(spark, table.path))}"""
    )
    new_partitions = [
        _build_partition_clause(spark, batch, partition_path)
        for batch in batches
        if _parse_batch_value(batch) > (last_registered or "")
        for partition_path in (table.partitions(batch) if spec.partition_by else [""])
    ]
    for offset in range(0, len(new_partitions), PARTITIONS_PER_STATEMENT):
        clauses = " ".join(new_partitions[offset : offset + PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {base_table} ADD IF NOT EXISTS {clauses}")

    columns = ", ".join(f"`{name}`" for name in {**spec.columns, **spec.partition_by})
    query = f"SELECT {columns} FROM {base_table} WHERE {_build_active_partition_filter(table, batches)}"
    spark.sql(
        f"{'CREATE OR REPLACE' if last_registered is None else 'ALTER'} VIEW {view} AS {query}"
    )
    spark.sql(
        f"ALTER VIEW {view} SET TBLPROPERTIES ('{_THROUGH}' = {_quote_sql_string(latest_batch)})"
    )


def _build_partition_clause(spark: SparkSession, batch: str, inside: str) -> str:
    partition_spec = ", ".join(
        [
            f"batch = {_quote_sql_string(_parse_batch_value(batch))}",
            *_build_partition_predicates(inside),
        ]
    )
    return f"PARTITION ({partition_spec}) LOCATION {_quote_sql_string(files.qualify_path(spark, f'{batch}/{inside}'))}"


def _build_active_partition_filter(table: Table, batches: Sequence[str]) -> str:
    """Build a partition filter that selects the same rows as ``Table.read``."""
    if not batches:
        return "false"
    first_batch, last_batch = (
        _quote_sql_string(_parse_batch_value(batch))
        for batch in (batches[0], batches[-1])
    )
    patches = [batch for batch in batches if kind_of(batch) == PATCH]
    patch_by_partition = {
        partition_path: patch
        for patch in patches
        for partition_path in table.partitions(patch)
    }
    exclusions = [
        f"NOT ({' AND '.join(_build_partition_predicates(partition_path))} AND batch < {_quote_sql_string(_parse_batch_value(patch))})"
        for partition_path, patch in patch_by_partition.items()
    ]
    return " AND ".join(
        [f"batch >= {first_batch} AND batch <= {last_batch}", *exclusions]
    )


def _build_partition_predicates(inside: str) -> list[str]:
    pairs = [segment.split("=") for segment in inside.split("/") if segment]
    return [f"`{name}` = {_quote_sql_string(unquote(value))}" for name, value in pairs]


def _get_base_table_name(table: Table, spec: TableSpec) -> str:
    qualified_path = files.qualify_path(table.spark, table.path)
    return f"default.feedmill_{spec.name}_{files.derive_unique_name(qualified_path)}"


def _parse_batch_value(batch: str) -> str:
    return batch.rpartition("/batch=")[2]


def _get_table_property(spark: SparkSession, name: str, key: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
