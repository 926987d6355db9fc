"""Exactly-once writes to a relational database over JDBC.

Spark commits each task's rows separately, so a task that is retried after its commit writes
duplicates. Tasks therefore write to a dedicated staging table, which the database deduplicates and
applies to the target in bounded chunks, one transaction each. Each transaction also advances a load
checkpoint, so an interrupted write can resume where it stopped.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.sources.scratch import staged

# Session settings under this prefix configure the database: ``url``, and JDBC connection
# properties such as ``user`` and ``password``.
SETTING_PREFIX = "spark.feedmill.database."

ROWS_PER_STATEMENT = 5000
ROWS_PER_TRANSACTION = 500_000

# Indexed string columns need a bounded type, sized to the longest key so far plus this headroom.
# All other string columns are created without a length limit.
KEY_HEADROOM = 64

# The codes of CHAR, VARCHAR, NCHAR and NVARCHAR in java.sql.Types.
_BOUNDED_TEXT_JDBC_TYPES = (1, 12, -15, -9)

CHECKPOINT_TABLE = "feedmill_receipts"

# Each table has one checkpoint per kind of load.
ROWS, CORRECTIONS = "rows", "corrections"


class LoadCheckpoint(NamedTuple):
    """Load progress: the last source version ``finished``, and any version only ``begun``.

    The load in progress takes ``turns`` transactions, of which ``turns_done`` are committed.
    """

    finished: str = ""
    begun: str = ""
    turns_done: int = 0
    turns: int = 0


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor, using at most ``connections`` per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(
        self,
        table: str,
        template_df: DataFrame,
        key: Sequence[str],
        unique: bool = True,
    ) -> None:
        """Create an empty table with ``template_df``'s schema and a key index, unless it exists."""
        if not self.has_table(table):
            self._write(
                table,
                template_df.limit(0),
                _get_row_count_and_key_widths(template_df, key)[1],
            )
            self._index(table, key, unique)

    def receipt(self, table: str, kind: str) -> LoadCheckpoint:
        """Get or create the table's load checkpoint for ``ROWS`` or ``CORRECTIONS``."""
        if not self.has_table(CHECKPOINT_TABLE):
            self._execute(
                f"""CREATE TABLE {CHECKPOINT_TABLE} (subject VARCHAR(190) NOT NULL PRIMARY KEY,
                finished VARCHAR(64), begun VARCHAR(64), turns_done INTEGER, turns INTEGER)"""
            )
        checkpoint_key = f"{table}/{kind}"
        query = f"SELECT {', '.join(LoadCheckpoint._fields)} FROM {CHECKPOINT_TABLE} WHERE subject = ?"
        with self._transaction() as prepare:
            result = prepare(query, checkpoint_key).executeQuery()
            if result.next():
                return LoadCheckpoint(
                    result.getString(1),
                    result.getString(2),
                    result.getInt(3),
                    result.getInt(4),
                )
            insert = prepare(
                f"INSERT INTO {CHECKPOINT_TABLE} VALUES (?, ?, ?, ?, ?)",
                checkpoint_key,
                *LoadCheckpoint(),
            )
            insert.executeUpdate()
        return LoadCheckpoint()

    def sign(self, table: str, kind: str, version: str) -> None:
        """Mark everything up to ``version`` as loaded."""
        self._commit(table, kind, self.receipt(table, kind), LoadCheckpoint(version))

    def append_new(
        self, table: str, df: DataFrame, key: Sequence[str], version: str = ""
    ) -> int:
        """Insert the rows whose key is not yet in the table, and return the number inserted.

        ``df`` must have unique keys, and only columns that exist in the table.
        """
        (row_count, widths), inserted_count = _get_row_count_and_key_widths(df, key), 0
        join_condition = " AND ".join(
            f"held.{name} = fresh.{name}" for name in self._quoted(key)
        )
        is_new = f"NOT EXISTS (SELECT 1 FROM {table} held WHERE {join_condition})"
        insert_sql = self._insert(table, df.columns)
        num_chunks = _count_transactions(row_count)
        if row_count:
            with self._staged(table, df, key, key, widths, num_chunks) as build_source:
                statements = [
                    f"{insert_sql} {build_source(chunk)} AND {is_new}"
                    for chunk in range(num_chunks)
                ]
                inserted_count = sum(map(self._execute, statements))
        if version:
            self.sign(table, ROWS, version)
        return inserted_count

    def append_all(self, table: str, df: DataFrame, version: str) -> int:
        """Insert every row, including duplicates, and return the number this call inserted.

        To resume, call again with the same rows and ``version``: only missing rows are inserted.
        """
        insert_sql = self._insert(table, df.columns)
        hash_columns = df.columns
        return self._deliver(
            table,
            ROWS,
            version,
            df,
            [],
            hash_columns,
            lambda source: f"{insert_sql} {source}",
        )

    def update(
        self,
        table: str,
        updates_df: DataFrame,
        key: Mapping[str, str],
        crawl_key: Mapping[str, str],
        version: str,
    ) -> int:
        """Update the rows that match ``updates_df``, and return the number this call matched.

        ``key`` and ``crawl_key`` map target columns to the join columns of ``updates_df``; only
        ``crawl_key`` is compared null-safely. No target row may match twice. The other columns
        hold new values, including new keys. A row is updated in one statement, once per ``version``.
        """
        join_columns = {**key, **crawl_key}
        # Assign join columns last, since some databases let an assignment see earlier ones.
        update_columns = sorted(
            updates_df.drop(*join_columns.values()).columns,
            key=join_columns.__contains__,
        )

        def build_match_condition(name: str) -> str:
            target_col, source_col = self._quoted([name, join_columns[name]])
            both_null = (
                f" OR fresh.{source_col} IS NULL AND {table}.{target_col} IS NULL"
            )
            return f"(fresh.{source_col} = {table}.{target_col}{both_null if name in crawl_key else ''})"

        def build_update(source: str) -> str:
            matched_source = " AND ".join(
                [source, *map(build_match_condition, join_columns)]
            )
            assignments = [
                f"{name} = (SELECT fresh.{name} FROM {matched_source})"
                for name in self._quoted(update_columns)
            ]
            return f"UPDATE {table} SET {', '.join(assignments)} WHERE EXISTS (SELECT 1 FROM {matched_source})"

        # Chunk by the unchanged key columns, so a row cannot match again under its new key.
        old_key = list(key.values())
        unchanged_key = [key[name] for name in key if name not in update_columns]
        return self._deliver(
            table,
            CORRECTIONS,
            version,
            updates_df,
            old_key,
            unchanged_key,
            build_update,
        )

    def read(self, table: str, partition_column: str = "uid") -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric column."""
        (column,) = [
            name
            for name in self.columns(table)
            if name.lower() == partition_column.lower()
        ]
        (quoted_column,) = self._quoted([column])
        lower_bound, upper_bound = self._numbers(
            f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
        )
        options = {**self.properties, "preferTimestampNTZ": "true", "fetchsize": "5000"}
        return self.spark.read.jdbc(
            self.url,
            table,
            column,
            lower_bound,
            upper_bound,
            self.connections,
            properties=options,
        )

    def columns(self, table: str) -> dict[str, int | None]:
        """Map each column name, as stored, to its width, or to None unless it is bounded text."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return {
                metadata.getColumnName(index): (
                    metadata.getPrecision(index)
                    if metadata.getColumnType(index) in _BOUNDED_TEXT_JDBC_TYPES
                    else None
                )
                for index in range(1, metadata.getColumnCount() + 1)
            }

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return tables.next()

    def row_count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._numbers(f"SELECT COUNT(*) FROM {table}")[0]

    def _write(self, table: str, df: DataFrame, widths: Mapping[str, int]) -> None:
        column_types = [f"`{name}` VARCHAR({width})" for name, width in widths.items()]
        writer = df.write.option("batchsize", ROWS_PER_STATEMENT)
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, "errorifexists", dict(self.properties))

    def _index(self, table: str, columns: Sequence[str], unique: bool = True) -> None:
        column_list = ", ".join(self._quoted(columns))
        index_type = "UNIQUE INDEX" if unique else "INDEX"
        self._execute(f"CREATE {index_type} {table}_key ON {table} ({column_list})")

    def _insert(self, table: str, columns: Sequence[str]) -> str:
        if unknown_columns := set(columns) - set(self.columns(table)):
            raise ValueError(
                f"{table} has no column for {', '.join(sorted(unknown_columns))}"
            )
        column_list = ", ".join(self._quoted(columns))
        return f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM"

    def _deliver(
        self,
        table: str,
        kind: str,
        version: str,
        df: DataFrame,
        key: Sequence[str],
        hash_columns: Sequence[str],
        build_statement: Callable[[str], str],
    ) -> int:
        """Stage the rows and run a statement for each chunk not yet covered by the checkpoint."""
        # Materialize row IDs to distinguish task-retry duplicates from identical source rows.
        df = staged(
            df.withColumn("row_no", F.monotonically_increasing_id()), "numbered"
        )
        checkpoint, (row_count, widths) = self.receipt(
            table, kind
        ), _get_row_count_and_key_widths(df, key)
        if checkpoint.finished == version or not row_count:
            return self._commit(table, kind, checkpoint, LoadCheckpoint(version))
        first_chunk, num_chunks = (
            checkpoint[2:]
            if checkpoint.begun == version
            else (0, _count_transactions(row_count))
        )
        affected_count = 0
        with self._staged(
            table, df, [*key, "row_no"], hash_columns, widths, num_chunks, first_chunk
        ) as build_source:
            for chunk in range(first_chunk, num_chunks):
                in_progress = LoadCheckpoint(
                    checkpoint.finished, version, chunk + 1, num_chunks
                )
                next_checkpoint = (
                    in_progress if chunk + 1 < num_chunks else LoadCheckpoint(version)
                )
                affected_count += self._commit(
                    table,
                    kind,
                    checkpoint,
                    next_checkpoint,
                    build_statement(build_source(chunk)),
                )
                checkpoint = next_checkpoint
        return affected_count

    @contextmanager
    def _staged(
        self,
        table: str,
        df: DataFrame,
        dedup_key: Sequence[str],
        hash_columns: Sequence[str],
        widths: Mapping[str, int],
        num_chunks: int,
        first_chunk: int = 0,
    ) -> Iterator[Callable[[int], str]]:
        """Write a staging table and yield a function that builds the SQL following FROM.

        That SQL selects one chunk's deduplicated rows under the alias ``fresh``.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        staging_columns = {
            # uuid() repeats its values when a task is retried; this ID must differ per attempt.
            "copy_id": F.expr("reflect('java.util.UUID', 'randomUUID')"),
            "move_turn": F.pmod(F.xxhash64(F.lit(0), *hash_columns), F.lit(num_chunks)),
        }
        chunked_df = df.repartition(self.connections, *dedup_key).withColumns(
            staging_columns
        )
        chunked_df = chunked_df.filter(F.col("move_turn") >= first_chunk)
        chunk_col, copy_id_col, *key_cols = self._quoted(
            ["move_turn", "copy_id", *dedup_key]
        )
        join_condition = " AND ".join(
            f"other.{name} = fresh.{name}" for name in (chunk_col, *key_cols)
        )
        is_first_copy = f"""NOT EXISTS (
            SELECT 1 FROM {staging_table} other WHERE {join_condition} AND other.{copy_id_col} < fresh.{copy_id_col})"""
        try:
            self._write(staging_table, chunked_df, {**widths, "copy_id": 36})
            self._index(staging_table, ["move_turn", *dedup_key, "copy_id"])
            yield lambda chunk: f"{staging_table} fresh WHERE fresh.{chunk_col} = {chunk} AND {is_first_copy}"
        finally:
            if self.has_table(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _commit(
        self,
        table: str,
        kind: str,
        before: LoadCheckpoint,
        after: LoadCheckpoint,
        statement: str | None = None,
    ) -> int:
        """Atomically run a statement and advance the checkpoint; return the affected row count."""
        field_clauses = [f"{name} = ?" for name in LoadCheckpoint._fields]
        checkpoint_sql = f"""UPDATE {CHECKPOINT_TABLE} SET {", ".join(field_clauses)}
            WHERE subject = ? AND {" AND ".join(field_clauses)}"""
        if before == after:
            return 0
        with self._transaction() as prepare:
            affected_count = prepare(statement).executeLargeUpdate() if statement else 0
            if not prepare(
                checkpoint_sql, *after, f"{table}/{kind}", *before
            ).executeUpdate():
                raise RuntimeError(f"another job is sending {kind} to {table}")
        return affected_count

    @contextmanager
    def _transaction(self) -> Iterator[Callable]:
        def prepare(sql: str, *params: str | int):
            statement = connection.prepareStatement(sql)
            for index, value in enumerate(params, start=1):
                statement.setObject(index, value)
            return statement

        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield prepare
                connection.commit()
            finally:
                connection.rollback()

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{name}{quote}" for name in columns]

    def _execute(self, statement: str) -> int:
        with self._connection() as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def _numbers(self, query: str) -> list[int]:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _connection(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _count_transactions(row_count: int) -> int:
    return -(-row_count // ROWS_PER_TRANSACTION)


def _get_row_count_and_key_widths(
    df: DataFrame, key: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and a VARCHAR width for each string key column."""
    string_keys = [
        name for name, dtype in df.dtypes if dtype == "string" and name in key
    ]
    length_aggs = [F.max(F.octet_length(name)) for name in string_keys]
    row_count, *max_lengths = df.agg(F.count("*"), *length_aggs).first()
    return row_count, {
        name: (length or 0) + KEY_HEADROOM
        for name, length in zip(string_keys, max_lengths)
    }


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session settings.

    If none is configured, a single-process session falls back to a new embedded Derby database.
    It is visible only to this process, which is enough for trying out an export.
    """
    properties = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if "url" in properties:
        yield Database(spark, properties.pop("url"), properties)
        return
    if not _runs_in_one_process(spark):
        raise ValueError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )

    java = spark._jvm.java
    derby_dir = tempfile.mkdtemp(prefix="feedmill-database-")
    if java.lang.System.getProperty("derby.stream.error.file") is None:
        java.lang.System.setProperty(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
    try:
        yield Database(
            spark, f"jdbc:derby:{derby_dir}/store;create=true", connections=2
        )
    finally:
        # Derby signals a clean shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(
                f"jdbc:derby:{derby_dir}/store;shutdown=true"
            )


def _runs_in_one_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
