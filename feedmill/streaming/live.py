"""Shared framework for streaming jobs: a checkpointed stream that upserts into a table.

No job sets a watermark, because captures can arrive days late and must not be dropped. State
therefore grows with the number of keys, and is kept in RocksDB unless the session configures
another state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators.novelty import prefilter_by_batch_keys
from feedmill.operators.picking import latest
from feedmill.operators.sizing import has_few_splits
from feedmill.schemas import Columns
from feedmill.session import defaults
from feedmill.sources.dataset import Dataset
from feedmill.store.buckets import BucketedIndex, build_part_readers
from feedmill.store.table import Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable:
    """A merge-on-read table that exposes one row per key.

    An upsert appends only the changed rows, and ``deduplicate`` selects one row per key by
    ``order_columns`` at read time. Replaying a micro-batch after a restart is therefore idempotent.
    The table is compacted once it has doubled in size, which limits write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str],
        order_columns: Columns,
        deduplicate: Callable[..., DataFrame] = latest,
    ):
        self._columns = {**columns, **order_columns}
        self._table = Table(spark, path, self._columns, required=key)
        self._key = key
        self._order = list(order_columns)
        self._pick = deduplicate

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return the written rows."""
        written_df = self._table.append(rows)
        self._table.compact_if_due(self.read)
        return written_df

    def read(self) -> DataFrame:
        """Read the table, deduplicated to one row per key."""
        return self._pick(self._table.read(), self._key, self._order)

    def around(
        self, batch_df: DataFrame, lookup_key: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        """Return a superset of the deduplicated rows that match ``batch_df`` on ``lookup_key``.

        ``lookup_key`` must be a subset of the table's key. The result has the key columns, order
        columns and ``extra_cols``. For large tables, only the buckets of the batch's keys are read.
        """
        columns = {
            name: self._columns[name]
            for name in (*self._key, *self._order, *extra_cols)
        }
        index = BucketedIndex(
            f"{self._table.path}/_buckets/{'-'.join([*lookup_key, *extra_cols])}",
            columns,
            lookup_key,
        )
        candidates_df = index.around(
            build_part_readers(self._table.batches(), self._table.read_batches),
            batch_df,
        )
        return self._pick(
            prefilter_by_batch_keys(candidates_df, batch_df, lookup_key),
            self._key,
            self._order,
        )


class LiveJob(ABC):
    """Base class for jobs that stream from a landing directory.

    The checkpoint and output tables are stored under ``folder``. A new instance with the same
    ``folder`` resumes from that checkpoint.
    """

    # Schema and key of the output table that ``changes`` is upserted into.
    columns: Columns
    key: Sequence[str]

    def __init__(
        self, landing: Dataset, folder: str, files_per_batch: int | None = None
    ):
        self.spark = landing.spark
        self.landing = landing
        self.folder = folder
        self._files_per_batch = files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return a stream that emits the changed keys and their new values in each micro-batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the output table. May be called again for the same batch."""
        self.table().upsert(with_batch_id(batch_df, batch_id))

    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""
        return self.table().read().select(*self.columns)

    def table(self) -> LiveTable:
        """Return the output table, which keeps each key's row from the latest micro-batch."""
        return create_batch_ordered_table(
            self.spark, f"{self.folder}/table", self.columns, self.key
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``. If omitted, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        with defaults(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start().awaitTermination()
        return self.result()

    def source(self, name: str) -> DataFrame:
        """Read a landing table as a stream."""
        return self.landing.stream(name, self._files_per_batch)

    def captures(self, name: str) -> DataFrame:
        """Stream a capture table, repartitioning for parallel parsing if it has few input splits."""
        stream_df = self.source(name)
        if name in self.landing and has_few_splits(self.landing[name]):
            return stream_df.repartition(
                self.spark.sparkContext.defaultParallelism, "capture_id"
            )
        return stream_df


def create_batch_ordered_table(
    spark: SparkSession, path: str, columns: Columns, key: Sequence[str]
) -> LiveTable:
    """Create a live table ordered by the ``batch_id`` column that ``with_batch_id`` adds."""
    return LiveTable(spark, path, columns, key, {"batch_id": "bigint"})


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that produced the rows."""
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist and materialize a micro-batch for reuse, then unpersist it on exit."""
    # Spark fails to cache a micro-batch that retains its stream's sort order. The inline generator
    # drops that ordering.
    rows = rows.selectExpr("inline(array(struct(*)))").persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def deduplicate_stream(events_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this uses an aggregation, so duplicates are combined before the
    shuffle. ``current_timestamp`` is fixed per micro-batch and has the same value on replay.
    """
    grouped = events_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *events_df.columns
    )
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    return grouped.agg(is_new).filter("is_new").drop("is_new")


def flag_first_occurrences(array_col: str, field: str) -> Column:
    """Add ``is_first`` to each struct in an array, true for the first with each ``field`` value.

    Counting these flags gives the number of distinct captures without tracking them in stream state.
    """
    field_values = F.col(array_col)[field]
    return F.transform(
        array_col,
        lambda record, index: record.withField(
            "is_first", F.array_position(field_values, record[field]) == index + 1
        ),
    )
