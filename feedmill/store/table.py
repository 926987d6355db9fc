"""A table stored as a directory of atomically committed Parquet batches.

Each write creates a new ``batch=<number>-<kind>-<token>`` directory and commits it with a marker
file. The current snapshot is the latest ``whole`` batch plus all later batches, with partitions in
a ``patch`` batch superseding their earlier versions. A failed job leaves an uncommitted directory
that readers ignore, and writes never modify or delete files. Appends may run concurrently; a
replace or update must be the table's only writer.

Writers can commit metadata atomically with their rows, either as a short *label* at the end of the
directory name or as small sidecar tables in the batch's ``_notes`` directory.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedmill.schemas import Columns, to_ddl
from feedmill.session import WIDE_ROW_SETTINGS, defaults
from feedmill.sources import files
from feedmill.sources.scratch import new_scratch_path

COMMIT_MARKER = "_PUBLISHED"
WHOLE, ADDED, PATCH = "whole", "added", "patch"

# Check whether compaction is needed every COMPACTION_INTERVAL appends, and force it once
# MAX_BATCHES batches have accumulated.
COMPACTION_INTERVAL = 16
MAX_BATCHES = 256

Audit = Callable[[DataFrame], None]

# Builds a batch's sidecar tables, keyed by name, from its written rows.
SidecarBuilder = Callable[[DataFrame], Mapping[str, DataFrame]]


def name_of(batch: str) -> str:
    """Return the batch's unique name. A table's later batches sort after its earlier ones."""
    return "-".join(_parts(batch)[:3])


def kind_of(batch: str) -> str:
    """Return the batch kind: ``WHOLE``, ``ADDED`` or ``PATCH``."""
    return _parts(batch)[1]


def get_batch_label(batch: str) -> str:
    """Return the label set by the batch's writer, or an empty string if there is none."""
    return "".join(_parts(batch)[3:])


def get_sidecar_path(batch: str, name: str) -> str:
    """Return the path of a batch's sidecar table, which may not exist."""
    return f"{batch}/_notes/{name}"


def get_active_batches(history: Sequence[str]) -> list[str]:
    """Return the batches not superseded by a ``whole`` batch, given an oldest-first history."""
    start = max(
        (i for i, batch in enumerate(history) if kind_of(batch) == WHOLE), default=0
    )
    return list(history[start:])


def _parts(batch: str) -> list[str]:
    return batch.rpartition("/batch=")[2].split("-", 3)


class Table:
    """A table persisted as immutable batches.

    If ``columns`` is given, that schema is enforced and unknown columns are rejected. Otherwise the
    schema evolves to include appended columns. ``partition_by`` has the same format as in
    ``TableSpec`` and requires ``columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns | None = None,
        required: Sequence[str] = (),
        partition_by: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared = columns
        self._required = required
        self._partition_by = partition_by or {}
        self._file_format = file_format

    def history(self) -> list[str]:
        """Return the paths of all committed batches still on disk, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{files.literal(self.path)}/batch=*/{COMMIT_MARKER}"
        )
        return [f"{self.path}/{marker.split('/')[-2]}" for marker in markers]

    def batches(self) -> list[str]:
        """Return the batch paths in the current snapshot, oldest first."""
        return get_active_batches(self.history())

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return bool(self.history())

    def partitions(self, batch: str) -> list[str]:
        """Return a batch's partition paths, relative to its directory."""
        pattern = "/".join(f"{name}=*" for name in self._partition_by)
        paths = files.glob_paths(self.spark, f"{files.literal(batch)}/{pattern}")
        return ["/".join(path.split("/")[-len(self._partition_by) :]) for path in paths]

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``where`` may reference partition columns, which enables partition pruning.
        """
        return self.read_batches(self.batches(), where)

    def read_batches(
        self, batches: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Read only the given consecutive batches. See ``read``."""
        columns = self._declared or self._columns(batches or self.batches())
        if not columns:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._scan(batches, columns, where)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append rows by column name, filling missing columns with null. Return the written rows."""
        return self._write(df, ADDED, label)

    def replace(
        self, df: DataFrame, audit: Audit | None = None, label: str = ""
    ) -> DataFrame:
        """Overwrite the table with ``df``. If ``audit`` raises, the table is left unchanged."""
        return self._write(df, WHOLE, label, audit=audit)

    def update(self, condition: Column, values: Mapping[str, Column]) -> DataFrame:
        """Update columns in the rows matching ``condition`` and return the full table.

        For a partitioned table, only those rows' source and target partitions are rewritten.
        """
        return self._rewrite(
            self.read().filter(condition), build_conditional_update(condition, values)
        )

    def compact_if_due(self, read_rows: Callable[[], DataFrame]) -> None:
        """Compact the table into one batch of ``read_rows()`` once it has doubled in size.

        This limits write amplification. Reaching ``MAX_BATCHES`` also triggers compaction.
        """
        base_batch, *delta_batches = self.batches()
        if delta_batches and len(delta_batches) % COMPACTION_INTERVAL == 0:
            base_size, *delta_sizes = [
                files.size_in_bytes(self.spark, batch)
                for batch in (base_batch, *delta_batches)
            ]
            if sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_BATCHES:
                self.replace(read_rows())

    def _rewrite(
        self,
        matched_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
        build_sidecars: SidecarBuilder | None = None,
    ) -> DataFrame:
        """Apply ``transform``, which may only modify rows in ``matched_df``. Return the full table."""
        if not self._partition_by:
            return self._write(transform(self.read()), WHOLE, label, build_sidecars)
        partition_exprs = [
            f"string({expr}) AS {name}" for name, expr in self._partition_by.items()
        ]
        partitions = (
            matched_df.unionByName(transform(matched_df))
            .selectExpr(*partition_exprs)
            .distinct()
            .collect()
        )
        if partitions:
            updated_df = transform(
                self.read(reduce(or_, map(_build_partition_filter, partitions)))
            )
            self._write(updated_df, PATCH, label, build_sidecars, replaced=partitions)
        return self.read()

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        build_sidecars: SidecarBuilder | None = None,
        audit: Audit | None = None,
        replaced: Sequence[Row] = (),
    ) -> DataFrame:
        history = self.history()
        columns = self._widened(self._columns(history), dict(df.dtypes))
        batch_number = int(_parts(history[-1])[0]) + 1 if history else 0
        name = f"{batch_number:010d}-{kind}-{uuid.uuid4().hex[:12]}-{label}".rstrip("-")
        batch_path = f"{self.path}/batch={name}"

        df = self._conformed(df, columns)
        if self._partition_by:
            partition_cols = {
                name: F.expr(expr) for name, expr in self._partition_by.items()
            }
            # Rebalance to write few files per partition while still splitting skewed partitions.
            df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        writer = df.write.format(self._file_format)
        if self._partition_by:
            writer = writer.partitionBy(*self._partition_by)
        with defaults(df.sparkSession, WIDE_ROW_SETTINGS):
            writer.save(batch_path)
        # An emptied partition still needs a directory to supersede its earlier versions.
        for partition in replaced:
            partition_path = files.build_partition_path(self.spark, partition.asDict())
            files.touch(self.spark, f"{batch_path}/{partition_path}/_REPLACED")
        written_df = self._scan([batch_path], columns)
        for sidecar_name, sidecar_df in (
            build_sidecars(written_df) if build_sidecars else {}
        ).items():
            sidecar_df.write.parquet(get_sidecar_path(batch_path, sidecar_name))
        if audit:
            audit(written_df)
        self._publish(batch_path)
        return written_df

    def _publish(self, batch: str) -> None:
        files.touch(self.spark, f"{batch}/{COMMIT_MARKER}")

    def _columns(self, batches: Sequence[str]) -> Columns:
        if self._declared or not batches:
            return self._declared or {}
        # Each batch includes all columns known at write time, so the latest has the full schema.
        return dict(self.spark.read.parquet(files.literal(batches[-1])).dtypes)

    def _widened(self, columns: Columns, input_columns: Columns) -> Columns:
        for name, dtype in input_columns.items():
            if name not in columns and self._declared:
                raise ValueError(f"{self.path} has no column {name}")
            if columns.get(name, dtype) != dtype:
                raise ValueError(
                    f"{name} is {columns[name]} in {self.path}, not {dtype}"
                )
        return {**columns, **input_columns}

    def _conformed(self, df: DataFrame, columns: Columns) -> DataFrame:
        input_columns = set(df.columns)

        def build_column_expr(name: str) -> str:
            expr = (
                f"`{name}`"
                if name in input_columns
                else f"CAST(NULL AS {columns[name]})"
            )
            if name in self._required:
                return (
                    f"coalesce({expr}, raise_error('required column {name} is null'))"
                )
            return expr

        return df.selectExpr(
            *[f"{build_column_expr(name)} AS `{name}`" for name in columns]
        )

    def _scan(
        self, batches: Sequence[str], columns: Columns, where: Column | None = None
    ) -> DataFrame:
        if not batches:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        read_schema = dict.fromkeys(self._partition_by, "string") | dict(columns)
        reader = self.spark.read.format(self._file_format).schema(to_ddl(read_schema))
        paths = [files.literal(path) for path in self._unreplaced(batches)]
        df = reader.option("basePath", self.path).load(paths)
        df = df if where is None else df.filter(where)
        return df.selectExpr(*[f"`{name}`" for name in columns])

    def _unreplaced(self, batches: Sequence[str]) -> Sequence[str]:
        """Return the paths to scan, excluding partitions superseded by a later patch."""
        if PATCH not in map(kind_of, batches[1:]):
            return batches
        batches_by_partition: dict[str, list[str]] = {}
        for batch in batches:
            for partition in self.partitions(batch):
                retained_batches = (
                    ()
                    if kind_of(batch) == PATCH
                    else batches_by_partition.get(partition, ())
                )
                batches_by_partition[partition] = [*retained_batches, batch]
        return [
            f"{batch}/{partition}"
            for partition, active in batches_by_partition.items()
            for batch in active
        ]


def build_conditional_update(
    condition: Column, values: Mapping[str, Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that assigns ``values`` to the rows matching ``condition``."""
    updates = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return lambda df: df.withColumns(updates)


def _build_partition_filter(partition: Row) -> Column:
    return reduce(
        and_,
        [F.col(name).eqNullSafe(value) for name, value in partition.asDict().items()],
    )


def publish_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch directory and read it back."""
    spark = df.sparkSession
    return Table(spark, new_scratch_path(spark, label)).replace(df)
