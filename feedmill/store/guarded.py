"""A store table that is written under a lease and maintains metadata that other jobs rely on."""

import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.operators.picking import latest
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.schemas import CRAWL_TIME_COLUMNS, CRAWL_TIME_EXPR, TableSpec, to_ddl
from feedmill.sources import files
from feedmill.sources.scratch import staged
from feedmill.store import catalog
from feedmill.store.lease import Lease
from feedmill.store.moves import NEW_KEYS, KeyMoveIndex
from feedmill.store.table import (
    ADDED,
    PATCH,
    WHOLE,
    Audit,
    SidecarBuilder,
    Table,
    get_active_batches,
    kind_of,
    get_batch_label,
    get_sidecar_path,
    build_conditional_update,
)

# Batch labels for updates: CORRECTED leaves keys intact, while REKEYED also changes key columns.
CORRECTED, REKEYED = "corrected", "rekeyed"

# Prefix of the columns that identify a corrected row by its pre-update key and crawl time.
OLD_PREFIX = "old_"

_CORRECTIONS = "corrections"
_FILES = "files"
_MIGRATED = "migrated"
_LOADED_FILE_SCHEMA = "path string, fingerprint string, loaded bigint"


class LeasedTable(Table):
    """A table that serializes concurrent writes using its table family's ``lease``.

    For read-modify-write operations, wrap both the read and the write in ``Store.exclusive``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        lease: Lease,
        move_index: KeyMoveIndex | None,
    ):
        super().__init__(spark, path, spec.columns, spec.required, spec.partition_by)
        self.spec = spec
        self._lease, self._moves = lease, move_index
        self._writing = threading.RLock()

    def batches(self) -> list[str]:
        batches = super().batches()
        if self._unpartitioned(batches[:1]):
            raise ValueError(
                f"{self.path} has an older layout; the setup command migrates it"
            )
        return batches

    def migrate(self) -> None:
        """Rewrite the table if it uses the legacy unpartitioned layout."""
        if self._unpartitioned(get_active_batches(self.history())[:1]):
            with self._writing, self._lease:
                self.replace(
                    self._in_any_layout(get_active_batches(self.history())),
                    label=_MIGRATED,
                )

    def complete_moves(self) -> None:
        """Rebuild the family's key move index if an interruption or migration left it stale."""
        if self._moves and not self._moves.is_complete():
            with self._writing, self._lease:
                self._moves.note(None, self.read())

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
        with self._writing, self._lease:
            return self._correct(self.read(), condition, assignments, lambda df: df)

    def correct(self, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to the matching rows and return the full table.

        ``changes`` has one row per key, with the columns to update and ``as_of``, the crawl time
        of the target rows.
        """
        key, changes = list(self.spec.key), staged(changes, "corrections")
        updates_df = changes.select(
            *key, F.struct(*changes.drop(*key).columns).alias("_new")
        )
        assignments = {
            name: F.col("_new")[name] for name in changes.drop(*key, "as_of").columns
        }
        match_condition = F.expr(
            f"_new IS NOT NULL AND _new.as_of <=> {CRAWL_TIME_EXPR}"
        )
        with self._writing, self._lease:
            join_updates = partial(lookup, table=updates_df, on=key, how="left")
            return self._correct(
                bloom_filter_rows(self.read(), changes, key),
                match_condition,
                assignments,
                join_updates,
            )

    def corrections(self, batch: str) -> DataFrame:
        """Read the change log of a ``CORRECTED`` or ``REKEYED`` batch.

        It holds the previous keys and crawl times in ``OLD_PREFIX`` columns, plus the new values.
        """
        return self.spark.read.parquet(
            files.literal(get_sidecar_path(batch, _CORRECTIONS))
        )

    def append_files(
        self, df: DataFrame, source_files: DataFrame, audit: Audit | None = None
    ) -> DataFrame:
        """Atomically append rows and record their source files in the ``loaded_files`` manifest.

        ``source_files`` has each file's ``path`` (matching ``source_file``) and ``fingerprint``.
        """

        def build_manifest(written_df: DataFrame) -> dict[str, DataFrame]:
            file_entries = source_files.selectExpr(
                "path", "fingerprint", "0L AS loaded"
            ).union(written_df.selectExpr("source_file", "NULL", "1L"))
            agg_exprs = F.max("fingerprint").alias("fingerprint"), F.sum(
                "loaded"
            ).alias("loaded")
            return {_FILES: file_entries.groupBy("path").agg(*agg_exprs)}

        return self._write(df, ADDED, _FILES, build_manifest, audit)

    def loaded_files(self) -> DataFrame:
        """Return ``path``, ``fingerprint`` and ``loaded`` row count for every file ever appended.

        The fingerprint is null for files loaded before fingerprints were tracked.
        """
        batches = get_active_batches(self.history())
        batches = [
            batch
            for batch in batches
            if get_batch_label(batch) != NEW_KEYS and kind_of(batch) != PATCH
        ]
        manifest_paths = {batch: get_sidecar_path(batch, _FILES) for batch in batches}
        batches_without_manifest = [
            batch
            for batch in batches
            if not files.exists(self.spark, manifest_paths[batch])
        ]
        file_rows_df = self._in_any_layout(batches_without_manifest).filter(
            F.isnotnull("source_file")
        )
        counts_df = (
            file_rows_df.groupBy("source_file")
            .count()
            .selectExpr("source_file", "NULL", "count")
        )
        existing_manifests = [
            files.literal(manifest_paths[batch])
            for batch in manifest_paths.keys() - batches_without_manifest
        ]
        return (
            self.spark.read.schema(_LOADED_FILE_SCHEMA)
            .parquet(*existing_manifests)
            .union(counts_df)
        )

    def compact_if_due(self, get_rows: Callable[[], DataFrame]) -> None:
        with self._writing, self._lease:
            super().compact_if_due(get_rows)

    def _correct(
        self,
        candidates: DataFrame,
        condition: Column,
        assignments: Mapping[str, Column],
        prepare: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``prepare``, then update matching rows. ``candidates`` must include every match."""
        matched_df = prepare(candidates).filter(condition)
        columns = self.spec.columns
        old_aliases = {
            name: OLD_PREFIX + name
            for name in (*self.spec.key, *CRAWL_TIME_COLUMNS)
            if name in columns
        }
        new_values = [
            value.cast(columns[name]).alias(name) for name, value in assignments.items()
        ]
        changes = matched_df.select(
            *[F.col(name).alias(alias) for name, alias in old_aliases.items()],
            *new_values,
        )
        return self._rewrite(
            matched_df.select(*columns),
            lambda df: build_conditional_update(condition, assignments)(
                prepare(df)
            ).select(*columns),
            CORRECTED if assignments.keys().isdisjoint(self.spec.key) else REKEYED,
            lambda _: {
                _CORRECTIONS: latest(
                    changes, list(old_aliases.values()), list(assignments)
                )
            },
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        build_sidecars: SidecarBuilder | None = None,
        audit: Audit | None = None,
        replaced: Sequence[Row] = (),
    ) -> DataFrame:
        def build_all_sidecars(written_df: DataFrame) -> dict[str, DataFrame]:
            inherits_manifest = (
                kind == WHOLE and "source_file" in self.spec.columns and self.exists()
            )
            inherited_sidecars = (
                {_FILES: self.loaded_files()} if inherits_manifest else {}
            )
            return {
                **inherited_sidecars,
                **(build_sidecars(written_df) if build_sidecars else {}),
            }

        move_index = self._moves if label not in (NEW_KEYS, _MIGRATED) else None
        with self._writing, self._lease:
            known_moves = (
                move_index.known()
                if move_index and kind != WHOLE and label != REKEYED
                else None
            )
            written_df = super()._write(
                df, kind, label, build_all_sidecars, audit, replaced
            )
            catalog.follow(self, self.spec)
            if move_index:
                move_index.note(known_moves, written_df)
        return written_df

    def _publish(self, batch: str) -> None:
        self._lease.confirm()
        super()._publish(batch)

    def _in_any_layout(self, batches: Sequence[str]) -> DataFrame:
        unpartitioned_batches = self._unpartitioned(batches)
        df = self.read_batches(
            [batch for batch in batches if batch not in unpartitioned_batches]
        )
        reader = self.spark.read.schema(to_ddl(self.spec.columns))
        return (
            df.union(reader.parquet(*map(files.literal, unpartitioned_batches)))
            if unpartitioned_batches
            else df
        )

    def _unpartitioned(self, batches: Sequence[str]) -> list[str]:
        candidates = [
            batch
            for batch in batches
            if self.spec.partition_by and not get_batch_label(batch)
        ]
        return [
            batch
            for batch in candidates
            if files.glob_paths(self.spark, f"{files.literal(batch)}/part-*")
        ]
