"""The store: all tables written by the load jobs, under a single root directory."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.operators.novelty import filter_new_rows
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans.parameters import DateRange
from feedmill.schemas import (
    BOARD_KEY,
    COMMENT_LEVELS,
    COMMENTS_L1,
    COMPLETION_LOG,
    CRAWL_TIME_EXPR,
    EDGE_LIST_KEY,
    EDGES,
    FAMILY_COLUMNS,
    LEADERBOARD,
    POSTS,
    PROFILES,
    QUARANTINE,
    STORE_TABLES,
    TableSpec,
)
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path
from feedmill.store import catalog
from feedmill.store.buckets import BucketedIndex, PartReaders, build_part_readers
from feedmill.store.current import get_versions_for_keys, get_comment_versions_by_parent
from feedmill.store.guarded import LeasedTable
from feedmill.store.lease import Lease
from feedmill.store.moves import NEW_KEYS, KeyMoveIndex
from feedmill.store.overlay import Overlay
from feedmill.store.table import Table


class AccessPattern(NamedTuple):
    """A lookup definition: the key columns (``by``) and extra columns to return (``others``)."""

    family: str
    by: tuple[str, ...]
    others: tuple[str, ...] = ()


ACCESS_BY_KEY = {
    access.family: access
    for access in (
        AccessPattern(LEADERBOARD.family, BOARD_KEY, ("uid",)),
        AccessPattern(PROFILES.family, PROFILES.key),
        AccessPattern(EDGES.family, EDGE_LIST_KEY, ("id",)),
        AccessPattern(POSTS.family, POSTS.key, ("uid", "created_at", "crawled_at")),
        AccessPattern(
            COMMENTS_L1.family, COMMENTS_L1.key, ("depth", "parent_id", "crawled_at")
        ),
        AccessPattern(QUARANTINE.family, QUARANTINE.key),
    )
}
ACCESS_BY_PARENT = AccessPattern(
    COMMENTS_L1.family,
    ("parent_id",),
    ("comment_id", "depth", "reply_count", "crawled_at"),
)

# The location by which jobs look up each family's rows. A later crawl may change a key's location.
_LOCATION_EXPRS = {
    POSTS.family: "string(to_date(created_at))",
    COMMENTS_L1.family: "concat(depth, '/', parent_id)",
}


class Store:
    """The store's own tables, optionally layered over historical ``stored_*`` tables.

    Historical tables are read in place and never modified, so opening a store over a large history
    has no upfront cost. ``ranks``, ``edges``, ``posts``, ``comments`` and ``completions`` union the
    historical rows with the store's own, in the schema that all reports expect.
    """

    def __init__(self, spark: SparkSession, root: str, earlier: Dataset | None = None):
        # Missing tables are treated as empty, so a mistyped path would reload everything.
        if earlier is not None and not earlier.exists():
            raise FileNotFoundError(f"there is no data folder {earlier.folder}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.earlier = earlier
        self._held: dict[str, Lease] = {}
        self._shown: Mapping[str, Sequence[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, earlier: Dataset | None = None) -> "Store":
        """Create a store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"), earlier)

    def table(self, spec: TableSpec) -> LeasedTable:
        """Return one of the store's own tables, excluding historical rows."""
        move_index = self._moves(spec) if spec.family in _LOCATION_EXPRS else None
        path = f"{self.root}/{spec.name}"
        return LeasedTable(self.spark, path, spec, self.lease(spec.family), move_index)

    def lease(self, name: str) -> Lease:
        """Return the cross-process lease that serializes access to a table family or other work."""
        return self._held.get(name) or Lease(self.spark, f"{self.root}/_leases/{name}")

    @contextmanager
    def exclusive(self, *specs: TableSpec) -> Iterator["Store"]:
        """Acquire exclusive write access to these tables' families, blocking until available.

        Write through the yielded store; any other instance would block on its leases.
        """
        locked_store = copy(self)
        with ExitStack() as stack:
            # Acquire leases in a consistent order to avoid deadlocks.
            families = sorted({spec.family for spec in specs})
            acquired_leases = {
                name: stack.enter_context(self.lease(name)) for name in families
            }
            locked_store._held = self._held | acquired_leases
            yield locked_store

    def written(self) -> "Store":
        """Return a view of the store that excludes historical tables."""
        view = copy(self)
        view.earlier = None
        return view

    def only(self, batches_by_table: Mapping[str, Sequence[str]]) -> "Store":
        """Return a view for reading that restricts the named tables to the given batches."""
        view = copy(self)
        view._shown = batches_by_table
        return view

    def rows(self, family: str) -> DataFrame:
        """Return all rows of a table family, including historical rows."""
        written_df = self._own_rows(family)
        return (
            self.earlier[family].union(written_df)
            if self._has_earlier(family)
            else written_df
        )

    def ranks(self) -> DataFrame:
        """Return all leaderboard rows."""
        return self.rows(LEADERBOARD.family)

    def profiles(self) -> DataFrame:
        """Return all profile rows. There is no historical profiles table."""
        return self.rows(PROFILES.family)

    def edges(self) -> DataFrame:
        """Return all rows of follower and following lists."""
        return self.rows(EDGES.family)

    def posts(self) -> DataFrame:
        """Return all post rows."""
        return self.rows(POSTS.family)

    def comments(self) -> DataFrame:
        """Return all comments and replies, distinguished by ``depth``."""
        return self.rows(COMMENTS_L1.family)

    def completions(self) -> DataFrame:
        """Return the completion log, excluding historical entries listed in ``reopened``."""
        family = COMPLETION_LOG.family
        reopened = self.reopened()
        if not (self._has_earlier(family) and reopened.exists()):
            return self.rows(family)
        valid_df = lookup(
            self.earlier[family], reopened.read(), COMPLETION_LOG.key, "left_anti"
        )
        return valid_df.union(self._own_rows(family))

    def reopened(self) -> Table:
        """Return the table of invalidated entries from the historical completion log."""
        return Table(self.spark, f"{self.root}/reopened_work", COMPLETION_LOG.columns)

    def posts_dated(self, date_range: DateRange) -> DataFrame:
        """Return current and stale post versions in the date range, scanning only its partitions."""
        df = _to_family_schema(POSTS, self.table(POSTS).read(date_range.covers("day")))
        if self._has_earlier(POSTS.family):
            df = self.earlier[POSTS.family].union(df)
        return df.filter(date_range.covers("created_at"))

    def posts_on(self, date_range: DateRange) -> DataFrame:
        """Return row versions covering all posts currently in the date range.

        The latest row per ``mid`` is that post's current version. Only the matching partitions and
        the small move indexes are read. Falls back to a full history scan for newer versions while
        the indexes are incomplete or not worth building for a historical table.
        """
        if not self._knows_moves(POSTS):
            return get_versions_for_keys(
                self.posts(), self.posts_dated(date_range), POSTS.key
            )
        written_df = self._moves(POSTS).without_outdated(
            self.written().posts_dated(date_range)
        )
        if not self._has_earlier(POSTS.family):
            return written_df
        historical_df = self.earlier[POSTS.family].filter(
            date_range.covers("created_at")
        )
        return self._overlay(POSTS).without_outdated(historical_df.union(written_df))

    def comments_under(self, parents_df: DataFrame, depth: int) -> DataFrame:
        """Return row versions covering all comments currently at ``depth`` under the given parents.

        Versions are handled as in ``posts_on``. ``parents_df`` is a single column of IDs. The
        result includes at least the columns of ``ACCESS_BY_PARENT``.
        """
        parents_df, family = parents_df.toDF("parent_id"), COMMENTS_L1.family
        if not self._knows_moves(COMMENTS_L1):
            return get_comment_versions_by_parent(self.comments(), parents_df, depth)

        def read_children(readers: PartReaders) -> DataFrame:
            candidates_df = (
                self._buckets(ACCESS_BY_PARENT)
                .around(readers, parents_df)
                .filter(F.col("depth") == depth)
            )
            return bloom_filter_rows(candidates_df, parents_df, ACCESS_BY_PARENT.by)

        written_df = self._moves(COMMENTS_L1).without_outdated(
            read_children(self._written_parts(family))
        )
        if not self._has_earlier(family):
            return written_df
        historical_df = read_children(self._earlier_parts(family))
        return self._overlay(COMMENTS_L1).without_outdated(
            historical_df.union(written_df)
        )

    def around(self, access: AccessPattern, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on ``access.by``.

        For large tables, only the buckets containing those keys are read.
        """
        readers = self._earlier_parts(access.family) | self._written_parts(
            access.family
        )
        return self._buckets(access).around(readers, keys_df)

    def keys_around(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Return a superset of the stored keys for ``df``'s rows and their leaderboards or lists.

        The result may contain duplicates.
        """
        return self.around(ACCESS_BY_KEY[spec.family], df).select(*spec.key)

    def unstored(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Return rows whose key is new to the table family. ``df`` must be staged or persisted."""
        return filter_new_rows(df, self.keys_around(spec, df), spec.key)

    def append_new(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append rows with new keys and return the written rows. Keys in ``df`` must be unique."""
        with self.exclusive(spec) as locked_store:
            return locked_store.table(spec).append(
                locked_store.unstored(spec, df), NEW_KEYS
            )

    def quarantine(self, *rejected_dfs: DataFrame) -> None:
        """Quarantine captures and records that cannot be loaded, skipping any already recorded."""
        with self.exclusive(QUARANTINE) as locked_store:
            locked_store.append_new(
                QUARANTINE, reduce(DataFrame.unionByName, rejected_dfs)
            )
            table = locked_store.table(QUARANTINE)
            table.compact_if_due(table.read)

    def failed_authors(self, stage: str) -> Table:
        """Return the text table of uids that failed in a stage's latest run, one uid per line."""
        path = f"{self.root}/failed_authors/{stage}"
        return Table(self.spark, path, {"uid": "string"}, file_format="text")

    def list_failed(self, stage: str, authors_df: DataFrame) -> None:
        """Overwrite the stage's list of failed authors with ``authors_df``."""
        uids_df = authors_df.select(F.col("uid").cast("string"))
        self.failed_authors(stage).replace(uids_df.hint("rebalance"))

    def publish(self, catalog_names: Mapping[str, str]) -> None:
        """Register tables in the SQL catalog, given a mapping of table name to catalog name.

        Each catalog entry exposes the table's columns plus its partition column, and reflects all
        later writes. This operation is idempotent.
        """
        specs = {spec.name: spec for spec in STORE_TABLES}
        if unknown_tables := catalog_names.keys() - specs.keys():
            raise ValueError(
                f"the store has no table {', '.join(sorted(unknown_tables))}"
            )
        if len({name.lower() for name in catalog_names.values()}) < len(catalog_names):
            raise ValueError("two tables cannot have the same name")
        for table_name, catalog_name in catalog_names.items():
            catalog.publish(
                self.table(specs[table_name]), specs[table_name], catalog_name
            )

    def sql(
        self, query: str, parameters: Mapping | Sequence | None = None
    ) -> DataFrame:
        """Query the published tables, binding ``parameters`` to ``:name`` or ``?`` placeholders.

        Also picks up tables published and data written by processes that use a different catalog.
        """
        for spec in STORE_TABLES:
            table = self.table(spec)
            for name in catalog.names(table):
                catalog.publish(table, spec, name)
        query_args = (
            dict(parameters)
            if isinstance(parameters, Mapping)
            else list(parameters or ())
        )
        return self.spark.sql(query, query_args)

    def _has_earlier(self, family: str) -> bool:
        is_input = family not in (PROFILES.family, QUARANTINE.family)
        return is_input and self.earlier is not None and family in self.earlier

    def _own_rows(self, family: str) -> DataFrame:
        dfs = [
            self._read(spec, self._shown.get(spec.name))
            for spec in _get_family_tables(family)
        ]
        return reduce(DataFrame.union, dfs)

    def _read(self, spec: TableSpec, batches: Sequence[str] | None) -> DataFrame:
        table = self.table(spec)
        return _to_family_schema(
            spec, table.read() if batches is None else table.read_batches(batches)
        )

    def _earlier_parts(self, family: str) -> PartReaders:
        if not self._has_earlier(family):
            return {}
        return {self.earlier.version(family): lambda: self.earlier[family]}

    def _written_parts(self, family: str) -> PartReaders:
        readers = {}
        for spec in _get_family_tables(family):
            readers |= build_part_readers(
                self.table(spec).batches(), partial(self._read, spec)
            )
        return readers

    def _buckets(self, access: AccessPattern) -> BucketedIndex:
        family = access.family
        columns = {
            name: FAMILY_COLUMNS[family][name] for name in (*access.by, *access.others)
        }
        path = f"{self.root}/_buckets/{family}-by-{'-'.join(access.by)}"
        return BucketedIndex(path, columns, access.by)

    def _knows_moves(self, spec: TableSpec) -> bool:
        covers_history = (
            not self._has_earlier(spec.family) or self._overlay(spec).is_due()
        )
        return covers_history and self._moves(spec).is_complete()

    def _overlay(self, spec: TableSpec) -> Overlay:
        family = spec.family
        key_index = self._buckets(ACCESS_BY_KEY[spec.family])
        return Overlay(
            path=f"{self.root}/_moves/{family}-over-{self.earlier.version(family)}",
            columns=key_index.columns,
            key=spec.key,
            place=_LOCATION_EXPRS[family],
            earlier=self.earlier[family],
            earlier_around=partial(key_index.around, self._earlier_parts(family)),
            parts=partial(self._written_parts, family),
        )

    def _moves(self, spec: TableSpec) -> KeyMoveIndex:
        family = spec.family
        written_store = self.written().only({})
        access = ACCESS_BY_KEY[family]

        def list_batches() -> list[str]:
            return [
                batch
                for member in _get_family_tables(family)
                for batch in written_store.table(member).batches()
            ]

        def read_versions(keys_df: DataFrame | None) -> DataFrame:
            if keys_df is None:
                return written_store.rows(family).select(*access.by, *access.others)
            return written_store.around(access, keys_df)

        columns = dict.fromkeys([*spec.key, "place"], "string")
        table = Table(self.spark, f"{self.root}/_moves/{family}", columns)
        return KeyMoveIndex(
            table, spec.key, _LOCATION_EXPRS[family], list_batches, read_versions
        )


def _get_family_tables(family: str) -> list[TableSpec]:
    return [spec for spec in STORE_TABLES if spec.family == family]


def _to_family_schema(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Project a table's rows onto its family's schema."""
    derived_exprs = {"crawled_at": f"{CRAWL_TIME_EXPR} AS crawled_at"}
    for depth, (level_spec, parent_col) in COMMENT_LEVELS.items():
        if level_spec is spec:
            derived_exprs |= {
                "depth": f"{depth} AS depth",
                "parent_id": f"{parent_col} AS parent_id",
            }
    return df.selectExpr(
        *[derived_exprs.get(name, name) for name in FAMILY_COLUMNS[spec.family]]
    )
