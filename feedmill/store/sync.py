"""Two-way sync between the store and the collector's storage, inserting missing rows on each side."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.novelty import recheck_new_rows
from feedmill.operators.picking import resolve_duplicate_keys
from feedmill.schemas import DATA_TABLES, PROFILES, TableSpec
from feedmill.session import run_concurrently
from feedmill.sources.database import Database
from feedmill.sources.scratch import staged
from feedmill.store.folder import TableFolder
from feedmill.store.naming import Naming
from feedmill.store.setup import current_keys, current_table
from feedmill.store.warehouse import Store


def sync(
    store: Store, other: Database | TableFolder, naming: Naming
) -> dict[str, DataFrame]:
    """Copy rows whose key exists on only one side to the other side, preserving all values.

    ``other`` must contain every table except profiles, which is optional. The job fails before
    writing anything if a populated column is missing from the target schema. Returns the appended
    rows keyed by target table, read back from that table and using the store's column names.
    """
    specs = [
        spec
        for spec in DATA_TABLES
        if spec is not PROFILES or other.has_table(naming.table(spec.name))
    ]
    planners = [partial(_plan_table_sync, store, other, naming, spec) for spec in specs]
    with store.lease("exports"):
        results = run_concurrently(
            store.spark, *run_concurrently(store.spark, *planners)
        )
    return {name: df for appended in results for name, df in appended.items()}


def _plan_table_sync(
    store: Store, other: Database | TableFolder, naming: Naming, spec: TableSpec
):
    """Find and validate the rows missing from each side, and return a callable that appends them.

    Only the keys from both sides are shuffled, plus the full rows of missing keys with duplicates.
    """
    remote_table = naming.table(spec.name)
    reverse_naming = naming.reversed()
    remote_df = other.read(remote_table, naming.column("uid"))
    remote_key = [naming.column(column, remote_df.columns) for column in spec.key]
    key_casts = [
        F.col(remote).cast(spec.columns[local])
        for remote, local in zip(remote_key, spec.key)
    ]
    remote_df = remote_df.withColumns(dict(zip(remote_key, key_casts)))
    keys_df = current_keys(store, spec).withColumn("is_ours", F.lit(True))
    keys_df = keys_df.union(remote_df.select(*remote_key, F.lit(False))).groupBy(
        *spec.key
    )
    keys_df = keys_df.agg(
        F.bool_and("is_ours").alias("only_ours"), F.bool_or("is_ours").alias("ours")
    )
    unmatched_keys_df = staged(keys_df.filter("only_ours OR NOT ours"), "lone-keys")

    outgoing_df = current_table(
        store, spec, unmatched_keys_df.filter("only_ours").select(*spec.key)
    )
    outgoing_df = naming.fitted(
        staged(outgoing_df, "outgoing"), remote_table, remote_df.columns
    )
    missing_keys_df = (
        unmatched_keys_df.filter("NOT ours").select(*spec.key).toDF(*remote_key)
    )
    incoming_df = resolve_duplicate_keys(
        remote_df, remote_key, lambda df: df.distinct(), missing_keys_df
    )
    incoming_df = staged(incoming_df, "incoming")
    incoming_df = reverse_naming.fitted(incoming_df, spec.name, list(spec.columns))
    # Cast to the store's schema, since a database uses narrower types for the same values.
    incoming_df = incoming_df.select(
        *[F.col(name).cast(spec.columns[name]) for name in incoming_df.columns]
    )

    def execute_sync() -> dict[str, DataFrame]:
        other.append_new(remote_table, outgoing_df, remote_key)
        sent_df = other.read(remote_table, naming.column("uid")).join(
            outgoing_df, remote_key, "left_semi"
        )
        sent_df = sent_df.toDF(
            *[
                reverse_naming.column(column, list(spec.columns))
                for column in sent_df.columns
            ]
        )
        with store.exclusive(spec) as locked_store:
            # A concurrent loader may have inserted some of these keys since planning.
            new_df = recheck_new_rows(
                incoming_df, locked_store.keys_around(spec, incoming_df), spec.key
            )
            return {
                remote_table: sent_df,
                spec.name: locked_store.table(spec).append(new_df),
            }

    return execute_sync
