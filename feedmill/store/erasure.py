"""Erase accounts from the stored tables, cascading to comments and replies on their content.

A *record* is all rows that share a key, so older versions are erased too. Superseded batches
remain on disk; the data is permanently deleted only once those batches are dropped.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.schemas import (
    COMMENTS_L1,
    COMPLETION_LOG,
    DATA_TABLES,
    EDGES,
    LEADERBOARD,
    POSTS,
    PROFILES,
)
from feedmill.session import run_concurrently
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import staged
from feedmill.store.current import get_current_comments
from feedmill.store.table import Table
from feedmill.store.warehouse import Store

# Listed in rewrite order. Comments are found through their posts, so they are rewritten first to
# make an interrupted erasure safe to rerun.
TABLE_KEYS = {
    "stored_comments": COMMENTS_L1.key,
    "stored_posts": POSTS.key,
    "stored_ranks": LEADERBOARD.key,
    "completion_log": ("uid",),
    "stored_edges": EDGES.key,
}


def erase_accounts(tables: Mapping[str, Table], accounts: DataFrame) -> DataFrame:
    """Rewrite the five tables in ``TABLE_KEYS`` without the records of the given ``uid`` values.

    Returns one row per erased record. Its ``reason`` is ``account`` for a direct reference or
    ``parent`` for a cascading delete. Each table is validated to contain exactly the remaining
    records before it is published.
    """
    dfs_by_table = {name: tables[name].read() for name in TABLE_KEYS}
    return _erase(
        dfs_by_table,
        TABLE_KEYS,
        accounts,
        lambda name, *args: _rewrite(tables[name], *args),
    )


def erase_from_store(store: Store, accounts: DataFrame) -> DataFrame:
    """Erase accounts from a store's written tables, including profiles. See ``erase_accounts``."""
    if store.earlier is not None:
        raise ValueError(
            "tables of earlier runs are never changed; erase their folder on its own"
        )
    table_keys = TABLE_KEYS | {PROFILES.family: PROFILES.key}
    specs = (*DATA_TABLES, COMPLETION_LOG)
    with store.exclusive(*specs) as locked_store:

        def rewrite_family(
            family: str, erased: DataFrame, key: tuple[str, ...]
        ) -> None:
            for spec in reversed(specs):
                if spec.family == family and not erased.isEmpty():
                    _rewrite(locked_store.table(spec), erased, key)

        return _erase(
            {family: locked_store.rows(family) for family in table_keys},
            table_keys,
            accounts,
            rewrite_family,
        )


def copy_excluding_accounts(
    source: Dataset, accounts: DataFrame, target: Dataset
) -> DataFrame:
    """Copy the stored tables to ``target``, omitting records ``erase_accounts`` would erase."""

    def write_filtered_copy(name: str, erased: DataFrame, key: tuple[str, ...]) -> None:
        _exclude_erased_rows(source[name], erased, key).write.parquet(
            f"{target.folder}/{name}.parquet"
        )
        check_only_erased(source[name], erased, key, target[name])

    return _erase(
        {name: source[name] for name in TABLE_KEYS},
        TABLE_KEYS,
        accounts,
        write_filtered_copy,
    )


def _erase(
    rows: Mapping[str, DataFrame],
    table_keys: Mapping[str, tuple[str, ...]],
    accounts: DataFrame,
    delete_records: Callable[[str, DataFrame, tuple[str, ...]], None],
) -> DataFrame:
    accounts = staged(accounts.select("uid").distinct(), "erased-accounts")
    lookup_tasks = [
        partial(_find_keys_referencing_accounts, rows[name], key, accounts)
        for name, key in table_keys.items()
    ]
    erased = dict(
        zip(table_keys, run_concurrently(accounts.sparkSession, *lookup_tasks))
    )
    erased["stored_comments"] = _with_descendants(
        rows["stored_comments"], erased["stored_comments"], erased["stored_posts"]
    )

    reports = []
    for name, key in table_keys.items():
        delete_records(name, erased[name], key)
        counts_df = (
            lookup(rows[name].select(*key), erased[name], key)
            .groupBy(*key, "reason")
            .count()
        )
        reports.append(
            counts_df.select(F.lit(name), F.concat_ws("/", *key), "reason", "count")
        )
    report = reduce(DataFrame.union, reports)
    return report.toDF("source_table", "record_key", "reason", "rows_removed")


def _rewrite(table: Table, erased: DataFrame, key: tuple[str, ...]) -> None:
    df = table.read()
    table.replace(
        _exclude_erased_rows(df, erased, key),
        partial(check_only_erased, df, erased, key),
    )


def _exclude_erased_rows(
    rows: DataFrame, erased: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    return lookup(rows, erased, key, "left_anti").select(*rows.columns)


def check_only_erased(
    before: DataFrame, erased: DataFrame, key: tuple[str, ...], after: DataFrame
) -> None:
    """Raise if ``after`` contains an erased key or the row count of any other key has changed."""
    tables = {"before": before, "after": after, "erased": erased}
    tagged_dfs = [
        df.select(*key, F.lit(name).alias("side")) for name, df in tables.items()
    ]
    count_exprs = [F.count_if(F.col("side") == name).alias(name) for name in tables]
    counts_df = reduce(DataFrame.union, tagged_dfs).groupBy(*key).agg(*count_exprs)
    if mismatch_count := counts_df.filter("after != if(erased > 0, 0, before)").count():
        raise ValueError(
            f"{mismatch_count} records were not erased, or lost rows that should stay"
        )


def _find_keys_referencing_accounts(
    rows: DataFrame, key: tuple[str, ...], accounts: DataFrame
) -> DataFrame:
    """Return the keys of rows whose owner or listed account is in ``accounts``."""
    reference_dfs = [
        rows.selectExpr(*key, f"{c} AS account")
        for c in ("uid", "id")
        if c in rows.columns
    ]
    account_ids = accounts.toDF("account")
    matches = [
        lookup(df, account_ids, ["account"], "left_semi").select(*key)
        for df in reference_dfs
    ]
    keys = reduce(DataFrame.union, matches).distinct()
    return staged(keys.withColumn("reason", F.lit("account")), "erased-records")


def _with_descendants(
    comments: DataFrame, erased: DataFrame, erased_posts: DataFrame
) -> DataFrame:
    current_df = get_current_comments(comments, "depth", "parent_id").join(
        erased, "comment_id", "left"
    )
    current_df = staged(current_df, "current")

    def find_children(parent_ids: DataFrame, depth: int) -> DataFrame:
        candidates = current_df.filter(F.isnull("reason") & (F.col("depth") == depth))
        children = lookup(
            candidates, parent_ids.toDF("parent_id"), ["parent_id"], "left_semi"
        )
        return children.selectExpr("comment_id", "'parent' AS reason")

    first_level_df = find_children(erased_posts.select("mid"), 1)
    directly_erased_ids = current_df.filter("reason IS NOT NULL AND depth = 1").select(
        "comment_id"
    )
    replies = find_children(
        directly_erased_ids.union(first_level_df.select("comment_id")), 2
    )
    return staged(erased.union(first_level_df).union(replies), "erased-records")
