"""Predefined jobs that set up, rewrite and export the stored tables in a data directory.

Each job writes to a new path in the shared scratch directory and never modifies the source data.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from feedmill.functions.times import to_calendar_date
from feedmill.ingest.counters import refresh_counters
from feedmill.ingest.profiles import load_profiles
from feedmill.plans.parameters import DEFAULT_PERIOD, BoardPeriod
from feedmill.quality.columns import profile_columns
from feedmill.schemas import (
    INPUT_TABLES,
    LEADERBOARD,
    LINEAGE_FIELDS,
    POST_COUNTERS,
    POSTS,
    TableSpec,
)
from feedmill.session import run_concurrently
from feedmill.sources.database import configured_database
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path
from feedmill.store import erasure, exports, maintenance
from feedmill.store.moves import NEW_KEYS
from feedmill.store.sync import sync
from feedmill.store.table import Table
from feedmill.store.warehouse import Store

CORRECTED_PERIOD = BoardPeriod.parse("week", "2022-04-24")

# The ID, name and popularity columns of rows from legacy files, by table.
_CRAWL_SUMMARY_COLUMNS = {
    "profiles": ("uid", "screen_name", "fans_num"),
    "edges": ("id", "name", "followers_count"),
    "posts": ("mid", "screen_name", "like_count"),
    "comments_l1": ("comment_id", "screen_name", "like_count"),
}


def board_date_update(
    spark: SparkSession,
    data_dir: str,
    old_period: BoardPeriod = DEFAULT_PERIOD,
    new_period: BoardPeriod = CORRECTED_PERIOD,
) -> DataFrame:
    """Correct one period's date in a scratch copy of the leaderboard and return the full copy."""
    path = new_scratch_path(spark, "ranks")
    columns = INPUT_TABLES["stored_ranks"]
    table = Table(spark, path, columns, partition_by=LEADERBOARD.partition_by)
    table.replace(Dataset(spark, data_dir)["stored_ranks"])
    return maintenance.move_period(table, old_period, new_period)


def comment_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the comments, removing duplicates appended by repeated crawls."""
    table = Table(spark, new_scratch_path(spark, "comments"))
    compacted_df = maintenance.compact_comments(
        Dataset(spark, data_dir)["stored_comments"], table
    )
    return compacted_df.select(
        "comment_id",
        *exports.EXPORTED_COMMENT_FIELDS,
        "crawled_at",
        "first_crawled_at",
        "copies",
    )


def comment_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current comments as TSV files and read them back."""
    comments = Dataset(spark, data_dir)["stored_comments"]
    return exports.export_comments(comments, new_scratch_path(spark, "comment-files"))


def old_edge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fans and follows from legacy site pages as CSV files and read them back."""
    pages = Dataset(spark, data_dir)["edge_pages"]
    return exports.export_old_site_lists(pages, new_scratch_path(spark, "list-files"))


def _select_summary_columns(df: DataFrame, spec: TableSpec, target: str) -> DataFrame:
    missing_columns = {"content": "string", "post_count": "bigint"}.items() - set(
        df.dtypes
    )
    df = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns}
    )
    return _with_record_key(
        df.withColumnRenamed("name", "screen_name"), spec, target
    ).select(
        "target",
        "record_key",
        "uid",
        "screen_name",
        "content",
        "post_count",
        "crawled_at",
    )


def _with_record_key(df: DataFrame, spec: TableSpec, target: str) -> DataFrame:
    return df.withColumns(
        {"target": F.lit(target), "record_key": F.concat_ws("/", *spec.key)}
    )


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the accounts that the site flags as minors from scratch copies of the stored tables."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "erasure")
    tables = {
        name: Table(spark, f"{scratch_dir}/{name}", INPUT_TABLES[name])
        for name in erasure.TABLE_KEYS
    }
    run_concurrently(
        spark,
        *[partial(table.replace, dataset[name]) for name, table in tables.items()],
    )
    minors = dataset["stored_edges"].filter("is_teenager = 1").selectExpr("id AS uid")
    return erasure.erase_accounts(tables, minors)
