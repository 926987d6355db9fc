"""Ingestion entry points that run against a data directory.

Each call creates a new store in the shared scratch directory, layered over the data directory's
stored tables, so the input is never modified. Use the CLI or ``CollectionRun`` for a persistent
store.
"""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.backfill.inventory import extract_listed_authors
from feedmill.ingest.boards import load_boards
from feedmill.ingest.comments import load_comments, load_pages, load_replies
from feedmill.ingest.counters import get_counter_table, merge_counters
from feedmill.ingest.edges import load_edges
from feedmill.ingest.posts import load_posts
from feedmill.ingest.profiles import load_profiles
from feedmill.ingest.run import CollectionRun, RunStopped
from feedmill.ingest.stage import LoadedStage, finalize_stage
from feedmill.plans.parameters import (
    COMMENT_STAGE,
    DEFAULT_DAYS,
    DEFAULT_EDGE_QUOTA,
    DEFAULT_PERIOD,
    POST_STAGE,
    STAGE_BY_DEPTH,
    STAGES,
    BoardPeriod,
    DateRange,
)
from feedmill.plans.worklists import get_ranked_authors
from feedmill.schemas import COMMENT_LEVELS, LINEAGE_FIELDS, POSTS
from feedmill.session import run_concurrently
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import new_scratch_path
from feedmill.store.warehouse import Store


def _open(spark: SparkSession, data_dir: str) -> tuple[Dataset, Store]:
    dataset = Dataset(spark, data_dir)
    return dataset, Store.scratch(spark, earlier=dataset)


def board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish loading the leaderboards that previous runs left incomplete; return the new rows."""
    dataset, store = _open(spark, data_dir)
    return load_boards(store, dataset["board_pages"]).drop(*LINEAGE_FIELDS)


def profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one profile per captured person or organisation; return the new rows."""
    dataset, store = _open(spark, data_dir)
    return finalize_stage(store, load_profiles(store, dataset["profile_pages"])).drop(
        *LINEAGE_FIELDS
    )


def edge_ingest(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_EDGE_QUOTA
) -> DataFrame:
    """Ingest the captured follower and following lists up to their quota; return the new rows."""
    dataset, store = _open(spark, data_dir)
    return finalize_stage(store, load_edges(store, dataset["edge_pages"], quota)).drop(
        *LINEAGE_FIELDS
    )


def post_ingest(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Ingest posts in the date range for a period's pending authors; return the new rows."""
    dataset, store = _open(spark, data_dir)
    authors = get_ranked_authors(dataset["stored_ranks"], period)
    loaded = load_posts(
        store, dataset["feed_pages"], dataset["long_texts"], authors, days
    )
    return finalize_stage(store, loaded).drop(*LINEAGE_FIELDS)


def comment_ingest(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Ingest comments on the pending authors' posts in the date range; return the new rows."""
    dataset, store = _open(spark, data_dir)
    authors = get_ranked_authors(dataset["stored_ranks"], period)
    loaded = load_comments(store, dataset["comment_pages"], authors, days)
    return finalize_stage(store, loaded).drop(*LINEAGE_FIELDS)


def reply_ingest(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Ingest replies under the pending authors' posts in the date range; return the new rows."""
    dataset, store = _open(spark, data_dir)
    authors = get_ranked_authors(dataset["stored_ranks"], period)
    loaded = load_replies(store, dataset["comment_pages"], authors, days)
    return finalize_stage(store, loaded).drop(*LINEAGE_FIELDS)


def collection_run(
    spark: SparkSession, data_dir: str, days: DateRange = DEFAULT_DAYS
) -> DataFrame:
    """Load posts, comments and replies for the authors in the list files; report per author."""
    dataset, store = _open(spark, data_dir)
    return CollectionRun(store, dataset, days).for_authors(
        extract_listed_authors(dataset["export_records"])
    )


def collection_run_from_board(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
    quota: int = DEFAULT_EDGE_QUOTA,
) -> DataFrame:
    """Load a period's leaderboards, then run every stage for their authors; report per table."""
    dataset, store = _open(spark, data_dir)
    return CollectionRun(store, dataset, days, STAGES, quota).for_period(period)


def collection_restart(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DEFAULT_DAYS,
    stop_stage: str = COMMENT_STAGE,
) -> DataFrame:
    """Simulate crash recovery: stop a run between a table write and its log entry, then rerun it.

    Returns one row for each row added by either run, read back from the tables.
    """
    dataset, store = _open(spark, data_dir)
    authors = extract_listed_authors(dataset["export_records"])

    def inject_failure(loaded: LoadedStage) -> None:
        if loaded.stage == stop_stage:
            raise RunStopped

    with suppress(RunStopped):
        CollectionRun(store, dataset, days).for_authors(authors, inject_failure)
    reopened_store = Store(spark, store.root, earlier=dataset)
    CollectionRun(reopened_store, dataset, days).for_authors(authors)

    result_df = (
        reopened_store.table(POSTS)
        .read()
        .selectExpr(
            f"'{POST_STAGE}' AS stage",
            "mid AS record_id",
            "CAST(NULL AS string) AS parent_id",
            "uid",
        )
    )
    for depth, (spec, parent_col) in COMMENT_LEVELS.items():
        comments_df = reopened_store.table(spec).read()
        result_df = result_df.union(
            comments_df.selectExpr(
                f"'{STAGE_BY_DEPTH[depth]}'", "comment_id", parent_col, "uid"
            )
        )
    return result_df


def post_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly captured counters into the stored post counters; return the merged table."""
    dataset = Dataset(spark, data_dir)
    table = get_counter_table(spark, new_scratch_path(spark, "post-counters"))
    return merge_counters(table, dataset["stored_posts"], dataset["feed_pages"])
