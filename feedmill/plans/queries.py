"""Predefined worklist and progress queries over a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.extract.edges import PAGE_SIZE, parse_edge_pages
from feedmill.plans import awaiting, cursors, fetching, progress, retries, worklists
from feedmill.plans.parameters import (
    COMMENT_STAGE,
    DATED_STAGES,
    DEFAULT_DAYS,
    DEFAULT_EDGE_QUOTA,
    DEFAULT_MONTH,
    DEFAULT_PERIOD,
    REPLY_STAGE,
    STAGES,
    BoardPeriod,
    DateRange,
)
from feedmill.schemas import COMPLETION_LOG
from feedmill.session import run_concurrently
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import staged
from feedmill.store.warehouse import Store


def board_authors(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[BoardPeriod] = (DEFAULT_PERIOD, DEFAULT_MONTH),
) -> DataFrame:
    """Return the distinct authors of each leaderboard period, as input for a collection run."""
    return worklists.aggregate_ranks_by_period(
        Dataset(spark, data_dir)["stored_ranks"], periods
    )


def pending_authors(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Return the period's authors that are pending in each stage for the date range."""
    dataset = Dataset(spark, data_dir)
    authors = worklists.get_ranked_authors(dataset["stored_ranks"], period)
    return worklists.get_pending_authors_by_stage(
        authors, dataset["completion_log"], DATED_STAGES, days
    )


def comment_worklist(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Return the posts in the date range whose comments still need to be collected."""
    dataset = Dataset(spark, data_dir)
    posts = _get_pending_posts(dataset, COMMENT_STAGE, period, days)
    return worklists.build_post_worklist(posts, dataset["stored_comments"])


def reply_worklist(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Return the first-level comments whose replies still need to be collected."""
    dataset = Dataset(spark, data_dir)
    posts = _get_pending_posts(dataset, REPLY_STAGE, period, days)
    return worklists.build_comment_worklist(posts, dataset["stored_comments"])


def _get_pending_posts(
    dataset: Dataset, stage: str, period: BoardPeriod, days: DateRange
) -> DataFrame:
    authors = worklists.get_ranked_authors(dataset["stored_ranks"], period)
    pending = worklists.get_pending_authors(
        authors, dataset["completion_log"], stage, days
    )
    return worklists.get_posts_by_authors(
        pending, worklists.posts_on(dataset["stored_posts"], days), days
    )


def failed_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors to retry in each stage, and write their uids as text."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    failed = staged(
        retries.find_authors_to_retry(
            dataset, dataset["stored_posts"], dataset["stored_comments"]
        ),
        "failed",
    )
    run_concurrently(
        spark,
        *[
            partial(store.list_failed, stage, failed.filter(F.col("stage") == stage))
            for stage in STAGES
        ],
    )
    return failed


def board_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored leaderboards are complete and which must be resumed."""
    return progress.board_progress(Dataset(spark, data_dir)["stored_ranks"])


def edge_list_progress(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_EDGE_QUOTA
) -> DataFrame:
    """Report which fan and follow lists have reached their quota, and the pages the rest need."""
    dataset = Dataset(spark, data_dir)
    return progress.compute_list_progress(
        dataset["stored_edges"], parse_edge_pages(dataset["edge_pages"]), quota
    )


def edge_quota(spark: SparkSession, data_dir: str, quota: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``quota`` accounts of each captured fan and follow list, in site order."""
    return progress.get_first_list_accounts(
        Dataset(spark, data_dir)["edge_pages"], quota
    )


def feed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position at which each captured feed ended or started repeating."""
    return progress.find_feed_end_positions(Dataset(spark, data_dir)["feed_pages"])


def completion_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges and gaps in the completion log for each author and stage."""
    return progress.merge_completed_ranges(Dataset(spark, data_dir)["completion_log"])


def comment_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each captured thread's cursor chain is complete, or where to resume it."""
    return cursors.trace_cursor_chains(Dataset(spark, data_dir)["comment_pages"])


def page_skip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comment pages that a resumed collector may skip, and the data it would miss."""
    dataset = Dataset(spark, data_dir)
    return cursors.find_skippable_pages(
        dataset["comment_pages"], dataset["stored_comments"]
    )


def fetch_queue(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
    quota: int = DEFAULT_EDGE_QUOTA,
) -> DataFrame:
    """Return pending requests for all in-progress work and for the period's authors in ``days``."""
    dataset = Dataset(spark, data_dir)
    authors = worklists.get_ranked_authors(dataset["stored_ranks"], period)
    return fetching.build_pending_requests(
        dataset, Store.scratch(spark, earlier=dataset), authors, days, quota
    )


def awaited_requests(
    spark: SparkSession,
    data_dir: str,
    period: BoardPeriod = DEFAULT_PERIOD,
    days: DateRange = DEFAULT_DAYS,
) -> DataFrame:
    """Return each pending author's next profile, feed chunk, post body and comment requests."""
    dataset = Dataset(spark, data_dir)
    authors = worklists.get_ranked_authors(dataset["stored_ranks"], period)
    return awaiting.get_next_requests(
        dataset, Store.scratch(spark, earlier=dataset), authors, days
    )


def completion_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the completion log, reopening work that the captures show is incomplete."""
    dataset = Dataset(spark, data_dir)
    log_table = Store.scratch(spark).table(COMPLETION_LOG)
    log_table.replace(dataset["completion_log"])
    return awaiting.repair_log(
        log_table, dataset, dataset["stored_posts"], dataset["stored_comments"]
    )
