"""Load comment pages into the two comment tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.comments import extract_comment_rows
from feedmill.extract.records import RECORD_ARRIVAL_ORDER
from feedmill.ingest.stage import (
    FINISHED,
    LoadedStage,
    compute_author_outcomes,
    fill_missing_outcomes,
    describe_attempted_requests,
    describe_required_requests,
)
from feedmill.operators.lookup import lookup
from feedmill.operators.picking import earliest
from feedmill.operators.sieve import bloom_filter_rows
from feedmill.plans.cursors import get_required_cursors
from feedmill.plans.parameters import STAGE_BY_DEPTH, DateRange
from feedmill.plans.worklists import get_pending_authors, get_threads_at_depth
from feedmill.schemas import COMMENT_FIELDS, COMMENT_LEVELS, COMMENTS_L1
from feedmill.session import run_concurrently
from feedmill.sources.scratch import staged
from feedmill.store.moves import NEW_KEYS
from feedmill.store.rejects import format_failed_captures, format_rejected_records
from feedmill.store.warehouse import Store


def load_comments(
    store: Store, pages: DataFrame, authors: DataFrame, days: DateRange
) -> LoadedStage:
    """Append new comments on stored posts that pending authors wrote within the date range."""
    return _load_level(store, 1, pages, authors, days)


def load_replies(
    store: Store, pages: DataFrame, authors: DataFrame, days: DateRange
) -> LoadedStage:
    """Append new replies, of any date, to stored comments on pending authors' posts in ``days``."""
    return _load_level(store, 2, pages, authors, days)


def load_pages(store: Store, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append new comments and replies from ``pages`` without filtering by post author or date.

    Safe to run concurrently: parsing runs in parallel, and only the key lookup and append hold the
    lock. Returns the candidate rows and the subset that was added, as written. Both include
    ``depth`` and ``parent_id``.
    """
    rows = staged(extract_comment_rows(pages, keep_empty=True), "comments")
    candidates, _ = run_concurrently(
        store.spark,
        lambda: staged(_deduplicate_by_arrival(rows), "offers"),
        lambda: _quarantine_invalid_rows(store, rows),
    )
    with store.exclusive(COMMENTS_L1) as locked_store:
        new_comments = staged(
            locked_store.unstored(COMMENTS_L1, candidates), "new-comments"
        )

        def append_level(depth: int) -> DataFrame:
            spec, parent_column = COMMENT_LEVELS[depth]
            written = locked_store.table(spec).append(
                _select_level(new_comments, depth), NEW_KEYS
            )
            return written.withColumnRenamed(parent_column, "parent_id").withColumn(
                "depth", F.lit(depth)
            )

        added = run_concurrently(
            store.spark, *[partial(append_level, depth) for depth in COMMENT_LEVELS]
        )
    return candidates, reduce(DataFrame.union, added)


def _deduplicate_by_arrival(rows: DataFrame) -> DataFrame:
    thread_columns = ("depth", "parent_id")
    valid_rows = rows.filter(F.isnull("defect")).select(
        *thread_columns, *COMMENT_FIELDS, *RECORD_ARRIVAL_ORDER
    )
    deduplicated = earliest(valid_rows, COMMENTS_L1.key, RECORD_ARRIVAL_ORDER)
    return deduplicated.selectExpr(
        *thread_columns, *COMMENT_FIELDS, "fetched_at AS crawled_at"
    )


def _select_level(comments: DataFrame, depth: int) -> DataFrame:
    level_rows = comments.filter(F.col("depth") == depth).drop("depth")
    return level_rows.withColumnRenamed("parent_id", COMMENT_LEVELS[depth][1])


def _quarantine_invalid_rows(store: Store, rows: DataFrame) -> None:
    store.quarantine(
        format_failed_captures("comment_pages", rows),
        format_rejected_records("comment_pages", rows, COMMENT_FIELDS),
    )


def _load_level(
    store: Store, depth: int, pages: DataFrame, authors: DataFrame, days: DateRange
) -> LoadedStage:
    spec, parent_column = COMMENT_LEVELS[depth]
    stage = STAGE_BY_DEPTH[depth]
    pending_authors = get_pending_authors(authors, store.completions(), stage, days)
    parents = staged(
        get_threads_at_depth(depth, pending_authors, store, days), "parents"
    )
    thread_authors = parents.select("parent_id", "author_uid")
    pages = bloom_filter_rows(
        pages.filter(F.col("depth") == depth), thread_authors, ["parent_id"]
    )
    matched_pages = lookup(pages, thread_authors, ["parent_id"])
    rows = staged(extract_comment_rows(matched_pages, keep_empty=True), "comments")

    author_outcomes = fill_missing_outcomes(
        pending_authors,
        compute_author_outcomes(_build_requests(parents, rows)),
        FINISHED,
    )
    added, outcomes, _ = run_concurrently(
        store.spark,
        lambda: store.append_new(
            spec, _select_level(_deduplicate_by_arrival(rows), depth)
        ),
        lambda: staged(author_outcomes, "outcomes"),
        lambda: _quarantine_invalid_rows(store, rows),
    )
    added_by_author = (
        added.groupBy(F.col(parent_column).alias("parent_id"))
        .count()
        .join(thread_authors, "parent_id")
        .groupBy(F.col("author_uid").alias("uid"))
        .agg(F.sum("count").alias("rows_added"))
    )
    return LoadedStage(stage, added, added_by_author, outcomes, days)


def _build_requests(parents: DataFrame, rows: DataFrame) -> DataFrame:
    thread_key = ("author_uid", "parent_id")
    required_requests = describe_required_requests(
        get_required_cursors(parents, rows, thread_key), *thread_key, "page_cursor"
    )
    return describe_attempted_requests(rows, *thread_key, "page_cursor").union(
        required_requests
    )
