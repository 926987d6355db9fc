"""Build worklists of the authors, posts and comments that are pending collection."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.lookup import lookup
from feedmill.plans.parameters import (
    REPLY_STAGE,
    STAGE_BY_DEPTH,
    BoardPeriod,
    DateRange,
)
from feedmill.schemas import POSTS
from feedmill.store.current import (
    estimate_comments_per_post,
    get_current_comments,
    current_posts,
    get_current_ranks,
    get_first_level_comments,
    get_versions_for_keys,
    get_comment_versions_by_parent,
    estimate_posts_per_author,
)
from feedmill.store.warehouse import Store

# Older runs logged the reply stage under this name.
LEGACY_REPLY_STAGE = "second"


def normalize_logged_stage() -> Column:
    """Return a completion record's stage, mapping the legacy name to the current one."""
    logged_stage = F.col("info_type")
    return F.when(logged_stage == LEGACY_REPLY_STAGE, REPLY_STAGE).otherwise(
        logged_stage
    )


def get_ranked_authors(ranks: DataFrame, period: BoardPeriod) -> DataFrame:
    """Return the distinct ``uid`` values on the period's leaderboards."""
    return ranks.filter(period.matches()).select("uid").distinct()


def aggregate_ranks_by_period(
    ranks: DataFrame, periods: Sequence[BoardPeriod]
) -> DataFrame:
    """Return the leaderboard count and best rank for each period and author."""
    period_filter = reduce(or_, [period.matches() for period in periods], F.lit(False))
    return (
        get_current_ranks(ranks.filter(period_filter), "curr_rank")
        .groupBy("period_type", "board_date", "uid")
        .agg(F.count("*").alias("boards"), F.min("curr_rank").alias("best_rank"))
    )


def get_completed_authors(log: DataFrame, stage: str, days: DateRange) -> DataFrame:
    """Return the authors logged for a stage and this exact date range; wider ranges don't match."""
    return (
        log.filter(days.matches() & (normalize_logged_stage() == stage))
        .select("uid")
        .distinct()
    )


def get_pending_authors(
    authors: DataFrame, log: DataFrame, stage: str, days: DateRange
) -> DataFrame:
    """Return the authors pending for a stage and date range. ``authors`` must be distinct."""
    return authors.select("uid").join(
        get_completed_authors(log, stage, days), "uid", "left_anti"
    )


def get_pending_authors_by_stage(
    authors: DataFrame, log: DataFrame, stages: Sequence[str], days: DateRange
) -> DataFrame:
    """Return pending authors for several stages in one pass, one row per ``stage`` and ``uid``."""
    author_stages = authors.select(F.explode(F.lit(list(stages))).alias("stage"), "uid")
    completed = (
        log.filter(days.matches())
        .select(normalize_logged_stage().alias("stage"), "uid")
        .distinct()
    )
    return author_stages.join(completed, ["stage", "uid"], "left_anti")


def posts_on(posts: DataFrame, days: DateRange) -> DataFrame:
    """Return all versions of posts with any version in the date range; may include other rows."""
    return get_versions_for_keys(
        posts, posts.filter(days.covers("created_at")), POSTS.key
    )


def get_posts_by_authors(
    authors: DataFrame, posts: DataFrame, days: DateRange, *columns: str
) -> DataFrame:
    """Return the current version of each post that the authors created in the date range.

    The result includes ``mid``, ``uid``, ``created_at`` and any extra ``columns``.
    Prefilter ``posts`` with ``posts_on`` or ``Store.posts_on`` to avoid shuffling the full history.
    """
    posts_in_range = current_posts(posts, "uid", "created_at", *columns).filter(
        days.covers("created_at")
    )
    author_posts = lookup(
        posts_in_range,
        authors.select("uid"),
        ["uid"],
        "left_semi",
        estimate_posts_per_author(posts),
    )
    return author_posts.select(*posts_in_range.columns)


def comments_under(target_posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the posts' current first-level comments, with ``reply_count`` and ``author_uid``.

    Prefilter ``comments`` with ``get_comment_versions_by_parent`` or ``Store.comments_under``.
    """
    return lookup(
        get_first_level_comments(comments, "reply_count"),
        target_posts.selectExpr("mid", "uid AS author_uid"),
        ["mid"],
        sizes=estimate_comments_per_post(comments),
    )


def get_threads_at_depth(
    depth: int, authors: DataFrame, store: Store, days: DateRange
) -> DataFrame:
    """Return ``parent_id`` and ``author_uid`` for each thread on the authors' posts in ``days``.

    ``may_have_answers`` is false only when the site reported a count of zero, not when it is null.
    """
    posts = get_posts_by_authors(authors, store.posts_on(days), days, "comment_count")
    if depth == 1:
        parents = posts.selectExpr("mid", "uid", "NOT comment_count <=> 0")
    else:
        comments = comments_under(posts, store.comments_under(posts.select("mid"), 1))
        parents = comments.selectExpr(
            "comment_id", "author_uid", "NOT reply_count <=> 0"
        )
    return parents.toDF("parent_id", "author_uid", "may_have_answers")


def get_pending_threads(
    pending_authors: DataFrame, store: Store, days: DateRange
) -> DataFrame:
    """Return the pending authors' threads at both depths, with ``stage`` and ``uid``.

    ``pending_authors`` holds rows from ``get_pending_authors_by_stage``.
    """
    thread_dfs = [
        get_threads_at_depth(
            depth, pending_authors.filter(F.col("stage") == stage), store, days
        ).withColumns({"depth": F.lit(depth), "stage": F.lit(stage)})
        for depth, stage in STAGE_BY_DEPTH.items()
    ]
    return reduce(DataFrame.union, thread_dfs).withColumnRenamed("author_uid", "uid")


def build_post_worklist(target_posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``comments_stored``, the number of first-level comments collected for each post."""
    comment_counts = (
        get_first_level_comments(
            get_comment_versions_by_parent(comments, target_posts.select("mid"), 1)
        )
        .groupBy("mid")
        .agg(F.count("*").alias("comments_stored"))
    )
    return target_posts.join(comment_counts, "mid", "left").fillna(
        {"comments_stored": 0}
    )


def build_comment_worklist(target_posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the posts' first-level comments with their stored and missing reply counts."""
    parents = comments_under(
        target_posts,
        get_comment_versions_by_parent(comments, target_posts.select("mid"), 1),
    )
    reply_versions = get_comment_versions_by_parent(
        comments, parents.select("comment_id"), 2
    )
    reply_counts = (
        get_current_comments(reply_versions, "depth", "parent_id")
        .filter("depth = 2")
        .groupBy(F.col("parent_id").alias("comment_id"))
        .agg(F.count("*").alias("replies"))
    )
    reported_count = F.col("reply_count")
    stored_count = F.coalesce("replies", F.lit(0))
    return parents.join(reply_counts, "comment_id", "left").select(
        "comment_id",
        "mid",
        "author_uid",
        stored_count.alias("replies_stored"),
        F.when(
            reported_count >= 0, F.greatest(reported_count - stored_count, F.lit(0))
        ).alias("replies_missing"),
    )
