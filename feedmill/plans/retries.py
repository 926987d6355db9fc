"""Identify authors whose collection failed and must be retried."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.comments import parse_comment_pages
from feedmill.extract.edges import parse_edge_pages
from feedmill.extract.feeds import get_feed_error
from feedmill.extract.profiles import has_both_pages
from feedmill.plans.parameters import (
    COMMENT_STAGE,
    EDGE_STAGE,
    POST_STAGE,
    PROFILE_STAGE,
    REPLY_STAGE,
)
from feedmill.schemas import REQUEST_KEYS
from feedmill.sources.dataset import Dataset
from feedmill.store.current import current_posts, get_first_level_comments


def lost_requests(
    captures: DataFrame, request_key: Sequence[str], is_successful: Column
) -> DataFrame:
    """Return one row per request that was attempted but never succeeded."""
    return (
        captures.groupBy(*request_key)
        .agg(
            F.bool_or(is_successful).alias("answered"),
            F.count("*").alias("tries"),
            F.max("fetched_at").alias("last_tried_at"),
        )
        .filter(~F.col("answered"))
        .select(*request_key, F.lit(1).alias("lost_requests"), "tries", "last_tried_at")
    )


def find_authors_to_retry(
    captures: Dataset, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return one row per stage and author with a request that never succeeded.

    A failed comment page is attributed to the author of the post it belongs to, and is ignored
    if that post is not stored.
    """
    is_valid = F.isnull("problem")
    failures_by_stage = {
        PROFILE_STAGE: lost_requests(
            captures["profile_pages"], REQUEST_KEYS["profile_pages"], has_both_pages()
        ),
        EDGE_STAGE: lost_requests(
            parse_edge_pages(captures["edge_pages"]),
            REQUEST_KEYS["edge_pages"],
            is_valid,
        ),
        POST_STAGE: lost_requests(
            captures["feed_pages"],
            REQUEST_KEYS["feed_pages"],
            get_feed_error().isNull(),
        ),
    }
    failed_comment_pages = lost_requests(
        parse_comment_pages(captures["comment_pages"].filter("depth IN (1, 2)")),
        REQUEST_KEYS["comment_pages"],
        is_valid,
    )
    failure_dfs = [
        df.withColumn("stage", F.lit(stage)) for stage, df in failures_by_stage.items()
    ]
    failure_dfs.append(
        _aggregate_failures_by_post(failed_comment_pages, comments).join(
            current_posts(posts, "uid"), "mid"
        )
    )
    columns = ("stage", "uid", "lost_requests", "tries", "last_tried_at")
    all_failures = reduce(DataFrame.union, [df.select(*columns) for df in failure_dfs])
    return _aggregate_failures(all_failures, "stage", "uid")


def _aggregate_failures_by_post(
    failed_pages: DataFrame, comments: DataFrame
) -> DataFrame:
    """Pre-aggregate failures by thread and then by post, so hot keys do not skew the joins."""
    thread_failures = _aggregate_failures(failed_pages, "depth", "parent_id")
    parent_comments = get_first_level_comments(comments).withColumnRenamed(
        "comment_id", "parent_id"
    )
    is_first_level = F.col("depth") == 1
    post_failures = thread_failures.join(
        parent_comments, "parent_id", "left"
    ).withColumns(
        {
            "stage": F.when(is_first_level, COMMENT_STAGE).otherwise(REPLY_STAGE),
            "mid": F.when(is_first_level, F.col("parent_id")).otherwise(F.col("mid")),
        }
    )
    return _aggregate_failures(post_failures, "stage", "mid")


def _aggregate_failures(failures: DataFrame, *group_columns: str) -> DataFrame:
    return failures.groupBy(*group_columns).agg(
        F.sum("lost_requests").alias("lost_requests"),
        F.sum("tries").alias("tries"),
        F.max("last_tried_at").alias("last_tried_at"),
    )
