"""Data quality checks for the stored tables, which do not declare or enforce key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.counts import null_if_negative
from feedmill.operators.lookup import estimate_key_counts, lookup
from feedmill.operators.ordering import slice_by_value, with_lag
from feedmill.plans.cursors import THREAD_KEY
from feedmill.store.current import (
    get_current_comments,
    current_posts,
    estimate_posts_per_author,
)


def find_integrity_violations(
    comments: DataFrame, posts: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Find comments that are orphaned or predate their parent, and posts by unranked authors."""
    comments_per_parent = estimate_key_counts(comments, THREAD_KEY, "comment_id")
    posts_per_author = estimate_posts_per_author(posts)
    comments = get_current_comments(comments, *THREAD_KEY, "uid", "created_at")
    posts = current_posts(posts, "uid", "created_at")

    parents = posts.selectExpr(
        "1 AS depth", "mid AS parent_id", "created_at AS parent_at"
    ).union(comments.filter("depth = 1").selectExpr("2", "comment_id", "created_at"))
    orphan_reason = F.when(F.col("depth") == 1, "post_missing").otherwise(
        "comment_missing"
    )
    finding = F.when(F.isnull("parent_at"), orphan_reason).when(
        F.col("created_at") < F.col("parent_at"), "before_parent"
    )
    invalid_comments = (
        lookup(
            comments.filter("depth IN (1, 2)"),
            parents,
            THREAD_KEY,
            "left",
            comments_per_parent,
        )
        .select(finding.alias("finding"), F.col("comment_id").alias("record_id"), "uid")
        .filter(F.isnotnull("finding"))
    )
    ranked_authors = ranks.select("uid").distinct()
    unmatched_posts = lookup(
        posts.select("mid", "uid"),
        ranked_authors,
        ["uid"],
        "left_anti",
        posts_per_author,
    )
    return invalid_comments.union(
        unmatched_posts.select(F.lit("author_unranked"), "mid", "uid")
    )


def compute_comment_coverage(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare each post's stored comment and reply counts with the total reported by the site."""
    current_comments = get_current_comments(comments, *THREAD_KEY)
    reply_counts = (
        current_comments.filter("depth = 2")
        .groupBy(F.col("parent_id").alias("comment_id"))
        .count()
    )
    counts_by_post = (
        current_comments.filter("depth = 1")
        .join(reply_counts, "comment_id", "left")
        .groupBy(F.col("parent_id").alias("mid"))
        .agg(F.count("*").alias("comments"), F.sum("count").alias("replies"))
    )
    reported_count = null_if_negative("comment_count")
    stored_count = F.col("comments") + F.col("replies")
    return (
        current_posts(posts, "uid", "comment_count")
        .join(counts_by_post, "mid", "left")
        .fillna({"comments": 0, "replies": 0})
        .select(
            "mid",
            "uid",
            reported_count.alias("declared"),
            "comments",
            "replies",
            F.when(
                reported_count.isNotNull(),
                F.greatest(reported_count - stored_count, F.lit(0)),
            ).alias("missing"),
            F.try_divide(stored_count, reported_count).alias("coverage"),
        )
    )


def find_floor_gaps(comments: DataFrame) -> DataFrame:
    """Find the ranges of missing floor numbers in each thread, up to its highest floor number."""
    floor = F.col("floor_number")
    floors = (
        get_current_comments(comments, *THREAD_KEY, "floor_number")
        .filter(floor >= 1)
        .select(*THREAD_KEY, "floor_number")
        .distinct()
    )
    lagged = with_lag(
        slice_by_value(floors, "floor_number"), THREAD_KEY, ["floor_number"], floor
    )
    previous_floor = F.coalesce("previous", F.lit(0))
    return lagged.filter(floor - previous_floor > 1).select(
        *THREAD_KEY,
        (previous_floor + 1).alias("gap_start"),
        (floor - 1).alias("gap_end"),
        (floor - previous_floor - 1).alias("missing"),
    )
