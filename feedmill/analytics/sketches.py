"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.analytics.comments import join_comments_to_posts
from feedmill.functions.times import to_calendar_date, to_week_start
from feedmill.store.current import get_current_comments, current_posts

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
REACH_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_weekly_reach_sketches(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the ``comments`` count and an HLL ``sketch`` of commenters per author and week."""
    return (
        join_comments_to_posts(comments, posts, "created_at")
        .groupBy("author_uid", to_week_start("created_at").alias("week_start"))
        .agg(
            F.count("*").alias("comments"),
            F.hll_sketch_agg("uid", REACH_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each author's weekly and overall distinct commenters using only the sketches."""
    weekly = sketches.withColumn("period", F.col("week_start").cast("string")).drop(
        "week_start"
    )
    overall = sketches.groupBy("author_uid", F.lit("all").alias("period")).agg(
        F.sum("comments").alias("comments"), F.hll_union_agg("sketch").alias("sketch")
    )
    commenters = F.least(F.hll_sketch_estimate("sketch"), "comments")
    return weekly.unionByName(overall).select(
        "author_uid", "period", "comments", commenters.alias("commenters")
    )


def estimate_like_quantiles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate daily quantiles of known like counts for posts, comments and replies."""
    columns = ("created_at", "like_count")
    post_likes = current_posts(posts, *columns).selectExpr("'post' AS kind", *columns)
    comment_likes = (
        get_current_comments(comments, "depth", *columns)
        .filter("depth IN (1, 2)")
        .selectExpr("if(depth = 1, 'comment', 'reply')", *columns)
    )
    estimates = F.percentile_approx(
        "like_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        post_likes.union(comment_likes)
        .filter("like_count >= 0")
        .groupBy("kind", to_calendar_date("created_at").alias("created_day"))
        .agg(
            F.count("*").alias("records"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("like_count").alias("max_likes"),
        )
    )


def find_heavy_commenters(comments: DataFrame, share_denominator: int) -> DataFrame:
    """Find accounts that wrote at least ``1 / share_denominator`` of all current comments.

    The counts are exact: with map-side partial aggregation, counting per account is cheaper than
    deduplicating to the current rows.
    """
    counts = (
        get_current_comments(comments, "uid")
        .groupBy("uid")
        .agg(F.count("*").alias("comments"))
    )
    return counts.withColumn(
        "total_comments", counts.select(F.sum("comments")).scalar()
    ).filter(F.col("comments") * share_denominator >= F.col("total_comments"))
