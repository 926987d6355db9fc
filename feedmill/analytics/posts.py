"""Post volume and engagement metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.analytics.ranks import get_primary_fields
from feedmill.functions.counts import null_if_negative, known_or_zero
from feedmill.functions.times import to_calendar_date, to_week_start
from feedmill.operators.quantiles import cumulative_distribution, median
from feedmill.plans.parameters import BoardPeriod, DateRange
from feedmill.plans.worklists import posts_on
from feedmill.schemas import POST_COUNTERS
from feedmill.store.current import (
    current_posts,
    get_first_level_comments,
    get_comment_versions_by_parent,
)

ALL = "all"


def compute_weekly_engagement(posts: DataFrame) -> DataFrame:
    """Compute post counts, engagement totals and exact median likes per author and week."""
    group_keys = ["uid", "week_start"]
    flagged = posts.withColumn("has_pictures", F.col("pictures") != "")
    weekly = current_posts(
        flagged, "uid", "created_at", "has_pictures", *POST_COUNTERS
    ).withColumn("week_start", to_week_start("created_at"))
    totals = weekly.groupBy(*group_keys).agg(
        F.count("*").alias("posts"),
        F.count_if("has_pictures").alias("with_pictures"),
        F.sum(known_or_zero("forward_count")).alias("forwards"),
        F.sum(known_or_zero("comment_count")).alias("comments"),
        F.sum(known_or_zero("like_count")).alias("likes"),
    )
    medians = (
        cumulative_distribution(weekly, group_keys, null_if_negative("like_count"))
        .groupBy(*group_keys)
        .agg(median().alias("median_likes"))
    )
    return totals.join(medians, group_keys, "left")


def get_top_posts(
    posts: DataFrame, comments: DataFrame, date_range: DateRange, limit: int
) -> DataFrame:
    """Return the top ``limit`` posts in ``date_range`` by total forwards, comments and likes.

    Each row includes the post's most liked first-level comment; ties go to the earliest comment.
    """
    forward_count, comment_count, like_count = map(known_or_zero, POST_COUNTERS)
    top_posts = (
        current_posts(posts_on(posts, date_range), "uid", "created_at", *POST_COUNTERS)
        .filter(date_range.covers("created_at"))
        .select(
            "mid",
            "uid",
            "created_at",
            (forward_count + comment_count + like_count).alias("engagement"),
        )
        .orderBy(F.desc("engagement"), "mid")
        .limit(limit)
    )
    sorted_posts = F.sort_array(
        F.collect_list(F.struct(-F.col("engagement"), *top_posts.columns))
    )
    ranked = top_posts.agg(sorted_posts.alias("posts")).select(
        F.posexplode("posts").alias("index", "post")
    )

    top_comment = F.min(
        F.struct(-known_or_zero("like_count"), "created_at", "comment_id")
    )
    comments = get_comment_versions_by_parent(comments, top_posts.select("mid"), 1)
    top_comments = (
        get_first_level_comments(comments, "like_count", "created_at")
        .join(F.broadcast(top_posts.select("mid")), "mid", "left_semi")
        .groupBy("mid")
        .agg(top_comment["comment_id"].alias("top_comment_id"))
    )
    return ranked.selectExpr(
        "post.mid",
        "index + 1 AS place",
        "post.uid",
        "post.created_at",
        "post.engagement",
    ).join(top_comments, "mid", "left")


def compute_field_totals(
    posts: DataFrame, ranks: DataFrame, period: BoardPeriod
) -> DataFrame:
    """Roll up posts, active authors and likes by field and day, by field, and overall."""
    author_days = (
        current_posts(posts, "uid", "created_at", "like_count")
        .groupBy("uid", to_calendar_date("created_at").cast("string").alias("post_day"))
        .agg(
            F.count("*").alias("posts"),
            F.sum(known_or_zero("like_count")).alias("likes"),
        )
        .join(get_primary_fields(ranks, period), "uid")
    )
    measures = (
        F.sum("posts").alias("posts"),
        F.count_distinct("uid").alias("authors"),
        F.sum("likes").alias("likes"),
    )
    by_field = author_days.groupingSets(
        [("field_name", "post_day"), ("field_name",)], "field_name", "post_day"
    ).agg(*measures)
    # Unlike an empty grouping set, a global aggregate returns a row even when the input is empty.
    rollup = by_field.unionByName(author_days.agg(*measures), allowMissingColumns=True)
    grain = (
        F.when(F.isnull("field_name"), "total")
        .when(F.isnull("post_day"), "field")
        .otherwise("field_day")
    )
    return rollup.select(grain.alias("grain"), "*").fillna(ALL).fillna(0)
