"""Comment analytics: thread structure, response times, copy-paste campaigns and mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import mentions, wording
from feedmill.functions.times import seconds_between
from feedmill.operators.lookup import estimate_key_counts, lookup
from feedmill.operators.ordering import numbered
from feedmill.operators.quantiles import cumulative_distribution, percentile
from feedmill.sources.scratch import staged
from feedmill.store.current import (
    estimate_comments_per_post,
    get_current_comments,
    current_posts,
    get_first_level_comments,
)

HOUR_SECONDS = 3600

# Thresholds for treating duplicate text as a campaign rather than a common phrase.
CAMPAIGN_MIN_LENGTH = 10
CAMPAIGN_MIN_ACCOUNTS = 3
CAMPAIGN_MIN_POSTS = 2


def join_comments_to_posts(
    comments: DataFrame, posts: DataFrame, *columns: str
) -> DataFrame:
    """Join current first-level comments to their posts, adding ``author_uid`` and ``posted_at``."""
    parents = current_posts(posts, "uid", "created_at").toDF(
        "mid", "author_uid", "posted_at"
    )
    current = get_first_level_comments(comments, "uid", *columns)
    return lookup(current, parents, ["mid"], sizes=estimate_comments_per_post(comments))


def threads(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Join every comment and reply to its first-level comment, post and post author.

    ``thread_position`` is 1 for the first-level comment and increments through its replies in
    chronological order. References to rows that are not stored are null.
    """
    current = staged(
        get_current_comments(comments, "depth", "parent_id", "uid", "created_at"),
        "current",
    )
    roots = lookup(
        current.filter("depth = 1").selectExpr(
            "comment_id",
            "depth",
            "uid",
            "comment_id AS first_comment_id",
            "parent_id AS mid",
        ),
        current_posts(posts, "uid").toDF("mid", "author_uid"),
        ["mid"],
        "left",
        estimate_comments_per_post(current),
    )
    thread_key = ["first_comment_id"]
    replies = current.filter("depth = 2").withColumnRenamed("parent_id", *thread_key)
    numbered_replies = numbered(
        replies, thread_key, ["created_at", "comment_id"], "turn"
    )
    root_lookup = roots.selectExpr("first_comment_id", "mid", "author_uid", "1 AS head")
    joined = lookup(
        numbered_replies,
        root_lookup,
        thread_key,
        "left",
        estimate_key_counts(replies, thread_key, "comment_id"),
    )

    common_columns = (
        "comment_id",
        "depth",
        "uid",
        "first_comment_id",
        "mid",
        "author_uid",
    )
    by_author = "uid = author_uid AS by_author"
    return roots.selectExpr(*common_columns, by_author, "1 AS thread_position").union(
        joined.selectExpr(
            *common_columns, by_author, "CAST(turn + coalesce(head, 0) AS int)"
        )
    )


def compute_comment_delays(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute exact per-author statistics on seconds from a post to other accounts' comments."""
    audience_comments = join_comments_to_posts(comments, posts, "created_at").filter(
        "uid != author_uid AND created_at >= posted_at"
    )
    delay = seconds_between(F.col("posted_at"), F.col("created_at")).cast("bigint")
    within_hour_count = F.when(
        F.col("value") < HOUR_SECONDS, F.col("copies")
    ).otherwise(0)
    return (
        cumulative_distribution(audience_comments, ["author_uid"], delay)
        .groupBy("author_uid")
        .agg(
            F.sum("copies").alias("comments"),
            F.sum(within_hour_count).alias("within_hour"),
            F.min("value").alias("min_seconds"),
            percentile(50).alias("p50_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


def detect_campaigns(comments: DataFrame) -> DataFrame:
    """Find comment text duplicated across accounts and posts, ignoring whitespace and case."""
    normalised = comments.withColumn("wording", wording(F.col("content")))
    return (
        get_first_level_comments(normalised, "uid", "created_at", "wording")
        .filter(F.length("wording") >= CAMPAIGN_MIN_LENGTH)
        .groupBy("wording")
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("uid").alias("accounts"),
            F.count_distinct("mid").alias("posts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter(F.col("accounts") >= CAMPAIGN_MIN_ACCOUNTS)
        .filter(F.col("posts") >= CAMPAIGN_MIN_POSTS)
    )


def build_mention_edges(comments: DataFrame) -> DataFrame:
    """Count mentions per commenter and name, resolving only unambiguous names to accounts."""
    with_mentions = comments.withColumn("names", mentions(F.col("content")))
    current = get_current_comments(
        with_mentions, "uid", "screen_name", "created_at", "names"
    )
    mention_edges = (
        current.select("uid", "created_at", F.explode("names").alias("mentioned_name"))
        .groupBy("uid", "mentioned_name")
        .agg(F.count("*").alias("comments"), F.max("created_at").alias("last_at"))
    )
    uid_by_name = current.groupBy(F.col("screen_name").alias("mentioned_name")).agg(
        F.when(F.min("uid") == F.max("uid"), F.min("uid")).alias("mentioned_uid")
    )
    return lookup(mention_edges, uid_by_name, ["mentioned_name"], "left").select(
        "uid", "mentioned_name", "mentioned_uid", "comments", "last_at"
    )
