"""The account interaction graph built from comments and replies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.times import to_calendar_date
from feedmill.graph.links import build_follow_links
from feedmill.operators.lookup import estimate_key_counts, lookup
from feedmill.sources.scratch import staged
from feedmill.store.current import get_current_comments, current_posts

_EDGE_KEY = ["from_uid", "to_uid"]
_THREAD_KEY = ["depth", "parent_id"]


def build_reply_edges(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Build one edge per current comment or reply, from its author to its stored parent's author.

    Self-replies are excluded.
    """
    current_comments = get_current_comments(
        comments, *_THREAD_KEY, "uid", "created_at"
    ).filter("depth IN (1, 2)")
    current_comments = staged(
        current_comments.withColumnRenamed("uid", "from_uid"), "current"
    )
    parents = current_posts(posts, "uid").selectExpr("1", "mid", "uid")
    parents = parents.union(
        current_comments.filter("depth = 1").selectExpr("2", "comment_id", "from_uid")
    )
    thread_sizes = estimate_key_counts(current_comments, _THREAD_KEY, "comment_id")
    reply_edges = lookup(
        current_comments,
        parents.toDF(*_THREAD_KEY, "to_uid"),
        _THREAD_KEY,
        sizes=thread_sizes,
    )
    return reply_edges.filter("from_uid != to_uid")


def ties(comments: DataFrame, posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate comments and replies into one row per (``from_uid``, ``to_uid``) pair.

    ``returned`` counts interactions in the reverse direction, and ``follows`` indicates whether
    ``from_uid`` is known to follow ``to_uid``.
    """
    depth = F.col("depth")
    daily_stats = (
        build_reply_edges(comments, posts)
        .groupBy(*_EDGE_KEY, to_calendar_date("created_at"))
        .agg(
            F.count_if(depth == 1).alias("comments"),
            F.count_if(depth == 2).alias("replies"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    pair_stats = daily_stats.groupBy(*_EDGE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("comments", "replies")],
        F.count("*").alias("active_days"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    links = (
        build_follow_links(edges).toDF(*_EDGE_KEY).withColumn("follows", F.lit(True))
    )
    # Put both directions of a pair in the same window partition to avoid a self-join.
    pair_window = Window.partitionBy(F.least(*_EDGE_KEY), F.greatest(*_EDGE_KEY))
    sent_count = F.col("comments") + F.col("replies")
    return pair_stats.join(links, _EDGE_KEY, "left").select(
        *pair_stats.columns,
        (F.sum(sent_count).over(pair_window) - sent_count).alias("returned"),
        F.isnotnull("follows").alias("follows"),
    )
