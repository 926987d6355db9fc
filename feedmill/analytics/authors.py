"""The final author dataset: one denormalised summary row per ranked author."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.edges import FANS, FOLLOWS
from feedmill.functions.counts import known_or_zero
from feedmill.operators.lookup import estimate_key_counts, lookup
from feedmill.schemas import EDGES, POST_COUNTERS
from feedmill.sources.scratch import staged
from feedmill.store.current import (
    get_current_comments,
    current_posts,
    get_current_ranks,
)

_COUNT_COLUMNS = (
    "fans_listed",
    "follows_listed",
    "posts",
    "engagement",
    "comments",
    "replies",
    "own_comments",
    "commenters",
)


def build_author_summaries(
    ranks: DataFrame,
    profiles: DataFrame,
    edges: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Return one row per ranked author, including authors with no other collected data.

    ``profiles`` has one row per ``uid``; the other tables are aggregated to that grain before the
    join. ``engagement_rate`` is the sum of forwards, comments and likes, per post and per fan.
    """
    best_rank = F.min(F.struct("curr_rank", "field_id", "field_name"))
    rank_stats = (
        get_current_ranks(ranks, "curr_rank", "field_name")
        .groupBy("uid")
        .agg(
            F.count("*").alias("boards"),
            best_rank["curr_rank"].alias("best_rank"),
            best_rank["field_name"].alias("field_name"),
        )
    )
    edge_stats = (
        edges.select(*EDGES.key)
        .distinct()
        .groupBy("uid")
        .agg(
            F.count_if(F.col("friendship") == FANS).alias("fans_listed"),
            F.count_if(F.col("friendship") == FOLLOWS).alias("follows_listed"),
        )
    )
    latest_posts = current_posts(posts, "uid", *POST_COUNTERS)
    post_stats = latest_posts.groupBy("uid").agg(
        F.count("*").alias("posts"),
        F.sum(sum(map(known_or_zero, POST_COUNTERS))).alias("engagement"),
    )
    profiles = profiles.select("uid", "authentication_grade", "fans_num")
    author_dfs = [
        profiles,
        edge_stats,
        post_stats,
        _aggregate_comment_stats(latest_posts, comments),
    ]
    joined = reduce(lambda acc, df: acc.join(df, "uid", "left"), author_dfs, rank_stats)
    return joined.fillna(0, _COUNT_COLUMNS).selectExpr(
        *rank_stats.columns,
        "authentication_grade",
        "fans_num",
        *_COUNT_COLUMNS,
        "if(posts > 0 AND fans_num > 0, engagement / posts / fans_num, NULL) AS engagement_rate",
    )


def _aggregate_comment_stats(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count comments, replies, own comments and other commenters on each author's posts."""
    current = staged(
        get_current_comments(comments, "depth", "parent_id", "uid"), "current"
    )

    def join_to_parents(parents: DataFrame, depth: int) -> DataFrame:
        children = current.filter(F.col("depth") == depth)
        sizes = estimate_key_counts(children, ["parent_id"], "comment_id")
        return lookup(
            children, parents.toDF("parent_id", "author"), ["parent_id"], sizes=sizes
        )

    first_level = join_to_parents(posts.select("mid", "uid"), 1)
    return (
        first_level.unionByName(
            join_to_parents(first_level.select("comment_id", "author"), 2)
        )
        .groupBy("author", "uid")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("depth") == 1).alias("comments"),
        )
        .groupBy("author")
        .agg(
            F.expr("sum(comments) AS comments"),
            F.expr("sum(rows - comments) AS replies"),
            F.expr("sum(if(uid = author, rows, 0)) AS own_comments"),
            F.expr("count_if(uid != author) AS commenters"),
        )
        .withColumnRenamed("author", "uid")
    )
