"""Topic analytics for posts: daily trends and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.text import topics
from feedmill.functions.times import to_calendar_date
from feedmill.operators.ordering import top_n_per_group
from feedmill.operators.overlap import find_overlapping_pairs
from feedmill.sources.scratch import staged
from feedmill.store.current import current_posts


def get_distinct_topics(posts: DataFrame) -> DataFrame:
    """Return one row per distinct ``topic`` in the current posts."""
    topic = F.explode(topics(F.col("content_topics"))).alias("topic")
    return current_posts(posts, "content_topics").select(topic).distinct()


def compute_daily_trends(posts: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` topics by post count, with their count for the previous day."""
    daily_counts = (
        current_posts(posts, "uid", "created_at", "content_topics")
        .select(
            to_calendar_date("created_at").alias("post_day"),
            "uid",
            F.explode(topics(F.col("content_topics"))).alias("topic"),
        )
        .groupBy("post_day", "topic")
        .agg(F.count("*").alias("posts"), F.count_distinct("uid").alias("authors"))
    )
    topic_window = Window.partitionBy("topic").orderBy("post_day")
    is_consecutive_day = (
        F.datediff("post_day", F.lag("post_day").over(topic_window)) == 1
    )
    with_previous_day = daily_counts.withColumn(
        "posts_day_before",
        F.when(is_consecutive_day, F.lag("posts").over(topic_window)).otherwise(0),
    )
    rank_order = [F.desc("posts"), F.desc("authors"), "topic"]
    return top_n_per_group(
        with_previous_day, ["post_day"], rank_order, top_n, "place"
    ).select("post_day", "topic", "place", "posts", "authors", "posts_day_before")


def compute_co_occurrences(posts: DataFrame) -> DataFrame:
    """Return topic pairs that co-occur in at least two posts, with their lift."""
    post_topics = staged(
        current_posts(posts, "content_topics").select(
            F.posexplode(topics(F.col("content_topics"))).alias("index", "owner"),
            F.col("mid").alias("member"),
        ),
        "topic-uses",
    )
    tagged_post_count = post_topics.selectExpr("count_if(index = 0)").scalar()
    pairs = find_overlapping_pairs(post_topics.drop("index")).selectExpr(
        "owner_a AS topic_a",
        "owner_b AS topic_b",
        "shared AS posts_both",
        "size_a AS posts_a",
        "size_b AS posts_b",
    )
    lift_numerator = F.col("posts_both").cast("double") * tagged_post_count
    return pairs.withColumn(
        "lift", lift_numerator / (F.col("posts_a").cast("double") * F.col("posts_b"))
    )
