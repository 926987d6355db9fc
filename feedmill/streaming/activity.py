"""Streaming aggregations of post and comment activity, read incrementally from the stored tables.

Each micro-batch writes partial counts of its new events, keyed by batch ID, which are summed on read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.text import topics
from feedmill.functions.times import seconds_between
from feedmill.schemas import parse_schema
from feedmill.streaming.live import LiveJob, deduplicate_stream

WINDOW_HOURS, SLIDE_HOURS = 24, 6
MIN_POSTS = 2
SESSION_GAP_SECONDS = 30 * 60


class TopicWindows(LiveJob):
    """Counts distinct posts per topic in 24-hour sliding windows with at least ``MIN_POSTS``."""

    columns = parse_schema(
        """window_start timestamp_ntz, window_end timestamp_ntz, topic string, posts bigint,
        counted_in bigint"""
    )
    key = ("window_start", "topic", "counted_in")

    def changes(self) -> DataFrame:
        sliding_window = F.window(
            "created_at", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"
        )
        return deduplicate_stream(
            self.source("stored_posts")
            .select(
                "mid",
                "created_at",
                F.explode(topics(F.col("content_topics"))).alias("topic"),
            )
            .select("mid", "topic", sliding_window)
            .selectExpr(
                "mid",
                "window.start AS window_start",
                "window.end AS window_end",
                "topic",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy("window_start", "window_end", "topic")
        counts_df = grouped.agg(F.count("*").alias("posts"))
        super().apply(
            counts_df.withColumn("counted_in", F.lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        grouped = super().result().groupBy("window_start", "window_end", "topic")
        return grouped.agg(F.sum("posts").alias("posts")).filter(
            F.col("posts") >= MIN_POSTS
        )


class CommenterSessions(LiveJob):
    """Sessionizes each account's comments, splitting on inactivity longer than the session gap.

    Without a watermark, Spark's session windows rewrite every session in every micro-batch and sort
    all of a high-volume account's events in one task. This job instead pre-aggregates events into
    tumbling windows (slots) as long as the gap. A slot cannot span two sessions, so each session is
    a sequence of slots, and an account has at most 48 slots per day.
    """

    columns = parse_schema(
        """uid bigint, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz,
        comments bigint, counted_in bigint"""
    )
    key = ("uid", "slot", "counted_in")

    def changes(self) -> DataFrame:
        comments_df = self.source("stored_comments")
        return deduplicate_stream(comments_df.select("comment_id", "uid", "created_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.groupBy(
                "uid", F.window("created_at", f"{SESSION_GAP_SECONDS} seconds")
            )
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                F.count("*").alias("comments"),
            )
            .selectExpr(
                "window.start AS slot",
                "* EXCEPT (window)",
                f"{batch_id}L AS counted_in",
            )
        )
        super().apply(counts_df, batch_id)

    def result(self) -> DataFrame:
        account_window = Window.partitionBy("uid").orderBy("slot")
        gap_seconds = seconds_between(
            F.lag("last_at").over(account_window), F.col("first_at")
        )
        is_new_session = gap_seconds.isNull() | (gap_seconds > SESSION_GAP_SECONDS)
        return (
            super()
            .result()
            .groupBy("uid", "slot")
            .agg(F.min("first_at"), F.max("last_at"), F.sum("comments"))
            .toDF("uid", "slot", "first_at", "last_at", "comments")
            .withColumn("opening", F.when(is_new_session, F.col("first_at")))
            .withColumn("session_start", F.max("opening").over(account_window))
            .groupBy("uid", "session_start")
            .agg(
                F.max("last_at").alias("session_end"),
                F.sum("comments").alias("comments"),
            )
        )
