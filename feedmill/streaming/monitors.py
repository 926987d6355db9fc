"""Streaming jobs that monitor crawl health and progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.boards import BOARD_SIZE, board_entries
from feedmill.extract.comments import parse_comment_pages
from feedmill.extract.feeds import parse_feed_pages
from feedmill.extract.records import RECORD_ARRIVAL_ORDER, explode_records
from feedmill.functions.times import seconds_between
from feedmill.operators.lookup import lookup
from feedmill.operators.ordering import top_n_per_group
from feedmill.schemas import BOARD_KEY, RANK_FIELDS, parse_schema
from feedmill.streaming.live import (
    LiveJob,
    create_batch_ordered_table,
    flag_first_occurrences,
    with_batch_id,
)

_BOARD_COLUMNS = {name: RANK_FIELDS[name] for name in BOARD_KEY}


class CaptureHealth(LiveJob):
    """Track the comment count and failure rate of comment fetches by depth and hourly window."""

    columns = parse_schema(
        """window_start timestamp_ntz, depth int, captures bigint, failed bigint, comments bigint,
        failure_rate double"""
    )
    key = ("window_start", "depth")

    def changes(self) -> DataFrame:
        return (
            parse_comment_pages(self.captures("comment_pages"))
            .groupBy(F.window("fetched_at", "1 hour"), "depth")
            .agg(
                F.count("*").alias("captures"),
                F.count("problem").alias("failed"),
                F.sum(F.coalesce(F.array_size("comments"), F.lit(0))).alias("comments"),
            )
            .selectExpr(
                "window.start AS window_start",
                "* EXCEPT (window)",
                "failed / captures AS failure_rate",
            )
        )


class BoardProgress(LiveJob):
    """Track each leaderboard's capture count, author count and completion time.

    A board is complete once all its authors have been seen. The state holds one small row per board
    and author with the earliest fetch time, so a late-arriving page can still make the completion
    time earlier. Each micro-batch re-aggregates only the boards it affects.
    """

    columns = _BOARD_COLUMNS | parse_schema(
        "captures bigint, authors bigint, completed_at timestamp_ntz"
    )
    key = BOARD_KEY

    def changes(self) -> DataFrame:
        # Group pages with no qualifying entry under an empty author so they still count as captures.
        author = F.coalesce(
            F.when(~F.col("newcomer"), F.col("uid")).cast("string"), F.lit("")
        )
        return (
            board_entries(self.captures("board_pages"), keep_empty=True)
            .groupBy(*BOARD_KEY, author.alias("author"))
            .agg(
                F.expr("count_if(position IS NULL OR position = 1) AS pages_opened"),
                F.min("fetched_at").alias("first_seen"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        members_table = create_batch_ordered_table(
            self.spark,
            f"{self.folder}/members",
            dict(batch_df.dtypes),
            (*BOARD_KEY, "author"),
        )
        updated_boards_df = (
            members_table.upsert(with_batch_id(batch_df, batch_id))
            .select(*BOARD_KEY)
            .distinct()
        )
        members_df = members_table.around(
            updated_boards_df, BOARD_KEY, "pages_opened", "first_seen"
        )
        members_df = lookup(members_df, updated_boards_df, BOARD_KEY, "left_semi")
        is_author = F.col("author") != ""
        totals_df = members_df.groupBy(*BOARD_KEY).agg(
            F.sum("pages_opened").alias("captures"),
            F.count_if(is_author).alias("authors"),
        )
        completions_df = (
            top_n_per_group(
                members_df.filter(is_author),
                BOARD_KEY,
                ["first_seen"],
                BOARD_SIZE,
                "turn",
            )
            .filter(F.col("turn") == BOARD_SIZE)
            .selectExpr(*BOARD_KEY, "first_seen AS completed_at")
        )
        super().apply(totals_df.join(completions_df, list(BOARD_KEY), "left"), batch_id)


class PostGrowth(LiveJob):
    """Track each post's likes gained per hour between its first and last capture."""

    columns = parse_schema(
        """mid string, sightings bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
        first_likes bigint, last_likes bigint, likes_per_hour double"""
    )
    key = ("mid",)

    def changes(self) -> DataFrame:
        pages_df = parse_feed_pages(self.captures("feed_pages"), ("mid", "like_count"))
        snapshot = F.struct(*RECORD_ARRIVAL_ORDER, "like_count")
        first, last = F.min(snapshot), F.max(snapshot)
        elapsed_hours = (
            seconds_between(F.col("first_seen"), F.col("last_seen")).cast("double")
            / 3600
        )
        likes_gained = F.col("last_likes").cast("double") - F.col("first_likes")
        return (
            explode_records(
                pages_df.withColumn("items", flag_first_occurrences("items", "mid")),
                "items",
            )
            .select("*", "record.*")
            .filter(F.isnotnull("mid"))
            .groupBy("mid")
            .agg(
                F.count_if("is_first").alias("sightings"),
                first["fetched_at"].alias("first_seen"),
                last["fetched_at"].alias("last_seen"),
                first["like_count"].alias("first_likes"),
                last["like_count"].alias("last_likes"),
            )
            .withColumn("likes_per_hour", F.try_divide(likes_gained, elapsed_hours))
        )
