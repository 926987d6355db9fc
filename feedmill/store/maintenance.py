"""Atomic rewrites of stored tables. An interruption leaves either the old or the new table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.parameters import BoardPeriod
from feedmill.store.table import Table


def move_period(
    ranks: Table, old_period: BoardPeriod, new_period: BoardPeriod
) -> DataFrame:
    """Update ``board_date`` for one leaderboard period and return the full table."""
    if old_period.period_type != new_period.period_type:
        raise ValueError(
            f"a {old_period.period_type} cannot become a {new_period.period_type}"
        )
    return ranks.update(
        old_period.matches(), {"board_date": F.lit(new_period.board_date)}
    )


def compact_comments(comments: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the latest row per comment, plus deduplication statistics.

    ``copies`` is the input row count per ID and ``first_crawled_at`` is the earliest crawl time.
    The new table is validated to contain every ID exactly once before it is published.
    """
    value_columns = [
        name for name in comments.columns if name not in ("comment_id", "crawled_at")
    ]
    compacted_df = (
        comments.groupBy("comment_id")
        .agg(
            F.max(F.struct("crawled_at", *value_columns)).alias("row"),
            F.min("crawled_at").alias("first_crawled_at"),
            F.count("*").alias("copies"),
        )
        .selectExpr(
            "comment_id",
            *[f"row.{name}" for name in (*value_columns, "crawled_at")],
            "first_crawled_at",
            "copies",
        )
    )
    return target.replace(
        compacted_df, lambda written_df: validate_compacted_ids(comments, written_df)
    )


def validate_compacted_ids(before: DataFrame, after: DataFrame) -> None:
    """Raise unless ``after`` has one row per ``comment_id`` in ``before`` and no other rows."""
    tagged_df = before.selectExpr("comment_id", "false AS kept").union(
        after.selectExpr("comment_id", "true AS kept")
    )
    mismatch_count = (
        tagged_df.groupBy("comment_id")
        .agg(F.count_if("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("kept != 1 OR rows = kept")
        .count()
    )
    if mismatch_count:
        raise ValueError(
            f"{mismatch_count} comment ids were lost, repeated or invented"
        )
