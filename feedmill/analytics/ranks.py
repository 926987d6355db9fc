"""Authors' leaderboard ranks over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.times import compact_date, to_calendar_date
from feedmill.operators.lookup import lookup
from feedmill.operators.picking import earliest
from feedmill.plans.parameters import BoardPeriod
from feedmill.store.current import (
    current_posts,
    get_current_ranks,
    estimate_posts_per_author,
)

WEEK_DAYS = 7
BEST_RANK_ORDER = ("curr_rank", "field_id")


def get_primary_fields(ranks: DataFrame, period: BoardPeriod) -> DataFrame:
    """Return the ``field_name`` of the leaderboard on which each author ranks highest."""
    period_ranks = get_current_ranks(
        ranks.filter(period.matches()), "field_name", "curr_rank"
    )
    best_ranks = earliest(
        period_ranks.select("uid", *BEST_RANK_ORDER, "field_name"),
        ["uid"],
        BEST_RANK_ORDER,
    )
    return best_ranks.select("uid", "field_name")


def _get_weekly_ranks(ranks: DataFrame) -> DataFrame:
    return (
        get_current_ranks(ranks.filter("period_type = 'week'"), "curr_rank", "score")
        .withColumn("week", compact_date(F.col("board_date")))
        .filter(F.isnotnull("week"))
    )


def compute_rank_streaks(ranks: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive weeks that an author spent on a field's leaderboard.

    Each window partition has at most one row per leaderboard date, regardless of table size.
    """
    window = Window.partitionBy("field_id", "uid").orderBy("week")
    is_consecutive = F.datediff("week", F.lag("week").over(window)).eqNullSafe(
        WEEK_DAYS
    )
    return (
        _get_weekly_ranks(ranks)
        .withColumn("opening", F.when(~is_consecutive, F.col("week")))
        .withColumn("first_week", F.max("opening").over(window))
        .groupBy("field_id", "uid", "first_week")
        .agg(
            F.max("week").alias("last_week"),
            F.count("*").alias("weeks"),
            F.min("curr_rank").alias("best_rank"),
            (F.min_by("curr_rank", "week") - F.max_by("curr_rank", "week")).alias(
                "places_gained"
            ),
            F.avg("score").alias("mean_score"),
        )
    )


def join_rank_as_of_post(posts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join each post to its author's best rank in the last ranked week that ended before the post.

    This as-of join collects each author's history into an array, one entry per leaderboard date.
    """
    rank_columns = ("board_date", "field_id", "curr_rank", "score")
    weekly_best = earliest(
        _get_weekly_ranks(ranks).select("uid", "week", *rank_columns),
        ["uid", "week"],
        BEST_RANK_ORDER,
    )
    histories = weekly_best.groupBy("uid").agg(
        F.collect_list(F.struct("week", *rank_columns)).alias("history")
    )
    week_cutoff = F.date_sub(to_calendar_date("created_at"), WEEK_DAYS)
    as_of_rank = F.array_max(
        F.filter("history", lambda entry: entry["week"] <= week_cutoff)
    )
    current = current_posts(posts, "uid", "created_at")
    return (
        lookup(current, histories, ["uid"], "left", estimate_posts_per_author(posts))
        .select("mid", "uid", "created_at", as_of_rank.alias("known"))
        .select("mid", "uid", "created_at", *[f"known.{name}" for name in rank_columns])
    )
