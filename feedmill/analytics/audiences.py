"""Fan and commenter metrics per author, and audience overlap between authors."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.analytics.comments import join_comments_to_posts
from feedmill.extract.edges import FANS
from feedmill.functions.counts import null_if_negative
from feedmill.graph.links import build_follow_links
from feedmill.operators.lookup import lookup
from feedmill.operators.overlap import (
    count_shared_members,
    jaccard,
    find_overlapping_pairs,
    find_similar_pairs,
)
from feedmill.operators.quantiles import cumulative_distribution, median
from feedmill.plans.parameters import BoardPeriod
from feedmill.sources.scratch import staged, stage_with_count
from feedmill.store.current import get_current_edges

LOW_ACTIVITY_POST_THRESHOLD = 10

# Maximum number of leaderboards that an author's audience is replicated to.
MANY_BOARDS = 8


def summarize_fans(edges: DataFrame) -> DataFrame:
    """Summarize each author's collected fans: verification, activity, fan count and top region."""
    fan_edges = edges.filter(F.col("friendship") == FANS).withColumn(
        "region", F.nullif(F.substring_index("location", " ", 1), F.lit(""))
    )
    fans = get_current_edges(
        fan_edges, "region", "verified", "statuses_count", "followers_count"
    )
    by_region = fans.groupBy("uid", "region").agg(
        F.count("*").alias("fans"),
        F.count_if("verified").alias("verified"),
        F.count_if(
            null_if_negative("statuses_count") < LOW_ACTIVITY_POST_THRESHOLD
        ).alias("quiet"),
    )
    top_region = F.min(
        F.when(F.isnotnull("region"), F.struct(-F.col("fans"), "region", "fans"))
    )
    totals = by_region.groupBy("uid").agg(
        F.sum("fans").alias("fans"),
        F.sum("verified").alias("verified_fans"),
        F.sum("quiet").alias("quiet_fans"),
        top_region.alias("top"),
    )
    medians = (
        cumulative_distribution(fans, ["uid"], null_if_negative("followers_count"))
        .groupBy("uid")
        .agg(median().alias("median_fans_of_fans"))
    )
    return totals.join(medians, "uid", "left").selectExpr(
        "* EXCEPT (top)",
        "top.region AS top_region",
        "top.fans / fans AS top_region_share",
    )


def _count_comments_by_commenter(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Count ``comments`` per post author and commenter, excluding the author's own comments."""
    return (
        join_comments_to_posts(comments, posts)
        .filter("uid != author_uid")
        .groupBy("author_uid", "uid")
        .agg(F.count("*").alias("comments"))
    )


def compute_fan_comment_share(
    comments: DataFrame, posts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the share of comments on each author's posts that come from known followers."""
    fans = build_follow_links(edges).selectExpr(
        "followed AS author_uid", "follower AS uid", "true AS fan"
    )
    return (
        _count_comments_by_commenter(comments, posts)
        .join(fans, ["author_uid", "uid"], "left")
        .groupBy("author_uid")
        .agg(
            F.sum("comments").alias("comments"),
            F.count("*").alias("commenters"),
            F.sum(F.when(F.col("fan"), F.col("comments")).otherwise(0)).alias(
                "fan_comments"
            ),
            F.count("fan").alias("fan_commenters"),
        )
        .withColumn("fan_share", F.col("fan_comments") / F.col("comments"))
    )


def compute_rival_overlaps(
    ranks: DataFrame, posts: DataFrame, comments: DataFrame, period: BoardPeriod
) -> DataFrame:
    """Return pairs of authors on the same leaderboard who share at least two commenters.

    Audiences are joined within each leaderboard, so authors on different ones are never compared.
    This replicates an audience once per leaderboard its author is on. To limit the fan-out, the few
    authors on more than ``MANY_BOARDS`` leaderboards are compared pairwise with their rivals.
    """
    board_authors = (
        ranks.filter(period.matches()).selectExpr("field_id", "uid AS owner").distinct()
    )
    audiences = _count_comments_by_commenter(comments, posts).selectExpr(
        "author_uid AS owner", "uid AS member"
    )
    skewed_authors, skewed_count = stage_with_count(
        board_authors.groupBy("owner")
        .count()
        .filter(F.col("count") > MANY_BOARDS)
        .select("owner"),
        "authors",
    )
    if skewed_count:
        audiences = staged(audiences, "audiences")
    regular_authors = lookup(board_authors, skewed_authors, ["owner"], "left_anti")
    board_audiences = staged(
        lookup(audiences, regular_authors, ["owner"]), "board-audiences"
    )
    pairs = find_overlapping_pairs(board_audiences, within=["field_id"])
    if skewed_count:
        rival_pairs = staged(
            _find_rival_pairs(skewed_authors, board_authors, audiences), "rivalries"
        )
        pairs = pairs.union(
            count_shared_members(rival_pairs, audiences).filter("shared >= 2")
        )
    return (
        pairs.distinct()
        .select("*", jaccard())
        .toDF("uid_a", "uid_b", "audience_a", "audience_b", "shared", "jaccard")
    )


def _find_rival_pairs(
    authors: DataFrame, board_authors: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Return distinct pairs of ``authors`` and their rivals, each with at least two commenters."""
    sizes = audiences.groupBy("owner").count().filter("count >= 2")
    eligible = lookup(board_authors, sizes, ["owner"]).selectExpr(
        "field_id", "owner", "struct(owner, count)"
    )
    selected = (
        lookup(eligible, authors, ["owner"], "left_semi")
        .drop("owner")
        .toDF("field_id", "one")
    )
    return (
        lookup(eligible.drop("owner").toDF("field_id", "other"), selected, ["field_id"])
        .filter("one != other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .selectExpr(
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "a.count size_a",
            "b.count size_b",
        )
        .distinct()
    )


def find_similar_fan_lists(
    edges: DataFrame, threshold: Fraction, min_fans: int
) -> DataFrame:
    """Find author pairs whose fan sets meet the Jaccard ``threshold``, a sign of purchased fans."""
    fans = edges.filter(F.col("friendship") == FANS).selectExpr(
        "uid AS owner", "id AS member"
    )
    return (
        find_similar_pairs(fans.distinct(), threshold, min_fans)
        .select("owner_a", "owner_b", "size_a", "size_b", jaccard())
        .toDF("uid_a", "uid_b", "fans_a", "fans_b", "similarity")
    )
