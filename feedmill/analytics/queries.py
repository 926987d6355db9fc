"""Predefined reports that run against a data directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import (
    accounts,
    audiences,
    authors,
    comments,
    posts,
    ranks,
    search,
    sketches,
    topics,
)
from feedmill.extract.profiles import get_first_valid_profiles
from feedmill.plans.parameters import (
    DEFAULT_DAYS,
    DEFAULT_PERIOD,
    BoardPeriod,
    DateRange,
)
from feedmill.sources.dataset import Dataset
from feedmill.store.table import publish_to_scratch


def author_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per ranked author with rank, profile, follow, post and comment metrics."""
    data = Dataset(spark, data_dir)
    profiles = get_first_valid_profiles(data["profile_pages"])
    tables = [
        data[name] for name in ("stored_edges", "stored_posts", "stored_comments")
    ]
    return publish_to_scratch(
        authors.build_author_summaries(data["stored_ranks"], profiles, *tables),
        "authors",
    )


def author_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly post, forward, comment and like counts for each author."""
    return posts.compute_weekly_engagement(Dataset(spark, data_dir)["stored_posts"])


def top_posts_in_range(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange = DEFAULT_DAYS,
    limit: int = 100,
) -> DataFrame:
    """Return the top posts by engagement in a date range, each with its most liked comment."""
    data = Dataset(spark, data_dir)
    return posts.get_top_posts(
        data["stored_posts"], data["stored_comments"], date_range, limit
    )


def field_activity_totals(
    spark: SparkSession, data_dir: str, period: BoardPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count posts, active authors and likes by leaderboard field and day, with subtotals."""
    data = Dataset(spark, data_dir)
    return posts.compute_field_totals(
        data["stored_posts"], data["stored_ranks"], period
    )


def rank_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's streaks on a field's weekly leaderboard, with length and rank change."""
    return ranks.compute_rank_streaks(Dataset(spark, data_dir)["stored_ranks"])


def post_rank_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its author's latest rank as of the time it was created."""
    data = Dataset(spark, data_dir)
    return ranks.join_rank_as_of_post(data["stored_posts"], data["stored_ranks"])


def topic_daily_trends(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each day's top topics with their day-over-day growth."""
    return topics.compute_daily_trends(Dataset(spark, data_dir)["stored_posts"], limit)


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring topic pairs with their lift."""
    return topics.compute_co_occurrences(Dataset(spark, data_dir)["stored_posts"])


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all comments and replies as one table, each joined to its thread, post and author."""
    data = Dataset(spark, data_dir)
    return publish_to_scratch(
        comments.threads(data["stored_comments"], data["stored_posts"]), "threads"
    )


def comment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-to-comment delay statistics for each author."""
    data = Dataset(spark, data_dir)
    return comments.compute_comment_delays(
        data["stored_comments"], data["stored_posts"]
    )


def comment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comment text duplicated across multiple accounts and posts."""
    return comments.detect_campaigns(Dataset(spark, data_dir)["stored_comments"])


def mention_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of mentions in comments, with names resolved to accounts."""
    return comments.build_mention_edges(Dataset(spark, data_dir)["stored_comments"])


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of all accounts found in comments or in fan and follow lists."""
    data = Dataset(spark, data_dir)
    return publish_to_scratch(
        accounts.build_account_directory(data["stored_comments"], data["stored_edges"]),
        "accounts",
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change history of each author's name, location and fan count."""
    versions = accounts.build_profile_history(Dataset(spark, data_dir)["profile_pages"])
    return publish_to_scratch(versions, "profile-history")


def fan_makeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's collected fans: verification, activity, fan count and top region."""
    return audiences.summarize_fans(Dataset(spark, data_dir)["stored_edges"])


def fan_comment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of comments on each author's posts that come from known fans."""
    data = Dataset(spark, data_dir)
    return audiences.compute_fan_comment_share(
        data["stored_comments"], data["stored_posts"], data["stored_edges"]
    )


def rival_audience_overlap(
    spark: SparkSession, data_dir: str, period: BoardPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the commenter overlap between authors on the same leaderboard."""
    data = Dataset(spark, data_dir)
    return audiences.compute_rival_overlaps(
        data["stored_ranks"], data["stored_posts"], data["stored_comments"], period
    )


def approx_similar_fan_lists(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_fans: int = 5,
) -> DataFrame:
    """Find author pairs whose fan lists have a Jaccard similarity of at least ``threshold``."""
    edges = Dataset(spark, data_dir)["stored_edges"]
    return audiences.find_similar_fan_lists(edges, threshold, min_fans)


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly sketches of each author's commenters and use them to estimate reach."""
    data = Dataset(spark, data_dir)
    weekly = sketches.build_weekly_reach_sketches(
        data["stored_comments"], data["stored_posts"]
    )
    return sketches.estimate_reach(publish_to_scratch(weekly, "weekly-reach"))


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of like counts for posts, comments and replies."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_like_quantiles(
        data["stored_posts"], data["stored_comments"]
    )


def approx_heavy_commenters(
    spark: SparkSession, data_dir: str, share_denominator: int = 500
) -> DataFrame:
    """Find accounts that wrote at least ``1 / share_denominator`` of all comments."""
    return sketches.find_heavy_commenters(
        Dataset(spark, data_dir)["stored_comments"], share_denominator
    )


def text_search(spark: SparkSession, data_dir: str, hits: int = 10) -> DataFrame:
    """Search all posts and comments for every topic and return the top matches for each."""
    data = Dataset(spark, data_dir)
    corpus = search.build_search_corpus(data["stored_posts"], data["stored_comments"])
    return search.search(corpus, topics.get_distinct_topics(data["stored_posts"]), hits)
