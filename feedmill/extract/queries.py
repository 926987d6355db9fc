"""Predefined extraction queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.extract import boards, bodies, comments, edges, feeds, profiles
from feedmill.schemas import BOARD_KEY, COMMENT_FIELDS, EDGE_FIELDS
from feedmill.sources.dataset import Dataset


def board_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each leaderboard period with their captured page counts."""
    return boards.build_catalogue(Dataset(spark, data_dir)["board_pages"])


def captured_board_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from valid HTML and JSON leaderboard pages, with newcomers flagged."""
    entries = boards.board_entries(Dataset(spark, data_dir)["board_pages"])
    return entries.select(
        "capture_id",
        "position",
        *BOARD_KEY,
        "uid",
        "screen_name",
        "score",
        "curr_rank",
        "last_rank",
        "rank_up_down",
        "newcomer",
    )


def personal_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fields of every captured personal profile."""
    return profiles.extract_personal_fields(
        Dataset(spark, data_dir)["profile_pages"]
    ).drop("fetched_at")


def organisation_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fields of every captured organisation profile."""
    pages = Dataset(spark, data_dir)["profile_pages"]
    return profiles.extract_organisation_fields(pages).drop("fetched_at")


def author_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page id and domain needed to request each author's feed."""
    return profiles.page_ids(Dataset(spark, data_dir)["profile_pages"])


def captured_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts and their fields from valid JSON pages of fan and follow lists."""
    accounts = edges.listed_accounts(Dataset(spark, data_dir)["edge_pages"])
    return accounts.selectExpr("capture_id", "position", "page", *EDGE_FIELDS)


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete items and their fields from captured feeds."""
    items = feeds.extract_item_rows(Dataset(spark, data_dir)["feed_pages"])
    return items.selectExpr(
        "capture_id", "position AS item_no", "uid", *feeds.ITEM_FIELDS
    )


def post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every captured post body as plain text, with its topics and links."""
    return bodies.extract_plain_bodies(Dataset(spark, data_dir)["long_texts"])


def captured_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments and replies from valid pages, with any rejection reason in ``defect``."""
    comment_rows = comments.extract_comment_rows(
        Dataset(spark, data_dir)["comment_pages"]
    )
    return comment_rows.select(
        "capture_id", "position", "depth", "parent_id", *COMMENT_FIELDS, "defect"
    )
