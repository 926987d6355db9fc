"""Account directory and profile change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.profiles import extract_profile_fields
from feedmill.functions.counts import null_if_negative
from feedmill.operators.ordering import slice_by_range, with_lag, with_running_total
from feedmill.schemas import CAPTURE_ORDER_COLUMNS

TRACKED_FIELDS = ("screen_name", "location", "fans_num")


def build_account_directory(comments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the latest record for each account found in comments or in fan and follow lists.

    ``followers_count`` has opposite meanings in the two tables, so the counts are normalised to
    ``follows`` (accounts followed) and ``fans`` (followers). On a timestamp tie, an edge row takes
    precedence over a comment.
    """
    columns = (
        "account_id",
        "crawled_at",
        "from_list",
        "owner",
        "tie",
        "screen_name",
        "verified",
        "follows",
        "fans",
        "posts",
    )
    comment_accounts = comments.selectExpr(
        "uid",
        "crawled_at",
        "false",
        "0L",
        "comment_id",
        "screen_name",
        "verified",
        "followers_count",
        "fans_count",
        "post_count",
    )
    edge_accounts = edges.selectExpr(
        "id",
        "crawled_at",
        "true",
        "uid",
        "friendship",
        "name",
        "verified",
        "friends_count",
        "followers_count",
        "statuses_count",
    )
    return (
        comment_accounts.toDF(*columns)
        .union(edge_accounts)
        .groupBy("account_id", "screen_name")
        .agg(
            F.max(F.struct(*columns[1:])).alias("last"),
            F.min("crawled_at").alias("first_seen"),
        )
        .groupBy("account_id")
        .agg(
            F.max("last").alias("last"),
            F.count("*").alias("names"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            "account_id",
            "last.screen_name",
            "last.verified",
            *[
                null_if_negative(f"last.{name}").alias(name)
                for name in ("follows", "fans", "posts")
            ],
            "names",
            "first_seen",
            F.col("last.crawled_at").alias("last_seen"),
        )
    )


def build_profile_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's name, location and fan count."""
    snapshots = (
        extract_profile_fields(pages, ("uid", *TRACKED_FIELDS))
        .filter("screen_name != ''")
        .select("uid", *CAPTURE_ORDER_COLUMNS, F.struct(*TRACKED_FIELDS).alias("state"))
        # Range slicing samples its input; shuffle first so sampling does not reparse the pages.
        .repartition("capture_id")
    )
    sliced = slice_by_range(snapshots, ["uid"], CAPTURE_ORDER_COLUMNS)
    changes = with_lag(sliced, ["uid"], CAPTURE_ORDER_COLUMNS, F.col("state")).filter(
        "NOT (state <=> previous)"
    )
    versions = with_running_total(changes, ["uid"], CAPTURE_ORDER_COLUMNS, F.lit(1))

    # Each change sets valid_from on its own version and valid_to on the previous one.
    is_version_start = F.col("version") == F.col("running")
    return (
        versions.withColumn(
            "version", F.explode(F.array("running", F.col("running") - 1))
        )
        .filter("version > 0")
        .groupBy("uid", "version")
        .agg(
            F.max(F.when(is_version_start, F.col("state"))).alias("state"),
            F.max(F.when(is_version_start, F.col("fetched_at"))).alias("valid_from"),
            F.max(F.when(~is_version_start, F.col("fetched_at"))).alias("valid_to"),
        )
        .selectExpr(
            "uid",
            "CAST(version AS int) AS version",
            "state.*",
            "valid_from",
            "valid_to",
        )
    )
