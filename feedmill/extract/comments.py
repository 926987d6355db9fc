"""Parse pages of comments on a post (depth 1) and of replies to a comment (depth 2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.records import explode_records
from feedmill.functions.binding import bind, with_columns_no_pushdown
from feedmill.functions.counts import captured_count
from feedmill.functions.markup import html_to_text
from feedmill.functions.payloads import (
    check_required_columns,
    parse_json_object,
    get_json_error,
)
from feedmill.functions.times import source_time
from feedmill.operators.sizing import repartition_small_input
from feedmill.schemas import COMMENT_FIELDS, COMMENT_REQUIRED

# Sentinels: a thread's first-page cursor, its last-page max_id and the site's "no replies" message.
FIRST_CURSOR = -1
END_CURSOR = 0
NO_DATA = "暂无数据"

# Counts are variants because they arrive as numbers or as strings with a unit.
COMMENT_SCHEMA = """
    id string, created_at string, floor_number bigint, text string, source string,
    comment_badge array<struct<name: string>>, total_number variant, like_count variant,
    user struct<
        id: bigint, screen_name: string, profile_url: string, gender: string,
        statuses_count: bigint, verified: boolean, verified_type: bigint,
        verified_type_ext: bigint, verified_reason: string, description: string,
        mbtype: bigint, urank: bigint, mbrank: bigint, follow_count: variant,
        followers_count: variant>"""
ID_SCHEMA = "id string"

# Mappings from stored column name to source field path in a captured comment.
COPIED_FIELDS = {
    "comment_id": "id",
    "floor_number": "floor_number",
    "source": "source",
    "uid": "user.id",
    "screen_name": "user.screen_name",
    "home_url": "user.profile_url",
    "gender": "user.gender",
    "post_count": "user.statuses_count",
    "verified": "user.verified",
    "verified_type": "user.verified_type",
    "verified_type_ext": "user.verified_type_ext",
    "verified_reason": "user.verified_reason",
    "description": "user.description",
    "mbtype": "user.mbtype",
    "urank": "user.urank",
    "mbrank": "user.mbrank",
}
COUNT_FIELDS = {
    "reply_count": "total_number",
    "like_count": "like_count",
    "followers_count": "user.follow_count",
    "fans_count": "user.followers_count",
}


def parse_comment_pages(pages: DataFrame, comment_schema: str = ID_SCHEMA) -> DataFrame:
    """Add ``problem`` and, for valid captures, ``max_id`` (the next cursor) and ``comments``."""
    body, depth = F.col("body"), F.col("depth")
    page_schema = f"data array<struct<{comment_schema}>>, max_id bigint"

    def build_result(
        parsed: Column, is_valid: Column, max_id: Column, comments: Column
    ) -> Column:
        return F.struct(
            get_json_error(body, parsed, is_valid).alias("problem"),
            F.when(is_valid, max_id).alias("max_id"),
            F.when(is_valid, comments).alias("comments"),
        )

    def extract_comments(parsed: Column) -> Column:
        payload = parsed["data"]
        is_valid = (parsed["ok"] == 1) & payload["data"].isNotNull()
        return build_result(parsed, is_valid, payload["max_id"], payload["data"])

    def extract_replies(parsed: Column) -> Column:
        no_replies = (parsed["ok"] == 0) & (parsed["msg"] == NO_DATA)
        is_valid = (depth == 2) & (
            no_replies | ((parsed["ok"] == 1) & parsed["data"].isNotNull())
        )
        max_id = F.when(no_replies, END_CURSOR).otherwise(parsed["max_id"])
        comments = F.when(no_replies, F.array()).otherwise(parsed["data"])
        return build_result(parsed, is_valid, max_id, comments)

    page = F.when(
        depth == 1,
        bind(
            parse_json_object(body, f"ok bigint, data struct<{page_schema}>"),
            extract_comments,
        ),
    ).otherwise(
        bind(
            parse_json_object(body, f"ok bigint, msg string, {page_schema}"),
            extract_replies,
        )
    )
    parsed_df = with_columns_no_pushdown(
        repartition_small_input(pages, "capture_id"), {"_page": page}
    )
    return parsed_df.select(*pages.columns, "_page.*")


def extract_comment_rows(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per comment on a valid page, with the stored columns and any ``defect``."""
    records = explode_records(
        parse_comment_pages(pages, COMMENT_SCHEMA), "comments", keep_empty
    )
    column_exprs = {
        name: F.col(f"record.{path}") for name, path in COPIED_FIELDS.items()
    }
    for name, path in COUNT_FIELDS.items():
        count_text = _format_count(F.col(f"record.{path}"))
        # Replies have no reply count, so it stays null; other missing counts default to 0.
        normalized_text = (
            count_text if name == "reply_count" else F.ifnull(count_text, F.lit(""))
        )
        column_exprs[name] = bind(normalized_text, captured_count)
    column_exprs["created_at"] = source_time(F.col("record.created_at"))
    column_exprs["content"] = html_to_text(F.col("record.text"))
    column_exprs["comment_badge"] = F.get("record.comment_badge", 0)["name"]
    typed_df = records.withColumns(
        {name: column_exprs[name] for name in COMMENT_FIELDS}
    ).drop("record")
    return typed_df.withColumn("defect", check_required_columns(COMMENT_REQUIRED))


def _format_count(count: Column) -> Column:
    """Format a count as a string, preserving scientific notation.

    Only numbers written with an exponent are parsed as doubles.
    """
    text = count.cast("string")
    had_exponent = text.contains(".") & (F.schema_of_variant(count) == "DOUBLE")
    return F.when(
        had_exponent, F.format_string("%e", count.try_cast("double"))
    ).otherwise(text)
