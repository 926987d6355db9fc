"""Parse post bodies, which are fetched separately from the feed as HTML wrapped in JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.functions.markup import (
    SCRIPT_LINE_BREAK,
    extract_all_matches,
    join_with_commas,
    html_to_text,
    without,
)
from feedmill.functions.payloads import parse_json_object, get_json_error
from feedmill.functions.text import extract_topic_spans
from feedmill.operators.picking import earliest
from feedmill.operators.sizing import repartition_small_input
from feedmill.schemas import CAPTURE_ORDER_COLUMNS

# A variant preserves the value's JSON type; a string field would silently coerce numbers to text.
BODY_SCHEMA = "ok bigint, data struct<html: variant>"
LINK_PATTERN = r'<a(?=\s)[^>]*?\shref="([^"]*)"'

BODY_FIELDS = ("content", "content_topics", "urls")


def parse_long_texts(captures: DataFrame) -> DataFrame:
    """Add ``problem`` and, for valid captures, ``html``."""
    body, parsed = F.col("body"), F.col("_parsed")
    html = parsed["data"]["html"]
    is_string = F.schema_of_variant(html) == "STRING"
    parsed_df = with_columns_no_pushdown(
        repartition_small_input(captures, "capture_id"),
        {"_parsed": parse_json_object(body, BODY_SCHEMA)},
    )
    return parsed_df.select(
        *captures.columns,
        get_json_error(body, parsed, is_string).alias("problem"),
        F.when(is_string, html.cast("string")).alias("html"),
    )


def get_first_valid_bodies(parsed_df: DataFrame) -> DataFrame:
    """Return the ``html`` of each post's earliest valid capture."""
    valid_df = parsed_df.filter(F.isnull("problem")).select(
        "mid", *CAPTURE_ORDER_COLUMNS, "html"
    )
    return earliest(valid_df, ["mid"], CAPTURE_ORDER_COLUMNS).select("mid", "html")


def with_body_fields(df: DataFrame) -> DataFrame:
    """Replace ``html`` with its plain-text ``content``, ``content_topics`` and ``urls``."""
    html = F.col("html")
    stripped_df = df.withColumn("content", without(html, " ", SCRIPT_LINE_BREAK))
    plain_text_df = stripped_df.withColumn("content", html_to_text(F.col("content")))
    return plain_text_df.withColumns(
        {
            "content": F.nullif(F.col("content"), F.lit("")),
            "content_topics": join_with_commas(extract_topic_spans(F.col("content"))),
            "urls": join_with_commas(extract_all_matches(html, LINK_PATTERN)),
        }
    ).drop("html")


def extract_plain_bodies(captures: DataFrame) -> DataFrame:
    """Return the text, topics and links of each post that has a valid capture."""
    return with_body_fields(get_first_valid_bodies(parse_long_texts(captures)))
