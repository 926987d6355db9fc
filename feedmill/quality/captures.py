"""Data quality checks for captured responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.boards import parse_board_pages
from feedmill.extract.bodies import parse_long_texts
from feedmill.extract.comments import COUNT_FIELDS, parse_comment_pages
from feedmill.extract.edges import parse_edge_pages
from feedmill.functions.counts import captured_count, legacy_count
from feedmill.operators.lookup import lookup
from feedmill.operators.sizing import repartition_small_input
from feedmill.schemas import CAPTURE_ORDER_COLUMNS, REQUEST_KEYS
from feedmill.sources.dataset import Dataset
from feedmill.sources.scratch import staged
from feedmill.store.rejects import format_failed_captures
from feedmill.store.warehouse import Store

COUNTS_SCHEMA = (
    "total_number string, like_count string, "
    "user struct<follow_count: string, followers_count: string>"
)


def quarantine_payloads(captures: Dataset, store: Store) -> DataFrame:
    """Quarantine every JSON response that cannot be loaded, and return one row for each.

    ``recovered`` indicates whether an earlier or later fetch of the same request succeeded.
    """
    parsed_tables = {
        "comment_pages": parse_comment_pages(captures["comment_pages"]),
        "long_texts": parse_long_texts(captures["long_texts"]),
        "edge_pages": parse_edge_pages(captures["edge_pages"]),
        "board_pages": parse_board_pages(captures["board_pages"].filter("page > 1")),
    }
    result_dfs = [
        pages.selectExpr(
            f"'{name}' AS source_table",
            f"to_json(array({', '.join(f'string({column})' for column in REQUEST_KEYS[name])})) AS request",
            *CAPTURE_ORDER_COLUMNS,
            "problem",
            "if(problem IS NULL, NULL, body) AS body",
        )
        for name, pages in parsed_tables.items()
    ]
    parse_results = staged(reduce(DataFrame.union, result_dfs), "verdicts")
    store.quarantine(
        *[
            format_failed_captures(
                name, parse_results.filter(F.col("source_table") == name)
            )
            for name in parsed_tables
        ]
    )

    request_key = ["source_table", "request"]
    successful_requests = (
        parse_results.filter("problem IS NULL")
        .selectExpr(*request_key, "true AS answered")
        .distinct()
    )
    failed_captures = parse_results.filter("problem IS NOT NULL").drop("body")
    return lookup(failed_captures, successful_requests, request_key, "left").selectExpr(
        "source_table",
        "capture_id",
        "fetched_at",
        "problem AS reason",
        "answered IS NOT NULL AS recovered",
    )


def audit_count_formats(pages: DataFrame) -> DataFrame:
    """List each raw count string in captured comments with its current and legacy parsed values."""
    count_paths = [f"comment.{path}" for path in COUNT_FIELDS.values()]
    comments = (
        parse_comment_pages(_quote_count_literals(pages), COUNTS_SCHEMA)
        .select(F.explode("comments").alias("comment"))
        .select(*count_paths)
    )
    raw_text = F.col("raw_text")
    return (
        comments.unpivot([], comments.columns, "source_field", "raw_text")
        .filter(raw_text.isNotNull())
        .groupBy("source_field", "raw_text")
        .agg(F.count("*").alias("occurrences"))
        .withColumns(
            {
                "count_value": captured_count(raw_text),
                "legacy_value": legacy_count(raw_text),
            }
        )
    )


def _quote_count_literals(pages: DataFrame) -> DataFrame:
    """Quote count literals that the JSON parser would otherwise normalize, such as 1.50 and 1e3."""
    exponent_pattern = r"[eE][+-]?\d+"
    literal_pattern = (
        rf"-?(?:0|[1-9]\d*+)(?:\.\d+(?:{exponent_pattern})?|{exponent_pattern})|-0"
    )
    quoted_body = F.regexp_replace(
        "body", rf'(_(?:count|number)"\s*:\s*)({literal_pattern})', '$1"$2"'
    )
    return repartition_small_input(pages, "capture_id").withColumn("body", quoted_body)
