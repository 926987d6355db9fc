"""Parse fan and follow list pages: JSON on the current site, script markup on the legacy site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.records import RECORD_ARRIVAL_ORDER, explode_records
from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.functions.markup import extract_all_matches, script_pattern
from feedmill.functions.payloads import parse_json_object, get_json_error
from feedmill.operators.picking import earliest
from feedmill.operators.sizing import repartition_small_input
from feedmill.schemas import (
    ACCOUNT_FIELDS,
    CAPTURE_ORDER_COLUMNS,
    EDGE_LIST_KEY,
    EDGES,
    to_ddl,
)

FANS, FOLLOWS = "fans", "followers"
PAGE_SIZE = 20

# Sort columns that reproduce a list's order on the site.
LIST_ORDER = ("page", *RECORD_ARRIVAL_ORDER)

# Account fields nested in the source JSON, mapped to their (parent object, key).
NESTED_FIELDS = {
    "sexual_content": ("insecurity", "sexual_content"),
    "status_total_cnt": ("status_total_counter", "total_cnt"),
    "status_repost_cnt": ("status_total_counter", "repost_cnt"),
    "status_comment_cnt": ("status_total_counter", "comment_cnt"),
    "status_like_cnt": ("status_total_counter", "like_cnt"),
    "status_comment_like_cnt": ("status_total_counter", "comment_like_cnt"),
}

LEGACY_ENTRY_PATTERN = script_pattern(
    'action-type="itemClick" action-data="uid={digits}&fnick={value}&'
)


def _build_user_schema(fields: Sequence[str]) -> str:
    flat_types = {
        name: ACCOUNT_FIELDS[name] for name in fields if name not in NESTED_FIELDS
    }
    nested_types: dict[str, dict[str, str]] = {}
    for name, (parent, key) in NESTED_FIELDS.items():
        if name in fields:
            nested_types.setdefault(parent, {})[key] = ACCOUNT_FIELDS[name]
    return to_ddl(
        flat_types
        | {
            parent: f"struct<{to_ddl(children)}>"
            for parent, children in nested_types.items()
        }
    )


def parse_edge_pages(pages: DataFrame, fields: Sequence[str] = ("id",)) -> DataFrame:
    """Return the JSON captures with ``problem``, the reported ``total_number`` and ``users``."""
    body, parsed = F.col("body"), F.col("_parsed")
    schema = f"ok bigint, total_number bigint, users array<struct<{_build_user_schema(fields)}>>"
    captures = repartition_small_input(pages.filter("layout = 'json'"), "capture_id")
    return with_columns_no_pushdown(
        captures, {"_parsed": parse_json_object(body, schema)}
    ).select(
        *pages.columns,
        get_json_error(body, parsed, parsed["users"].isNotNull()).alias("problem"),
        "_parsed.total_number",
        "_parsed.users",
    )


def listed_accounts(
    pages: DataFrame,
    fields: Sequence[str] = tuple(ACCOUNT_FIELDS),
    keep_empty: bool = False,
) -> DataFrame:
    """Return the given fields for each account on a valid JSON page; missing fields are null."""
    records = explode_records(parse_edge_pages(pages, fields), "users", keep_empty)
    column_exprs = [
        f"record.{'.'.join(NESTED_FIELDS.get(name, [name]))} AS {name}"
        for name in fields
    ]
    return records.selectExpr("*", *column_exprs).drop("record")


def get_reported_list_sizes(parsed_df: DataFrame) -> DataFrame:
    """Return each list's size as ``available``, as reported by its earliest valid capture."""
    reported_size = F.when(
        F.isnull("problem"), F.struct(*CAPTURE_ORDER_COLUMNS, "total_number")
    )
    return parsed_df.groupBy(*EDGE_LIST_KEY).agg(
        F.min(reported_size)["total_number"].alias("available")
    )


def extract_legacy_accounts(pages: DataFrame) -> DataFrame:
    """Return one row per list and account on legacy site pages, keeping the earliest nickname."""
    body = F.col("body")
    entries = F.arrays_zip(
        extract_all_matches(body, LEGACY_ENTRY_PATTERN, 1).alias("id"),
        extract_all_matches(body, LEGACY_ENTRY_PATTERN, 2).alias("nick"),
    )
    accounts = (
        pages.filter(
            (F.col("layout") == "html") & F.col("friendship").isin(FANS, FOLLOWS)
        )
        .select(
            *EDGE_LIST_KEY,
            *CAPTURE_ORDER_COLUMNS,
            F.posexplode(entries).alias("position", "entry"),
        )
        .selectExpr(
            *EDGE_LIST_KEY,
            *RECORD_ARRIVAL_ORDER,
            "try_cast(entry.id AS bigint) AS id",
            "entry.nick",
        )
        .filter(F.isnotnull("id"))
    )
    return earliest(accounts, EDGES.key, RECORD_ARRIVAL_ORDER).select(
        *EDGES.key, "nick"
    )
