"""Parse leaderboard pages. The first page of a board is HTML; later pages are JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.extract.records import RECORD_ARRIVAL_ORDER, explode_records
from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.functions.counts import parse_digits
from feedmill.functions.markup import extract_all_matches, decode_entities
from feedmill.functions.payloads import is_blank, parse_json_object, get_json_error
from feedmill.operators.picking import earliest
from feedmill.operators.sizing import repartition_small_input
from feedmill.schemas import CAPTURE_ORDER_COLUMNS, BOARD_KEY

BOARD_SIZE = 100
BOARD_PAGES = 5

ENTRY_SCHEMA = (
    "uid string, screen_name string, score double, rank bigint, last_rank bigint, "
    "rank_up_down string"
)
# rankData is an object keyed by rank, or [] when there are no entries, so it is read as a string.
PAGE_SCHEMA = "ok bigint, data struct<rankData: string>"


def _build_tag_pattern(tag: str, css_class: str) -> str:
    return rf'<{tag}(?=\s)(?=[^>]*?\sclass="(?:[^"]*\s)?{css_class}[\s"])'


# First-page HTML patterns for a leaderboard entry and for a catalogue field's id and name.
ENTRY_BUTTON_PATTERN = (
    _build_tag_pattern("button", "top-follow-btn") + r'[^>]*?\sshare-data="([^"]*)"'
)
FIELD_BOX_PATTERN = (
    _build_tag_pattern("div", "click-field")
    + r'[^>]*?\sdata-field-id="([0-9]+)"(?s)(?=.*?<b>(.*?)</b>)'
)


def parse_board_pages(pages: DataFrame) -> DataFrame:
    """Add ``problem`` and ``entries``, an array of each entry's JSON string in page order."""
    body = F.col("body")
    parsed = F.col("_parsed")
    is_html = F.col("page") == 1
    parsed_df = with_columns_no_pushdown(
        repartition_small_input(pages, "capture_id"),
        {
            "_buttons": F.when(
                is_html, extract_all_matches(body, ENTRY_BUTTON_PATTERN)
            ),
            "_parsed": F.when(~is_html, parse_json_object(body, PAGE_SCHEMA)),
        },
    )
    rank_data = parsed["data"]["rankData"]
    is_object = rank_data.startswith("{")
    entries = F.when(is_html, F.transform("_buttons", decode_entities)).when(
        is_object, F.map_values(F.from_json(rank_data, "map<string, string>"))
    )
    error_reason = (
        F.when(~is_html, get_json_error(body, parsed, is_object | (rank_data == "[]")))
        .when(is_blank(body), "no_body")
        .when(F.array_size("_buttons") == 0, "missing_data")
    )
    return parsed_df.select(
        *pages.columns, error_reason.alias("problem"), entries.alias("entries")
    )


def board_entries(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per leaderboard entry on a valid page.

    ``newcomer`` flags entries without a ``rank_up_down`` key, which duplicate an entry found
    elsewhere on the board. ``uid`` is null unless it contains only digits.
    """
    records = explode_records(parse_board_pages(pages), "entries", keep_empty)
    record = F.col("record")
    parsed_df = with_columns_no_pushdown(
        records,
        {
            "_entry": parse_json_object(record, ENTRY_SCHEMA),
            "_ranked": F.array_contains(F.json_object_keys(record), "rank_up_down"),
        },
    )
    return parsed_df.select(
        *[name for name in records.columns if name != "record"],
        parse_digits(F.col("_entry.uid")).alias("uid"),
        "_entry.screen_name",
        "_entry.score",
        F.col("_entry.rank").alias("curr_rank"),
        "_entry.last_rank",
        "_entry.rank_up_down",
        F.col("_ranked").eqNullSafe(False).alias("newcomer"),
    )


def extract_field_names(pages: DataFrame) -> DataFrame:
    """Return the earliest captured field name for each board listed in a first-page catalogue."""
    body = F.col("body")
    field_matches = F.arrays_zip(
        extract_all_matches(body, FIELD_BOX_PATTERN, 1).alias("id"),
        extract_all_matches(body, FIELD_BOX_PATTERN, 2).alias("name"),
    )
    exploded_df = pages.filter("page = 1").select(
        "board_date",
        "period_type",
        *CAPTURE_ORDER_COLUMNS,
        F.posexplode(field_matches).alias("position", "box"),
    )
    fields_df = exploded_df.withColumns(
        {
            "field_id": F.col("box.id").try_cast("bigint"),
            "field_name": F.col("box.name"),
        }
    )
    earliest_df = earliest(
        fields_df.drop("box").filter(F.isnotnull("field_id")),
        BOARD_KEY,
        RECORD_ARRIVAL_ORDER,
    )
    return earliest_df.select(
        *BOARD_KEY, decode_entities(F.col("field_name")).alias("field_name")
    )


def build_catalogue(pages: DataFrame) -> DataFrame:
    """List each period's fields with the number of distinct pages that have a valid capture."""
    page_counts = (
        parse_board_pages(pages)
        .filter(F.isnull("problem"))
        .groupBy(*BOARD_KEY)
        .agg(F.count_distinct("page").alias("pages_captured"))
    )
    return (
        extract_field_names(pages)
        .join(page_counts, list(BOARD_KEY), "left")
        .fillna({"pages_captured": 0})
    )
