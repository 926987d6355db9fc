"""Parse feed pages, which list an author's posts as a sequence of items in script markup."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.extract.records import explode_records
from feedmill.functions.binding import bind, with_columns_no_pushdown
from feedmill.functions.counts import compact_count
from feedmill.functions.markup import (
    extract_all_matches,
    join_with_commas,
    decode_unicode_escapes,
    extract_first_match,
    unescape_slashes,
    script_pattern,
)
from feedmill.functions.payloads import check_required_columns, is_blank
from feedmill.functions.times import (
    MINUTE_PRECISION_PATTERN,
    to_calendar_date,
    parse_strict_timestamp,
)
from feedmill.operators.sizing import repartition_small_input

FieldExtractor = Callable[[Column], Column]

# Markup patterns for a feed item, the pinned flag and an image.
ITEM_PATTERN = script_pattern(
    '<div action-data="cur_visible=0"   {value}<div node-type="feed_list_repeat"'
)
PINNED_PATTERN = script_pattern('feedtype="top"')
IMAGE_PATTERN = script_pattern('<img{skip}src="{value}"')


def _make_field_extractor(
    template: str, converter: FieldExtractor | None = None
) -> FieldExtractor:
    def extract_field(item: Column) -> Column:
        raw_value = extract_first_match(item, script_pattern(template))
        return bind(raw_value, converter) if converter else raw_value

    return extract_field


def _make_counter_extractor(node_type: str) -> FieldExtractor:
    """Build a counter extractor that defaults to 0, since the site shows a label instead of 0."""
    return _make_field_extractor(
        f'node-type="{node_type}"><em>{{value}}</em>',
        lambda text: F.coalesce(compact_count(text), F.lit(0)),
    )


def _extract_images(item: Column) -> Column:
    """Return an item's comma-separated image URLs, skipping the first (the author's avatar)."""
    image_urls = F.filter(
        extract_all_matches(item, IMAGE_PATTERN), lambda _, index: index > 0
    )
    return unescape_slashes(join_with_commas(image_urls))


# Extractor for each field of a feed item.
ITEM_FIELDS: Mapping[str, FieldExtractor] = {
    "mid": _make_field_extractor('mid="{value}"'),
    "pinned": lambda item: item.rlike(PINNED_PATTERN),
    "screen_name": _make_field_extractor('nick-name="{value}"', decode_unicode_escapes),
    "created_at": _make_field_extractor(
        '<div class="WB_from S_txt2">{skip}title="{value}"',
        lambda text: parse_strict_timestamp(text, MINUTE_PRECISION_PATTERN),
    ),
    "app_source": _make_field_extractor(
        "app_source{skip}>{value}</a>", decode_unicode_escapes
    ),
    "pictures": _extract_images,
    "forward_count": _make_counter_extractor("forward_btn_text"),
    "comment_count": _make_counter_extractor("comment_btn_text"),
    "like_count": _make_counter_extractor("like_status"),
}


def get_feed_error() -> Column:
    """Return why a feed capture is invalid, or null. Truncated bodies may hold complete items."""
    body = F.col("body")
    return F.when(is_blank(body), "no_body").when(
        ~body.endswith("</script>"), "cut_off"
    )


def parse_feed_pages(
    pages: DataFrame, fields: Sequence[str] = tuple(ITEM_FIELDS)
) -> DataFrame:
    """Add ``problem`` and ``items``, which holds a struct of the given fields per complete item."""
    items = F.transform(
        extract_all_matches(F.col("body"), ITEM_PATTERN),
        lambda item: F.struct(
            *[ITEM_FIELDS[name](item).alias(name) for name in fields]
        ),
    )
    return with_columns_no_pushdown(
        repartition_small_input(pages, "capture_id"),
        {"problem": get_feed_error(), "items": items},
    )


def extract_item_rows(
    pages: DataFrame,
    fields: Sequence[str] = tuple(ITEM_FIELDS),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per complete item in every capture, valid or not, without deduplicating."""
    records = explode_records(parse_feed_pages(pages, fields), "items", keep_empty)
    return records.select("*", "record.*").drop("record")


def is_post() -> Column:
    """Return whether an item is a regular feed post.

    Pinned items are excluded because they appear at the top of the feed regardless of date.
    """
    return ~F.col("pinned") & F.isnotnull("mid")


def get_item_rejection_reason() -> Column:
    """Return the reason a post item cannot be stored, or null if it is valid."""
    in_date_range = to_calendar_date("created_at").between(
        F.col("start_date"), F.col("end_date")
    )
    return F.coalesce(
        check_required_columns(["screen_name", "created_at"]),
        F.when(~in_date_range, "outside_range"),
    )
