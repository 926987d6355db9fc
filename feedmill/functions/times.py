"""Strict parsers for dates and wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"

# Format patterns for ``parse_strict_timestamp``.
MINUTE_PRECISION_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d"
SECOND_PRECISION_PATTERN = rf"{MINUTE_PRECISION_PATTERN}:\d\d"
OPTIONAL_SECONDS_PATTERN = rf"{MINUTE_PRECISION_PATTERN}(:\d\d)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_strict_timestamp(text: Column, pattern: str) -> Column:
    """Parse a valid, zero-padded timestamp that fully matches ``pattern``; null otherwise."""
    return F.when(_is_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def strict_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format; null if invalid."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse a date in yyyyMMdd format; null if invalid."""
    date_text = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    return F.when(
        _is_full_match(text, rf"{_YEAR_PATTERN}\d{{4}}"), date_text.try_cast("date")
    )


def source_time(text: Column) -> Column:
    """Parse a timestamp like ``Fri Apr 29 08:05:09 +0800 2022``, ignoring weekday and UTC offset."""
    month = F.array_position(F.lit(list(MONTHS)), text.substr(5, 3)).cast("string")
    timestamp_text = F.concat_ws("-", text.substr(27, 4), month, text.substr(9, 11))
    pattern = (
        rf"[A-Za-z]{{3}} [A-Za-z]{{3}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} {_YEAR_PATTERN}"
    )
    return F.when(
        _is_full_match(text, pattern), timestamp_text.try_cast("timestamp_ntz")
    )


def to_calendar_date(timestamp_col: str) -> Column:
    """Return the calendar date of a wall-clock timestamp column."""
    return F.col(timestamp_col).cast("date")


def to_week_start(timestamp_col: str) -> Column:
    """Truncate a wall-clock timestamp column to the Monday of its week."""
    return F.trunc(to_calendar_date(timestamp_col), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")
