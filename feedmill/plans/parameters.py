"""Collection parameters, validated before any job starts."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.times import to_calendar_date

# Stage names used in the completion log and the lists of failed authors.
PROFILE_STAGE = "info"
EDGE_STAGE = "friend"
POST_STAGE = "post"
COMMENT_STAGE = "first_comment"
REPLY_STAGE = "second_comment"
DATED_STAGES = (POST_STAGE, COMMENT_STAGE, REPLY_STAGE)
STAGES = (PROFILE_STAGE, EDGE_STAGE, *DATED_STAGES)
STAGE_BY_DEPTH = {1: COMMENT_STAGE, 2: REPLY_STAGE}

# Maps each period type to its (input, storage) date formats.
PERIOD_FORMATS = {"week": ("%Y-%m-%d", "%Y%m%d"), "month": ("%Y-%m", "%Y%m")}


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"the start date {self.start} is after the end date {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> "DateRange":
        """Parse start and end dates in yyyy-MM-dd format."""
        return cls(_parse_date(start, "%Y-%m-%d"), _parse_date(end, "%Y-%m-%d"))

    def covers(self, timestamp_col: str) -> Column:
        """Return whether a wall-clock timestamp column falls within this range."""
        return to_calendar_date(timestamp_col).between(self.start, self.end)

    def matches(self) -> Column:
        """Return whether a row's ``start_date`` and ``end_date`` match this range exactly."""
        return (F.col("start_date") == self.start) & (F.col("end_date") == self.end)

    def feeds_of(self, authors: DataFrame) -> DataFrame:
        """Return each ``uid`` with this range as its ``start_date`` and ``end_date``."""
        date_cols = {"start_date": F.lit(self.start), "end_date": F.lit(self.end)}
        return authors.select("uid").withColumns(date_cols)


@dataclass(frozen=True)
class BoardPeriod:
    """The week or month of a set of leaderboards, with its date in the storage format."""

    period_type: str
    board_date: str

    @classmethod
    def parse(cls, period_type: str, date_str: str) -> "BoardPeriod":
        """Parse a week in yyyy-MM-dd format or a month in yyyy-MM format."""
        if period_type not in PERIOD_FORMATS:
            raise ValueError(
                f"the period type must be week or month, not {period_type!r}"
            )
        input_format, storage_format = PERIOD_FORMATS[period_type]
        return cls(
            period_type, _parse_date(date_str, input_format).strftime(storage_format)
        )

    def matches(self) -> Column:
        """Return whether a row belongs to this period."""
        return (F.col("period_type") == self.period_type) & (
            F.col("board_date") == self.board_date
        )


def _parse_date(date_str: str, date_format: str) -> date:
    parsed_date = datetime.strptime(date_str, date_format).date()
    if parsed_date.strftime(date_format) != date_str:
        raise ValueError(f"{date_str!r} does not match format {date_format!r}")
    return parsed_date


def validate_quota(quota: int) -> int:
    """Return the per-list account quota, raising ``ValueError`` if it is negative."""
    if quota < 0:
        raise ValueError(f"the edge quota must not be negative, but is {quota}")
    return quota


# Default parameters for the built-in queries.
DEFAULT_DAYS = DateRange.parse("2022-04-29", "2022-05-01")
DEFAULT_PERIOD = BoardPeriod.parse("week", "2022-04-18")
DEFAULT_MONTH = BoardPeriod.parse("month", "2022-03")
DEFAULT_EDGE_QUOTA = 2000
