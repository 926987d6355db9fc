"""Expressions for parsing the site's counts, such as ``1.2万``, and reading stored counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's count units: thousand, ten thousand, hundred million.
UNIT_MULTIPLIERS = {"千": 1e3, "万": 1e4, "亿": 1e8}

# Sentinel written for unknown counts when loading legacy files.
UNKNOWN_COUNT = -1

_UNIT_SUFFIXES = "".join(UNIT_MULTIPLIERS)
_MAX_BIGINT = 2**63 - 1


def compact_count(text: Column) -> Column:
    """Parse a number with an optional unit suffix; null if it is malformed or overflows a bigint.

    Plain integers are exact. Other values are scaled as doubles and truncated toward zero, so
    ``1.13万`` becomes 11299, consistent with previously stored rows.
    """
    multiplier = F.coalesce(
        *[
            F.when(text.endswith(suffix), factor)
            for suffix, factor in UNIT_MULTIPLIERS.items()
        ],
        F.lit(1.0),
    )
    scaled = F.rtrim(text, F.lit(_UNIT_SUFFIXES)).try_cast("double") * multiplier
    # The cast clamps 2**63 to the maximum bigint. No double equals that value, so it means overflow.
    truncated = F.nullif(scaled.try_cast("bigint"), F.lit(_MAX_BIGINT))
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint")).when(
        text.rlike(rf"\A-?[0-9]+(\.[0-9]+)?[{_UNIT_SUFFIXES}]?\z"), truncated
    )


def captured_count(text: Column) -> Column:
    """Parse a count from a captured comment, treating an empty string as 0."""
    return F.when(text == "", 0).otherwise(compact_count(text))


def legacy_count(text: Column) -> Column:
    """Parse a count from a legacy file, mapping blank and invalid values to ``UNKNOWN_COUNT``."""
    return F.coalesce(compact_count(text), F.lit(UNKNOWN_COUNT))


def null_if_negative(name: str) -> Column:
    """Return a stored count, or null if it is negative (unknown)."""
    return F.when(F.col(name) >= 0, F.col(name))


def known_or_zero(name: str) -> Column:
    """Return a stored count, replacing unknown values with 0 so they do not affect sums."""
    return F.greatest(name, F.lit(0))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint; null for any other input."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
