"""Extract topics, mentions and other features from plain text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.markup import extract_all_matches

_WHITE_SPACE = " \t\r\n"
_TOPIC_SPAN_PATTERN = r"(#[^#\n]*#)"


def extract_topic_spans(content: Column) -> Column:
    """Return a post's single-line ``#…#`` spans, including delimiters and duplicates."""
    return extract_all_matches(content, _TOPIC_SPAN_PATTERN)


def topics(content_topics: Column) -> Column:
    """Return the distinct, non-empty topics of a stored post. Topics may contain commas."""
    return F.array_distinct(
        F.array_remove(extract_all_matches(content_topics, r"#([^#]*)#"), "")
    )


def mentions(content: Column) -> Column:
    """Return the distinct names mentioned as ``@name`` followed by a space."""
    return F.array_distinct(extract_all_matches(content, f"@([^@{_WHITE_SPACE}]+) "))


def wording(content: Column) -> Column:
    """Normalise text for duplicate detection: remove whitespace and lowercase ASCII letters."""
    return F.translate(
        content, string.ascii_uppercase + _WHITE_SPACE, string.ascii_lowercase
    )


def terms(content: Column) -> Column:
    """Tokenise text into distinct terms for use as model features.

    Each topic is a single term and emoticon labels are dropped. Chinese has no spaces, so it is
    split into character bigrams; other scripts are split into words.
    """
    plain_text = F.regexp_replace(content, rf"{_TOPIC_SPAN_PATTERN}|\[\p{{L}}+\]", " ")
    bigrams = extract_all_matches(plain_text, r"(?=(\p{IsHan}{2}))")
    words = extract_all_matches(F.lower(plain_text), r"([\p{L}&&\P{IsHan}]{2,})")
    return F.array_distinct(F.concat(extract_topic_spans(content), bigrams, words))
