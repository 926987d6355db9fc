"""Counts that describe a text's quality, as built-in expressions of ``text`` and its ``words``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.binding import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window that the text has twice or more, the first one included.

    Most texts have none, which the hashes of their windows prove. Only the others are sorted.
    """
    count = F.size(words) - window + 1

    def windows(of: Column, make: Callable[..., Column]) -> Column:
        # A slice inside a lambda would copy the whole array for every window.
        starts = F.sequence(F.lit(0), count - 1)
        return F.transform(
            starts, lambda at: make(at, *(of[at + n] for n in range(window)))
        )

    def spelled(at: Column, *parts: Column) -> Column:
        return F.struct(F.concat_ws(" ", *parts).alias("words"), at.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return one["words"].isin(
                *(F.get(ordered, at + side)["words"] for side in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def gained(start: Column, at: Column) -> Column:
            return F.least(start - F.get(starts, at - 1), F.lit(window))

        return F.aggregate(
            F.transform(starts, gained), F.lit(0), lambda total, one: total + one
        )

    hashes = bind(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda each: windows(each, lambda _, *parts: F.xxhash64(*parts)),
    )
    exact = bind(bind(F.sort_array(windows(words, spelled)), repeated_starts), covered)
    return F.when(
        (count < 2) | (F.size(F.array_distinct(hashes)) == count), 0
    ).otherwise(exact)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _make_match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: F.regexp_count(text, F.lit(pattern))


def _count_duplicate_lines(text: Column, _: Column) -> Column:
    return bind(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_consecutive_repeats(_: Column, words: Column) -> Column:
    return F.size(F.filter(words, lambda word, at: word == F.get(words, at - 1)))


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: F.length(F.concat_ws("", words)),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_lines": lambda text, _: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": lambda _, words: count_repeated_words(words),
    "n_echoed_words": _count_consecutive_repeats,
    "n_lettered_words": _make_match_counter(r"\p{L}\S*"),
    "n_shouted_words": _make_match_counter(r"\p{Lu}{2,}+(?!\p{Ll})\S*"),
    "n_bullet_lines": _make_match_counter(r"(?md)^[ \t]*+[-*•‣◦▪] "),
    "n_ellipsis_lines": _make_match_counter(r"(?md)(?:\.\.\.|…)[ \t\r]*+$"),
}
