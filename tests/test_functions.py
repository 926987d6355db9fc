"""Edge-case tests for column expressions."""

import html
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedmill.functions import counts, markup, payloads, text, times
from tests.support import make_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Assert that an expression maps each input to its expected value, with ANSI on and off."""

    def assert_expression(expression, expected: dict):
        df = make_df(spark, "text string", [(value,) for value in expected])
        assert dict(df.select("text", expression(F.col("text"))).collect()) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_compact_counts(check):
    valid_cases = {
        "20": 20,
        "007": 7,
        "-1": -1,
        "20千": 20_000,
        "20万": 200_000,
        "30亿": 3_000_000_000,
        "1.13万": 11299,
        "20.1": 20,
        "-0.9": 0,
        "-1.5千": -1500,
        "123.0": 123,
        "9007199254740993": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "10万+",
        "1千万",
        "nan",
        "1d",
        "1e3",
        " 5",
        "5\n",
        "+5",
        ".5",
        "5.",
        "万",
        "１２",
        "9223372036854775808",
        "9223372036854775808.0",
        "999999999999亿",
    ]
    check(counts.compact_count, valid_cases | dict.fromkeys(invalid_inputs))


def test_compact_counts_match_double_arithmetic(check):
    rng = random.Random(1)
    numbers = [f"{rng.uniform(-999, 9999):.{rng.randint(1, 4)}f}" for _ in range(700)]
    expected = {
        number + unit: int(float(number) * multiplier)
        for number in numbers
        for unit, multiplier in counts.UNIT_MULTIPLIERS.items()
    }
    check(counts.compact_count, expected)


def test_count_parsers_differ_only_on_missing_or_invalid_input(check):
    check(counts.captured_count, {"": 0, "abc": None, None: None, "2千": 2000})
    check(counts.legacy_count, {"": -1, "abc": -1, None: -1, "2千": 2000})


def test_source_time_preserves_wall_clock_time(check):
    check(
        times.source_time,
        {
            "Fri Jan 24 00:19:02 +0800 2020": datetime(2020, 1, 24, 0, 19, 2),
            "Mon Dec 31 23:59:59 -0500 2022": datetime(2022, 12, 31, 23, 59, 59),
            "Tue Feb 29 10:00:00 +0800 2022": None,
            "Fri Foo 24 00:19:02 +0800 2020": None,
            "Fri Jan 24 24:00:00 +0800 2020": None,
            "Fri Jan 24 00:19:60 +0800 2020": None,
            "just now": None,
        },
    )


def test_strict_timestamp_and_date_parsing(check):
    malformed = [
        "2022-5-1 08:00:00",
        "2022-05-01 08:00:00 ",
        "2022-05-01T08:00:00",
        "",
        None,
    ]
    check(
        lambda col: times.parse_strict_timestamp(col, times.SECOND_PRECISION_PATTERN),
        {"2022-05-01 08:00:00": datetime(2022, 5, 1, 8), "2022-05-01 08:00": None}
        | dict.fromkeys(malformed),
    )
    check(
        times.strict_date,
        {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020": None},
    )
    check(
        times.compact_date,
        {"20220504": date(2022, 5, 4), "202205": None, "00000101": None},
    )


def test_html_to_text(check):
    check(
        markup.html_to_text,
        {
            'a<img alt="[x]">b<img alt="[y]">': "[x][y]ab",
            "p☞q>r": "pr",
            "p☞q": "p<q",
            "a <br\n/>&amp; <>": "a &amp; <>",
            "": "",
            None: None,
        },
    )


def test_only_unicode_escapes_are_decoded(check):
    check(
        markup.decode_unicode_escapes,
        {
            r"阿云": "阿云",
            r"a🎈": "a🎈",
            '\\u0041 "q" \\n \\/ \\u12 \n\\': 'A "q" \\n \\/ \\u12 \n\\',
            "plain": "plain",
            None: None,
        },
    )


def test_entities_are_decoded_once(check):
    escaped = [
        "&amp;quot;",
        "&quot;&lt;&#x27;&#38;lt;",
        "&eacute;&nbsp;&#x1F388;",
        "a & b &zz; &",
        "",
    ]
    check(markup.decode_entities, {value: html.unescape(value) for value in escaped})
    check(
        markup.decode_entities, {"&#xD800;&#9999999;": "&#xD800;&#9999999;", None: None}
    )


def test_no_match_differs_from_empty_match(check):
    pattern = markup.script_pattern('<b class="x">{value}</b>')
    check(
        lambda col: markup.extract_first_match(col, pattern),
        {
            r"<b class=\"x\">1<\/b><b class=\"x\">2<\/b>": "1",
            r"<b class=\"x\"><\/b>": "",
            "b": None,
        },
    )


def test_topics_and_mentions(check):
    check(
        lambda col: markup.join_with_commas(text.extract_topic_spans(col)),
        {
            "a##b#c#": "##,#c#",
            "#a\rb#": "#a\rb#",
            "#a\nb#c#": "#c#",
            "#x": None,
            "none": None,
        },
    )
    check(text.topics, {"#a,b#,##,#A#,#a,b#,#open": ["a,b", "A"], "": [], None: None})
    check(text.mentions, {"@a @a @b@c @d\n@e": ["a", "c"], "@ x": []})
    check(
        text.terms,
        {"山水山水, Tea a": ["山水", "水山", "tea"], "[笑脸]#茶山水#!": ["#茶山水#"]},
    )


def test_json_error_classification(check):
    def get_error(body):
        parsed = payloads.parse_json_object(body, "ok bigint, data array<bigint>")
        return payloads.get_json_error(body, parsed, parsed["data"].isNotNull())

    # These payloads are intentionally malformed.
    malformed = [
        " ",
        "null",
        "[]",
        '[{"data":[]}]',
        '{"data":[]',
        '{"data":[]}}',
        '{"data":[]} x',
        '{"data":[]}{}',
        '{"data":[]},{}',
        "{'data':[]}",
        '{"data":[],"x":NaN}',
        "<html>",
    ]
    check(
        get_error,
        {
            ' {"data":[]}\n': None,
            '{"ok":{},"data":["1"]}': None,
            None: "no_body",
            "": "no_body",
            '{"ok":0}': "refused",
            "{}": "missing_data",
            '{"ok":1,"data":""}': "missing_data",
        }
        | dict.fromkeys(malformed, "not_json"),
    )


def test_json_type_mismatch_does_not_affect_other_fields(check):
    check(
        lambda body: payloads.parse_json_object(
            body, "a bigint, b struct<c: boolean>, d string"
        ),
        {
            '{"a":"11","b":{"c":true},"d":5}': (11, (True,), "5"),
            '{"a":"far","b":[1],"d":"kept"}': (None, None, "kept"),
        },
    )
