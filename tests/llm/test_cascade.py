"""Test text metrics, rule ordering by cost and selectivity, and order-independent filter results."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from feedmill.llm import cascade
from feedmill.llm.cascade import RULES, Rule, Step
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

REPORT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def as_steps(rules):
    return [Step(rule, 1, 0) for rule in rules]


def reference_text_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(map("".join(words).count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    fragments = ["a ", "b ", "a ", "b\n", "a\r\n", " \n", "#"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 8,
        "la " * 9,
        " ".join(prose(1, 60_000) + prose(1, 20)),
    ]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "words", "row", "n_words", "kept"
    )
    result_df = cascade.with_filter_results(
        docs_df, cascade.ordered(docs_df, report=REPORT_COLUMNS), REPORT_COLUMNS
    )
    assert collect_sorted(result_df, "doc_id", *REPORT_COLUMNS) == [
        (doc_id, *reference_text_metrics(text)) for doc_id, text in rows
    ]
    assert collect_sorted(result_df.select("words", "row").distinct()) == [
        ("extra", "extra")
    ]


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    words = prose(2, 60)
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repetitive": " ".join(words + words[:12]),
        "short_words": " ".join(
            f"w{n % 7}" if n % 3 else chr(0x3B1 + n) for n in range(21)
        ),
        "long_words": " ".join(word * 4 for word in words),
        "symbols": "# ".join(words),
        "few_letters": " 1234 ".join(words),
        "shouting": " ".join(words).replace("w", "WW").upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "\nagain\n".join(words),
        "bullet_list": "".join(f"- {word} and {word} too\n" for word in words),
        "teasers": "...\n".join(words),
    }
    docs_df = documents(spark, text_by_rule.values())
    for rules in (RULES, RULES[::-1]):
        result_df = cascade.with_filter_results(docs_df, as_steps(rules))
        actual = collect_sorted(result_df, "doc_id", "rejected_by", "kept")
        assert actual == [
            (doc_id, name, name is None) for doc_id, name in enumerate(text_by_rule)
        ]


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    def slow_predicate(get_metric):
        sleep = F.java_method(
            F.lit("java.lang.Thread"), F.lit("sleep"), F.lit(20).cast("bigint")
        )
        return sleep.isNotNull() & (get_metric("n_words") < 40)

    rules = [
        Rule("never", lambda get_metric: get_metric("n_words") < 0),
        Rule("slow", slow_predicate),
        Rule("cheap", lambda get_metric: get_metric("n_words") < 30),
    ]
    docs_df = documents(spark, ["word " * count for count in range(50)])
    steps = cascade.ordered(docs_df, rules)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.6),
        ("slow", 0.5),
        ("never", 0),
    ]
    assert steps[1].nanoseconds >= 20e6


def test_later_rules_are_not_evaluated_for_rejected_rows(spark):
    raising_rule = Rule(
        "fatal",
        lambda get_metric: F.assert_true(get_metric("n_words") >= 20).isNotNull(),
    )
    docs_df = documents(spark, ["too short", "long " * 20])
    result_df = cascade.with_filter_results(
        docs_df, as_steps([cascade.TOO_SHORT, raising_rule])
    )
    assert collect_sorted(result_df, "doc_id", "kept") == [(0, False), (1, True)]


def test_empty_input_preserves_rule_order(spark):
    steps = cascade.ordered(documents(spark, []))
    assert tuple(step.rule for step in steps) == RULES
    assert not cascade.with_filter_results(documents(spark, []), steps).count()
