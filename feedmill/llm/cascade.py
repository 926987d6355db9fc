"""Quality rules as a short-circuit cascade, with built-in functions only.

A document goes if any rule rejects it, so the order of the rules changes the cost but never the
verdict. Each rule is timed on a sample, and the one that rejects most per nanosecond runs first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.binding import with_columns_no_pushdown
from feedmill.llm.measures import MEASURES, split_words

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds its condition from a function that gives each measure by name."""

    name: str
    rejects: Callable[[Measure], Column]


@dataclass(frozen=True)
class Step:
    """A rule with its time per document, and the share it rejects of those that reach it."""

    rule: Rule
    nanoseconds: float
    rejection: float


def max_ratio_rule(name: str, part: str, percent: int, whole: str) -> Rule:
    """Reject a document in which one measure is more than ``percent`` of another."""
    return Rule(name, lambda measure: 100 * measure(part) > percent * measure(whole))


def min_ratio_rule(name: str, part: str, percent: int, whole: str) -> Rule:
    """Reject a document in which one measure is less than ``percent`` of another."""
    return Rule(name, lambda measure: 100 * measure(part) < percent * measure(whole))


TOO_SHORT = Rule("too_short", lambda measure: measure("n_words") < 20)
REPETITIVE = max_ratio_rule("repetitive", "n_repeat_words", 30, "n_words")

# For prose in scripts that use spaces; most follow the filters of Rae and others (2021).
RULES = (
    TOO_SHORT,
    REPETITIVE,
    min_ratio_rule("short_words", "word_chars", 250, "n_words"),
    max_ratio_rule("long_words", "word_chars", 1200, "n_words"),
    max_ratio_rule("symbols", "n_symbols", 10, "n_words"),
    min_ratio_rule("few_letters", "n_lettered_words", 70, "n_words"),
    max_ratio_rule("shouting", "n_shouted_words", 40, "n_words"),
    max_ratio_rule("stuttering", "n_echoed_words", 25, "n_words"),
    max_ratio_rule("duplicate_lines", "n_dup_lines", 30, "n_lines"),
    max_ratio_rule("bullet_list", "n_bullet_lines", 90, "n_lines"),
    max_ratio_rule("teasers", "n_ellipsis_lines", 30, "n_lines"),
)


def ordered(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[Step]:
    """Order the rules by rejection per cost, measured on about ``sample_size`` documents.

    Rules often reject the same documents, so each is credited only with those that the rules before
    it let pass. Measures in ``report`` are computed for every row anyway and count as free. Ties,
    such as between rules that reject nothing, go to the cheaper rule, then to the earlier.
    """
    share = min(sample_size / max(docs.count(), 1), 1.0)
    rows, measure = _compute_measures(docs.select("text").sample(share, seed=0), report)
    # An array is filled from left to right, so each verdict lies between two readings of the clock.
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")
    readings = [
        part for rule in rules for part in (clock, rule.rejects(measure).cast("bigint"))
    ]
    trace = with_columns_no_pushdown(rows, {"trace": F.array(*readings, clock)})
    numbers = range(len(rules))
    verdicts = F.array(*(F.col("trace")[2 * n + 1] for n in numbers))
    times = [F.sum(F.col("trace")[2 * n + 2] - F.col("trace")[2 * n]) for n in numbers]
    outcomes = trace.groupBy(verdicts).agg(F.count("*"), F.array(*times)).collect()

    sampled = max(sum(count for _, count, _ in outcomes), 1)
    costs = {
        n: max(sum(spent[n] for *_, spent in outcomes) / sampled, 1) for n in numbers
    }
    steps = []
    while costs:
        rejected = {
            n: sum(count for failed, count, _ in outcomes if failed[n]) for n in costs
        }
        best = max(costs, key=lambda n: (rejected[n] / costs[n], -costs[n]))
        reaching = max(sum(count for _, count, _ in outcomes), 1)
        steps.append(Step(rules[best], costs.pop(best), rejected[best] / reaching))
        outcomes = [outcome for outcome in outcomes if not outcome[0][best]]
    return steps


def with_filter_results(
    docs: DataFrame, steps: Sequence[Step], report: Sequence[str] = ()
) -> DataFrame:
    """Add the measures in ``report``, ``kept``, and ``rejected_by``, the first rule that objects.

    Later rules are not evaluated for a rejected row, nor are the measures that only they need. Each
    row is judged alone and on its whole text, so repeated rows get equal results. A null text is an
    empty one, whose measures are 0. No rows give no rows.
    """
    rows, measure = _compute_measures(docs.drop(*report, "rejected_by", "kept"), report)
    objections = [F.when(step.rule.rejects(measure), step.rule.name) for step in steps]
    rows = with_columns_no_pushdown(
        rows, {"rejected_by": F.coalesce(*objections, F.lit(None).cast("string"))}
    )
    return rows.select(
        "row.*", *report, "rejected_by", F.isnull("rejected_by").alias("kept")
    )


def _compute_measures(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, Measure]:
    def computed(name: str) -> Column:
        return MEASURES[name](F.col("text"), F.col("words")).cast("bigint")

    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = with_columns_no_pushdown(rows, {"words": split_words(F.col("text"))})
    if report:
        rows = with_columns_no_pushdown(rows, {name: computed(name) for name in report})
    return rows, lambda name: F.col(name) if name in report else computed(name)
