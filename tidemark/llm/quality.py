"""Quality filtering with a short-circuit rule cascade, ordered by measured rejections per cost.

A text passes if no rule rejects it. Rule order affects only the evaluation cost, not whether a text
passes: the cascade is a single CASE expression that stops at the first rule that rejects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text_measures as measure
from tidemark.llm.expressions import bind

# A rule takes a text, which is never null, and returns true to reject it.
type Rule = Callable[[Column], Column]

MIN_WORDS = 50
MAX_REPEATED_WORD_RATIO = 0.5
MAX_REPEATED_LINE_RATIO = 0.5
MAX_SYMBOL_RATIO = 0.04
MAX_UPPERCASE_RATIO = 0.35
MAX_DIGIT_PUNCTUATION_RATIO = 0.5
MEAN_WORD_LENGTH_BOUNDS = (2, 15)


def too_short(text: Column) -> Column:
    return F.size(measure.words(text)) < MIN_WORDS


def repeated_phrases(text: Column) -> Column:
    return bind(
        measure.words(text),
        lambda words: measure.count_repeated_words(words)
        > MAX_REPEATED_WORD_RATIO * F.size(words),
    )


def repeated_lines(text: Column) -> Column:
    return bind(
        measure.split_non_blank_lines(text),
        lambda lines: measure.count_repeats(lines)
        > MAX_REPEATED_LINE_RATIO * F.size(lines),
    )


def odd_word_length(text: Column) -> Column:
    mean = bind(
        measure.words(text), lambda w: F.try_divide(measure.total_length(w), F.size(w))
    )
    return ~mean.between(*MEAN_WORD_LENGTH_BOUNDS)


def make_char_ratio_rule(max_ratio: float, char_class: str) -> Rule:
    """Build a rule that rejects texts where a character class makes up more than `max_ratio`."""
    return lambda text: measure.count_characters(
        text, char_class
    ) > max_ratio * F.length(text)


BASE_RULES: Mapping[str, Rule] = {
    "too_short": too_short,
    "repeated_phrases": repeated_phrases,
}
STYLE_RULES: Mapping[str, Rule] = {
    "repeated_lines": repeated_lines,
    "odd_word_length": odd_word_length,
    "symbols": make_char_ratio_rule(MAX_SYMBOL_RATIO, measure.SYMBOL_PATTERN),
    "shouting": make_char_ratio_rule(MAX_UPPERCASE_RATIO, r"\p{Lu}"),
    "not_prose": make_char_ratio_rule(MAX_DIGIT_PUNCTUATION_RATIO, r"[\p{N}\p{P}]"),
}
ALL_RULES: Mapping[str, Rule] = {**BASE_RULES, **STYLE_RULES}


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost per text and its rejection rate among the texts that reach it."""

    name: str
    rule: Rule
    nanoseconds: float
    rejects: float


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = ALL_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Profile every rule on about `sample_rows` texts and order the rules to minimize cost.

    A single job measures both cost and rejections. Executors time each rule, and the driver
    collects one row per combination of rule results. An empty sample preserves the given order.
    """
    if not rules:
        return []

    def profile_rules(text: Column) -> Column:
        timed_results = [
            F.struct(
                _nano_time().alias("began"),
                F.coalesce(rule(text), F.lit(False)).alias("rejects"),
                _nano_time().alias("ended"),
            )
            for rule in rules.values()
        ]
        return F.array(*timed_results)

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed
    )
    profiles = F.col("tried")
    elapsed_ns = [
        F.sum(profiles[i]["ended"] - profiles[i]["began"]) for i in range(len(rules))
    ]
    groups = (
        sample.select(bind(_text_or_empty(), profile_rules).alias("tried"))
        .groupBy(profiles["rejects"].alias("verdicts"))
        .agg(F.count("*").alias("texts"), F.array(*elapsed_ns).alias("spent"))
        .collect()
    )
    num_texts = max(1, sum(group.texts for group in groups))
    costs = {
        name: sum(g.spent[i] for g in groups) / num_texts
        for i, name in enumerate(rules)
    }
    outcome_counts = {
        frozenset(
            name for name, rejected in zip(rules, group.verdicts) if rejected
        ): group.texts
        for group in groups
    }
    return order_rules(rules, costs, outcome_counts)


def order_rules(
    rules: Mapping[str, Rule],
    costs: Mapping[str, float],
    outcome_counts: Mapping[frozenset[str], int],
) -> list[CascadeStep]:
    """Order rules greedily by rejections per cost, given the text count per set of failed rules.

    A rule is credited only with texts that no earlier rule rejects, so if two rules reject the
    same texts, the more expensive one moves to the end.
    """
    steps, remaining = [], list(rules)
    while remaining:
        rejections = {
            name: sum(n for failed, n in outcome_counts.items() if name in failed)
            for name in remaining
        }
        best = max(
            remaining,
            key=lambda name: (rejections[name] / max(costs[name], 1), -costs[name]),
        )
        rejection_rate = rejections[best] / max(1, sum(outcome_counts.values()))
        steps.append(CascadeStep(best, rules[best], costs[best], rejection_rate))
        remaining.remove(best)
        outcome_counts = {
            failed: n for failed, n in outcome_counts.items() if best not in failed
        }
    return steps


def first_failed_rule(cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects the row's `text`, or null if none does."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in cascade:
        case_expr = case_expr.when(bind(_text_or_empty(), step.rule), step.name)
    return case_expr


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = ALL_RULES
) -> DataFrame:
    """Return the rows whose full `text` passes all rules, with their columns unchanged.

    A null text is treated as empty, which the default rules reject as too short. Duplicate rows
    all get the same result, and other columns are ignored. Empty input produces empty output.
    """
    return docs.where(first_failed_rule(plan_cascade(docs, rules)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """Add the `compute_text_metrics` columns, `base_failed` and `kept` to every row.

    `kept` matches `filter_by_quality`. The base rules are evaluated from the metrics, so the
    cascade runs only the style rules, and only on texts that passed. A null text is treated as
    empty. Input columns with the same name as an output column are replaced.
    """
    failed_style_rule = first_failed_rule(plan_cascade(docs, STYLE_RULES))

    def add_quality_flags(metrics: Column) -> Column:
        too_repetitive = (
            metrics["n_repeat_words"] > MAX_REPEATED_WORD_RATIO * metrics["n_words"]
        )
        failed = (metrics["n_words"] < MIN_WORDS) | too_repetitive
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & failed_style_rule.isNull()
        )

    results = F.inline(
        F.transform(
            F.array(measure.compute_text_metrics(F.col("text"))), add_quality_flags
        )
    )
    return docs.drop(*docs.select(results).columns).select("*", results)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _nano_time() -> Column:
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
