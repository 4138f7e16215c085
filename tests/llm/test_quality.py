from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, generate_words, text
from tests.support import values
from tidemark.llm import quality

# Synthetic low-quality texts, keyed by the rule that must reject them.
LOW_QUALITY_TEXTS = {
    "too_short": text(1, 49),
    "repeated_phrases": " ".join([text(2, 10)] * 8),
    "repeated_lines": text(3, 80) + "\nmenu" * 9,
    "odd_word_length": " ".join(word * 5 for word in generate_words(4, 60)),
    "symbols": " | ".join(generate_words(5, 60)),
    "shouting": text(6, 60).upper(),
    "not_prose": " ".join(str(n * 7919) for n in range(60)),
}


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(frame):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#<",
        "\xa0",
        "\x85",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [None, "", "a a a a", text(0, 30_000) + " x y z" * 500]
    report = quality.quality_report(frame(DOCS_SCHEMA, *enumerate(texts))).drop("text")
    assert [row[1:6] for row in values(report)] == list(map(plain_counts, texts))


def test_each_rule_rejects_low_quality_text_and_accepts_prose(frame):
    docs = frame(
        "name string, text string", *LOW_QUALITY_TEXTS.items(), ("prose", text(7, 50))
    )
    rule_columns = [
        rule(F.col("text")).alias(name) for name, rule in quality.ALL_RULES.items()
    ]
    for row in docs.select("name", *rule_columns).collect():
        assert not any(row[1:]) if row.name == "prose" else row[row.name]


def test_filter_and_report_agree_on_edge_case_rows(frame):
    invalid_rows = [
        (n, body, "x") for n, body in enumerate([*LOW_QUALITY_TEXTS.values(), None, ""])
    ]
    valid_rows = [
        (None, text(8, 50), None),
        (20, text(9, 70), "y"),
        (20, text(9, 70), "y"),
    ]
    docs = frame(f"{DOCS_SCHEMA}, kept string", *invalid_rows, *valid_rows)
    assert values(quality.filter_by_quality(docs)) == valid_rows
    assert values(quality.quality_report(docs).where("kept"), "doc_id") == [
        (None,),
        (20,),
        (20,),
    ]
    assert quality.filter_by_quality(frame(DOCS_SCHEMA)).count() == 0
    assert quality.quality_report(frame(DOCS_SCHEMA)).count() == 0


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 100, "twin": 12, "cheap": 10, "idle": 1}
    outcomes = {
        frozenset(): 60,
        frozenset({"cheap", "twin"}): 20,
        frozenset({"dear"}): 20,
    }
    steps = quality.order_rules(dict.fromkeys(costs), costs, outcomes)
    expected = [("cheap", 0.2), ("dear", 0.25), ("idle", 0), ("twin", 0)]
    assert [(step.name, step.rejects) for step in steps] == expected


def test_cascade_orders_rules_by_measured_cost(frame):
    docs = frame(DOCS_SCHEMA, *((n, "spam and eggs " * 3000) for n in range(200)))
    rules = {
        "slow": quality.repeated_phrases,
        "quick": lambda text: text.startswith("spam"),
    }
    quick_step, slow_step = quality.plan_cascade(docs, rules)
    assert (quick_step.name, quick_step.rejects, slow_step.rejects) == ("quick", 1, 0)


def test_cascade_short_circuits_on_first_failed_rule(spark):
    steps = [
        quality.CascadeStep("short", quality.too_short, 1, 1),
        quality.CascadeStep("never", lambda text: F.raise_error(text).isNull(), 1, 0),
    ]
    docs = spark.range(2).select(F.col("id").cast("string").alias("text"))
    assert values(docs.select(quality.first_failed_rule(steps))) == [
        ("short",),
        ("short",),
    ]
