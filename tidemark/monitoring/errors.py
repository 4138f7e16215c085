"""Group free-text error messages by pattern and likely root cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import TABLE_ID_COLUMNS
from tidemark.monitoring.reports import failed
from tidemark.operators.skew import skew_aware_join
from tidemark.session import materialize

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

# Messages that differ in a single token share a cause once that token has this many variants.
# Fewer variants may be distinct outcomes, such as "refused", "reset" and "unauthorized".
MIN_PARAMETER_VARIANTS = 6

# Stack trace content: indented frames, the traceback header and wrapper exceptions.
_STACK_TRACE_PATTERN = (
    r"(?s:\A.*\nCaused by:)|\n[ \t]+[^\n]*|Traceback \(most recent call last\):"
)

# Parameters are quoted values and tokens containing a digit or identifier, host or path separators.
# Exception classes and error codes look similar, but are preserved because they distinguish causes.
_ERROR_CLASS_OR_CODE_PATTERN = (
    r"(?:[\w$]+\.)*[A-Z][\w$]*(?:Error|Exception|Failure|Fault)\b|[A-Z]{2,}-?\d{3,}\b"
)
_CODE_LABEL_PATTERN = r"(?i:(?:code|errno|error|sqlstate|status)[:=]?)"
_PARAMETER_PATTERN = (
    r"""(?U)(?<!\w)(['"`]).*?\1|(?<!\S)"""
    rf"(?!{_ERROR_CLASS_OR_CODE_PATTERN}|\W?{_CODE_LABEL_PATTERN}\W?\d|(?<={_CODE_LABEL_PATTERN} )[0-9A-Z]+\W*(?!\S))"
    r"(?=\S*?(?:\d|\w[._/@=:]+\w))\S+"
)
# Matches an exception class or error code in a normalized template.
_SIGNIFICANT_TOKEN_PATTERN = r"\d|\w\.\w|\w(?:error|exception)\b"


def summarize_errors(runs: DataFrame) -> DataFrame:
    """Return failure, table and source counts and first and last occurrence per error pattern.

    A pattern is the first line of a message with its numbers masked.
    """
    first_line = F.substring_index(F.coalesce("error_message", F.lit("")), "\n", 1)
    pattern = F.regexp_replace(first_line, "[0-9]+", "#").alias("pattern")
    per_table = (
        runs.where(failed())
        .groupBy(pattern, *TABLE_ID_COLUMNS)
        .agg(
            F.count("*").alias("failures"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
    )
    return per_table.groupBy("pattern").agg(
        F.sum("failures").alias("failures"),
        F.count("*").alias("table_count"),
        F.count_distinct("source_alias").alias("source_count"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def infer_error_causes(runs: DataFrame) -> DataFrame:
    """Return one row per failed attempt, with its likely `cause` and that cause's failure count.

    Stack traces are dropped, and the table name, hosts, numbers and quoted values are masked.
    Other variable tokens, such as user names, are then inferred from the run log itself.
    Exception classes and error codes are never masked.
    """
    failures = runs.where(failed()).withColumn("template", _extract_message_template())
    failures = materialize(
        failures.select("id", *TABLE_ID_COLUMNS, "started_at", "template"), "failures"
    )
    causes = materialize(
        _generalize_templates(failures.groupBy("template").count()), "causes"
    )
    cause_counts = causes.groupBy("cause").agg(F.sum("count").alias("cause_failures"))
    failures_with_cause = skew_aware_join(failures, causes, ["template"], ["id"])
    return skew_aware_join(failures_with_cause, cause_counts, ["cause"], ["id"]).select(
        "id",
        *TABLE_ID_COLUMNS,
        "started_at",
        F.xxhash64("cause").alias("cause_id"),
        "cause",
        "cause_failures",
    )


def _extract_message_template() -> Column:
    """Strip the message's stack trace, replace parameters with wildcards and lowercase it."""
    text = F.regexp_replace("error_message", _STACK_TRACE_PATTERN, "")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"\s+", " "), F.lit(" "))
    qualified_name = F.concat_ws(".", "source_schema", "source_table")
    unqualified_name = F.concat(F.lit(" "), "source_table", F.lit(" "))
    text = F.replace(
        F.replace(text, qualified_name, F.lit("t0")), unqualified_name, F.lit(" t0 ")
    )
    text = F.lower(F.regexp_replace(text, _PARAMETER_PATTERN, WILDCARD))
    text = F.trim(F.regexp_replace(text, r"<\*> (?=<\*>)", ""))
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(NO_MESSAGE))


def _generalize_templates(templates: DataFrame) -> DataFrame:
    """Add each distinct template's `cause`, with a wildcard wherever similar templates vary.

    A token's context is a hash of all other tokens and their positions. Templates that differ in
    one token share that context, so grouping by it avoids pairwise comparisons.
    """
    hashes = F.transform(
        F.split("template", " "), lambda token, pos: F.xxhash64(pos, token)
    )
    tokens = (
        templates.select("template", hashes.alias("hashes"))
        .where("size(hashes) > 2")
        .selectExpr(
            "*", "aggregate(hashes, 0L, (whole, word) -> whole ^ word) AS whole"
        )
        .selectExpr(
            "template", "whole", "posexplode(split(template, ' ')) AS (place, word)"
        )
        .where(~F.col("word").rlike(_SIGNIFICANT_TOKEN_PATTERN))
        .selectExpr("template", "place", "whole ^ xxhash64(place, word) AS context")
    )
    parameter_contexts = (
        tokens.groupBy("context")
        .count()
        .where(F.col("count") >= MIN_PARAMETER_VARIANTS)
    )
    parameter_positions = (
        tokens.join(parameter_contexts, "context", "left_semi")
        .groupBy("template")
        .agg(F.collect_set("place").alias("parameters"))
    )
    masked_tokens = F.transform(
        F.split("template", " "),
        lambda token, pos: F.when(
            F.array_contains("parameters", pos), WILDCARD
        ).otherwise(token),
    )
    return templates.join(parameter_positions, "template", "left").select(
        *templates.columns, F.array_join(masked_tokens, " ").alias("cause")
    )
