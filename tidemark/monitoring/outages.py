"""Detect failure streaks and missed runs per table, and incidents per source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start, minute_index, minutes_between
from tidemark.model import ERROR, OK, TABLE_ID_COLUMNS
from tidemark.monitoring.reports import failed, is_successful
from tidemark.operators.state import attempt_order

INCIDENT_GAP_MINUTES = 10

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive errors, with the recovery time if there is one.

    To avoid sorting a table's full history in one task, attempts are partitioned by hour and split
    into segments of errors followed by a success. Only an hour's first and last segments can be
    part of a longer streak, so only those two are merged across hours.
    """
    attempts = runs.where(F.col("status").isin(OK, ERROR))
    attempts = attempts.withColumn("hour", hour_start(F.col("started_at")))
    hour_window = Window.partitionBy(*TABLE_ID_COLUMNS, "hour").orderBy(
        "started_at", "id"
    )
    prior_successes = F.count_if(is_successful()).over(
        hour_window.rowsBetween(*_PRECEDING_ROWS)
    )
    between_successes = (F.col("piece") > 0) & F.isnotnull("recovered_at")
    segments = (
        attempts.withColumn("piece", prior_successes)
        .groupBy(*TABLE_ID_COLUMNS, "hour", "piece")
        .agg(
            F.count_if(failed()).alias("failures"),
            F.min(F.when(failed(), attempt_order())).alias("first"),
            F.max(F.when(failed(), F.col("started_at"))).alias("last_failed_at"),
            F.max(F.when(is_successful(), F.col("started_at"))).alias("recovered_at"),
        )
        .where("failures > 0 OR piece = 0")
        .withColumn("enclosed", F.when(between_successes, F.col("first.id")))
    )
    cross_hour_window = Window.partitionBy(*TABLE_ID_COLUMNS, "enclosed").orderBy(
        "hour", "piece"
    )
    prior_recoveries = F.count("recovered_at").over(
        cross_hour_window.rowsBetween(*_PRECEDING_ROWS)
    )
    streaks = (
        segments.withColumn("streak", prior_recoveries)
        .groupBy(*TABLE_ID_COLUMNS, "enclosed", "streak")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first").alias("first"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )
    return streaks.where("failures > 0").selectExpr(
        "first.id AS first_id",
        *TABLE_ID_COLUMNS,
        "failures",
        "first.started_at AS first_failed_at",
        "last_failed_at",
        "recovered_at",
    )


def find_missed_runs(runs: DataFrame) -> DataFrame:
    """Return the gaps of one or more whole clock hours between each table's attempts."""
    # Deduplicate first so the window processes only one row per table and hour.
    hours = runs.select(
        *TABLE_ID_COLUMNS, hour_start(F.col("started_at")).alias("hour")
    ).distinct()
    gap_start = F.col("hour") + F.lit(timedelta(hours=1))
    next_run = F.lead("hour").over(Window.partitionBy(TABLE_ID_COLUMNS).orderBy("hour"))
    hours_missed = (minutes_between(gap_start, next_run) / 60).cast("bigint")
    gaps = hours.select(
        *TABLE_ID_COLUMNS,
        gap_start.alias("gap_start"),
        hours_missed.alias("hours_missed"),
    )
    return gaps.where("hours_missed > 0")


def aggregate_failures_by_window(
    runs: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES
) -> DataFrame:
    """Aggregate failures per source in tumbling windows of `gap_minutes`. Supports streaming.

    Failures in one window are less than the gap apart, so they always belong to the same incident.
    """
    window_index = F.floor(minute_index(F.col("started_at")) / gap_minutes).alias(
        "slot"
    )
    return (
        runs.where(failed())
        .groupBy("source_alias", window_index)
        .agg(
            F.min("started_at").alias("first_failed_at"),
            F.max("started_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
    )


def group_into_incidents(
    windowed_failures: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES
) -> DataFrame:
    """Sessionize the output of `aggregate_failures_by_window` into incidents.

    An incident ends after more than `gap_minutes` without a failure.
    """
    source_window = Window.partitionBy("source_alias").orderBy("slot")
    gap = F.col("first_failed_at") - F.lag("last_failed_at").over(source_window)
    return (
        windowed_failures.withColumn(
            "opens", gap > F.lit(timedelta(minutes=gap_minutes))
        )
        .withColumn("incident", F.count_if("opens").over(source_window))
        .groupBy("source_alias", "incident")
        .agg(
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
        )
        .drop("incident")
    )
