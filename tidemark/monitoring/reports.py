"""Operational reports built from the sync state and the run log.

Each report aggregates first, so skewed tables and sources are reduced map-side, before the
shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import (
    hour_start,
    minutes_between,
    seconds_between,
    timestamp_literal,
)
from tidemark.model import ERROR, FULL_REFRESH, OK, TABLE_ID_COLUMNS
from tidemark.operators.state import attempt_order

# A source's run must leave a margin before the next hourly run, and a table may miss one run.
RUN_TIME_LIMIT = timedelta(minutes=55)
STALE_AFTER_MINUTES = 120


def is_successful() -> Column:
    """True for successful attempts, and false for failed and unfinished ones."""
    return F.col("status").eqNullSafe(OK)


def failed() -> Column:
    """True for attempts that ended in an error, and false for all others."""
    return F.col("status").eqNullSafe(ERROR)


def duration_seconds() -> Column:
    return seconds_between(F.col("started_at"), F.col("finished_at"))


def _sum_rows(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("rows_loaded"))), F.lit(0))


def build_state_report(state: DataFrame) -> DataFrame:
    """Return the saved sync state of every table, ordered by name."""
    return state.select(
        *TABLE_ID_COLUMNS,
        "target_table",
        "mode",
        "last_value",
        "last_run_at",
        "last_status",
        "rows_loaded_last",
        "rows_loaded_total",
    ).orderBy(TABLE_ID_COLUMNS)


def get_recent_runs(runs: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent attempts, newest first."""
    report_columns = [
        "target_table",
        "mode",
        "status",
        "rows_loaded",
        "started_at",
        "finished_at",
    ]
    attempts = runs.select("id", "run_id", *TABLE_ID_COLUMNS, *report_columns)
    return attempts.orderBy(F.desc("started_at"), F.desc("id")).limit(limit)


def summarize_runs(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Summarize outcomes per run and configured source, using each table's latest attempt."""
    latest_outcome = F.max_by(F.struct("status", "rows_loaded"), attempt_order())
    source_totals = (
        runs.groupBy("run_id", *TABLE_ID_COLUMNS)
        .agg(latest_outcome.alias("outcome"))
        .select("run_id", "source_alias", "outcome.*")
        .groupBy("run_id", "source_alias")
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(is_successful()).alias("ok_count"),
            F.count_if(~is_successful()).alias("error_count"),
            _sum_rows(is_successful()).alias("rows_loaded"),
        )
    )
    # Pair every run with every source so that sources without attempts get a row of zeros.
    # The source list comes from configuration and does not grow with the data.
    aliases = sources.agg(F.collect_set("source_alias")).scalar()
    expected = runs.select("run_id").distinct().withColumn("aliases", aliases)
    expected = expected.select("run_id", F.explode("aliases").alias("source_alias"))
    summary = expected.join(source_totals, expected.columns, "left").fillna(0)
    errors_in_run = F.sum("error_count").over(Window.partitionBy("run_id"))
    return summary.withColumn("run_failed", errors_in_run > 0)


def compute_hourly_volume(runs: DataFrame) -> DataFrame:
    """Count attempts, outcomes and loaded rows per source and clock hour. Supports streaming."""
    hour = hour_start(F.col("started_at")).alias("hour_start")
    return runs.groupBy("source_alias", hour).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_successful()).alias("ok_count"),
        F.count_if(failed()).alias("error_count"),
        _sum_rows(is_successful()).alias("rows_loaded"),
    )


def compute_table_freshness(
    runs: DataFrame, as_of: datetime, stale_after_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Compute the lag from each table's last successful sync to `as_of`, and flag stale tables."""
    as_of_ts = timestamp_literal(as_of)
    latest = (
        runs.where(F.col("started_at") <= as_of_ts)
        .groupBy(TABLE_ID_COLUMNS)
        .agg(
            F.max("started_at").alias("last_attempt_at"),
            F.max(F.when(is_successful(), F.col("started_at"))).alias("last_ok_at"),
        )
    )
    lag_minutes = minutes_between(F.col("last_ok_at"), as_of_ts)
    is_stale = lag_minutes.isNull() | (lag_minutes >= stale_after_minutes)
    return latest.withColumns({"minutes_behind": lag_minutes, "is_stale": is_stale})


def summarize_retries(runs: DataFrame) -> DataFrame:
    """Count first-attempt failures, retries, recoveries and redundant reruns per source."""
    loads = runs.groupBy("run_id", *TABLE_ID_COLUMNS).agg(
        (F.count("*") > 1).alias("repeated"),
        F.min_by(is_successful(), attempt_order()).alias("first_ok"),
        F.max_by(is_successful(), attempt_order()).alias("last_ok"),
    )
    return loads.groupBy("source_alias").agg(
        F.count("*").alias("loads"),
        F.expr("count_if(NOT first_ok) AS failed_first"),
        F.expr("count_if(NOT first_ok AND repeated) AS retried"),
        F.expr("count_if(NOT first_ok AND last_ok) AS recovered"),
        F.expr("count_if(first_ok AND repeated) AS repeated_after_ok"),
    )


def find_long_running_runs(
    runs: DataFrame, max_duration: timedelta = RUN_TIME_LIMIT
) -> DataFrame:
    """Return the source runs that exceeded `max_duration`, each with its slowest table."""
    start = F.col("started_at")
    end = F.col("finished_at")
    slowest = F.min_by(
        F.struct("source_schema", "source_table"), F.struct(start - end, "id")
    )
    source_runs = (
        runs.where(end >= start)
        .groupBy("run_id", "source_alias")
        .agg(
            F.min(start).alias("first_started_at"),
            F.max(end).alias("last_finished_at"),
            F.count("*").alias("attempts"),
            slowest.source_schema.alias("slowest_schema"),
            slowest.source_table.alias("slowest_table"),
        )
    )
    return source_runs.where(
        F.col("last_finished_at") - F.col("first_started_at") > F.lit(max_duration)
    )


def find_largest_full_refreshes(runs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each source's top full-refresh tables by rows loaded, and their share of its total."""
    successes = runs.where(is_successful())
    total_rows = F.coalesce(F.sum("rows_loaded"), F.lit(0))
    source_totals = successes.groupBy("source_alias").agg(
        total_rows.alias("source_rows")
    )
    refresh_totals = (
        successes.where(F.col("mode") == FULL_REFRESH)
        .groupBy(TABLE_ID_COLUMNS)
        .agg(F.count("*").alias("refreshes"), total_rows.alias("rows_loaded"))
    )
    # Spark applies the rank limit in each task before this window's shuffle, so no task receives
    # all of a source's rows.
    rank_window = Window.partitionBy("source_alias").orderBy(
        F.desc("rows_loaded"), *TABLE_ID_COLUMNS[1:]
    )
    ranked = refresh_totals.withColumn("cost_rank", F.row_number().over(rank_window))
    share = F.try_divide("rows_loaded", "source_rows").alias("share")
    return (
        ranked.where(F.col("cost_rank") <= top_n)
        .join(source_totals, "source_alias")
        .select(*TABLE_ID_COLUMNS, "cost_rank", "refreshes", "rows_loaded", share)
    )


def compute_load_time_percentiles(runs: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations of successful loads per source and mode."""
    valid_loads = runs.where(
        is_successful() & (F.col("finished_at") >= F.col("started_at"))
    )
    percentiles = [50, 95, 99]
    durations = F.percentile_approx(duration_seconds(), [p / 100 for p in percentiles])
    return valid_loads.groupBy("source_alias", "mode").agg(
        F.count("*").alias("attempts"),
        *(durations[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
    )
