"""Reporting and forecasting jobs based on the sync state and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.dataset import LAST_DAY, SNAPSHOT_TIME, read
from tidemark.monitoring import anomalies, durations, errors, failures, outages, reports


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "sync_runs")


def state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sync state of every table, ordered by source, schema and table."""
    return reports.build_state_report(read(spark, data_dir, "sync_state"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent sync attempts."""
    return reports.get_recent_runs(_read_run_log(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tables, successes, errors and rows per run and source, and flag failed runs."""
    return reports.summarize_runs(
        _read_run_log(spark, data_dir), read(spark, data_dir, "sync_sources")
    )


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target table's lag as of the snapshot time, and flag stale tables."""
    return reports.compute_table_freshness(
        _read_run_log(spark, data_dir), SNAPSHOT_TIME
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often loads fail and how often they succeed on retry, per source."""
    return reports.summarize_retries(_read_run_log(spark, data_dir))


def run_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's runs that took over 55 minutes, with the slowest table in each."""
    return reports.find_long_running_runs(_read_run_log(spark, data_dir))


def costly_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's ten largest full refreshes, the best candidates for incremental sync."""
    return reports.find_largest_full_refreshes(_read_run_log(spark, data_dir))


def load_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load time percentiles per source and mode."""
    return reports.compute_load_time_percentiles(_read_run_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's streaks of consecutive failures, and when they ended."""
    return outages.find_failure_streaks(_read_run_log(spark, data_dir))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scheduled hours in which a table had no sync attempt."""
    return outages.find_missed_runs(_read_run_log(spark, data_dir))


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages by pattern, and report how frequent and widespread each pattern is."""
    return errors.summarize_errors(_read_run_log(spark, data_dir))


def cluster_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed attempts by likely root cause, across tables, hosts and stack traces."""
    return errors.infer_error_causes(_read_run_log(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes, empty refreshes and inactivity against each table's daily baseline."""
    return anomalies.detect_volume_anomalies(_read_run_log(spark, data_dir))


def predict_load_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual load durations for the last day, training on earlier days."""
    return durations.predict_durations(_read_run_log(spark, data_dir), LAST_DAY)


def predict_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure scores and outcomes for the last day's attempts, training on earlier days."""
    return failures.predict_failures(_read_run_log(spark, data_dir), LAST_DAY)
