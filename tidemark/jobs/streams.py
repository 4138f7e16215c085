"""Rebuild the streaming tables by replaying the archived extracts and the run log.

Each job is stopped after every delivery and resumed from its checkpoint, as on an hourly schedule.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.jobs.dataset import (
    INVOICES,
    adopt,
    select_data_and_load_time,
    create_table,
    read,
)
from tidemark.operators.versions import EXTRACTED_AT
from tidemark.streaming import extracts, run_log
from tidemark.streaming.batches import replay_as_stream
from tidemark.sync.changes import delete_missing

_OUTCOME_COLUMNS = ["source_alias", "started_at", "status"]


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all invoice extracts into the target, in any order, and propagate source deletes."""
    target = adopt(create_table(spark), data_dir, "synced_invoices")
    archive = read(spark, data_dir, "invoice_extracts")
    source = read(spark, data_dir, "invoices")
    start_query = partial(
        extracts.stream_into_copy,
        target=target,
        plan=INVOICES,
        source_keys=lambda: source,
    )
    replay_as_stream(archive, EXTRACTED_AT, start_query)
    if archive.isEmpty():
        # Deletes are applied per micro-batch, and an empty archive produces no batches.
        delete_missing(target, source, INVOICES.key)
    return select_data_and_load_time(target.read().drop(extracts.ETL_EXTRACTED_AT))


def stream_land_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extracts into a landing table, deduplicating redelivered rows."""
    landing = create_table(spark)
    start_query = partial(
        extracts.stream_into_landing, landing=landing, key=INVOICES.key
    )
    replay_as_stream(
        read(spark, data_dir, "invoice_extracts"), EXTRACTED_AT, start_query
    )
    return landing.read()


def _stream_run_log(
    attempts: DataFrame, start_query: Callable[..., StreamingQuery]
) -> DataFrame:
    target = create_table(attempts.sparkSession)
    replay_as_stream(attempts, "started_at", partial(start_query, target=target))
    return target.read()


def stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table's sync state using only the stream of its attempts."""
    state = _stream_run_log(
        read(spark, data_dir, "sync_runs"), run_log.stream_into_state
    )
    return state.drop("target_table", "last_error")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, outcomes and loaded rows per source and hour."""
    attempts = read(spark, data_dir, "sync_runs").select(
        *_OUTCOME_COLUMNS, "rows_loaded"
    )
    return _stream_run_log(attempts, run_log.stream_into_hourly_volume)


def stream_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source's failures into incidents, so that one outage raises one alert."""
    attempts = read(spark, data_dir, "sync_runs").select(_OUTCOME_COLUMNS)
    return _stream_run_log(attempts, run_log.stream_into_incidents)
