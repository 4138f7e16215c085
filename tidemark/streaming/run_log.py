"""Tables maintained incrementally from the run log stream.

Each uses a streaming aggregation, so rows are partially aggregated before the shuffle. The state
store holds one small row per table, or per source and time window, regardless of attempt count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.model import TABLE_ID_COLUMNS
from tidemark.monitoring.outages import (
    INCIDENT_GAP_MINUTES,
    aggregate_failures_by_window,
    group_into_incidents,
)
from tidemark.monitoring.reports import compute_hourly_volume
from tidemark.operators.state import apply_attempts_to_state
from tidemark.store import ParquetTable, Table
from tidemark.streaming.batches import start_foreach_batch, state_partitions
from tidemark.sync.changes import upsert_rows

MAX_STATE_PARTITIONS = 200


def stream_into_state(
    attempts: DataFrame,
    checkpoint: str,
    target: Table,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each table's sync state, ordering attempts by start time rather than arrival."""
    return _start_upsert_stream(
        apply_attempts_to_state(attempts),
        checkpoint,
        target,
        TABLE_ID_COLUMNS,
        trigger_interval,
    )


def stream_into_hourly_volume(
    attempts: DataFrame,
    checkpoint: str,
    target: Table,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain attempt, outcome and row counts per source and event hour, including late rows."""
    key = ["source_alias", "hour_start"]
    return _start_upsert_stream(
        compute_hourly_volume(attempts), checkpoint, target, key, trigger_interval
    )


def stream_into_incidents(
    attempts: DataFrame,
    checkpoint: str,
    target: Table,
    trigger_interval: timedelta | None = None,
    gap_minutes: int = INCIDENT_GAP_MINUTES,
) -> StreamingQuery:
    """Sessionize each source's failures into incidents, splitting on gaps above `gap_minutes`.

    Failures are counted per time window, and the windows are stored alongside the checkpoint. A
    late failure can merge two incidents of any age, so each source in a micro-batch is recomputed
    from the earliest incident that could be affected. A session window would instead send all of a
    source's failures to a single task.
    """
    windows_df = aggregate_failures_by_window(attempts, gap_minutes)
    windows_table = ParquetTable(attempts.sparkSession, f"{checkpoint}/slots")
    windows_table.evolve(windows_df.schema)
    target.evolve(group_into_incidents(windows_df, gap_minutes).schema)
    first_failed_at = F.col("first_failed_at")
    recompute_from = F.col("since")

    def process_batch(batch_df: DataFrame) -> None:
        with target.stage() as stage:
            batch_df = stage.write(batch_df).rows
            windows_table.swap(["source_alias", "slot"], batch_df, batch_df)
            affected_sources_df = batch_df.groupBy("source_alias").agg(
                F.min(first_failed_at).alias("since")
            )
            is_affected = F.col("last_failed_at") >= recompute_from - F.lit(
                timedelta(minutes=gap_minutes)
            )
            stale_df = stage.write(
                target.read()
                .join(affected_sources_df, "source_alias")
                .where(is_affected)
            ).rows
            start_times_df = affected_sources_df.union(
                stale_df.select("source_alias", first_failed_at)
            )
            start_times_df = start_times_df.groupBy("source_alias").agg(
                F.min(recompute_from).alias("since")
            )
            recent_windows_df = (
                windows_table.read()
                .join(start_times_df, "source_alias")
                .where(first_failed_at >= recompute_from)
            )
            incidents_df = stage.write(
                target.prepare(group_into_incidents(recent_windows_df, gap_minutes))
            ).rows
            target.swap(["source_alias", "first_failed_at"], stale_df, incidents_df)

    with state_partitions(attempts.sparkSession, MAX_STATE_PARTITIONS):
        return start_foreach_batch(
            windows_df, process_batch, checkpoint, trigger_interval, "update"
        )


def _start_upsert_stream(
    aggregated_df: DataFrame,
    checkpoint: str,
    target: Table,
    key: Sequence[str],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    target.evolve(aggregated_df.schema)

    def process_batch(batch_df: DataFrame) -> int:
        return upsert_rows(target, batch_df, key)

    with state_partitions(aggregated_df.sparkSession, MAX_STATE_PARTITIONS):
        return start_foreach_batch(
            aggregated_df, process_batch, checkpoint, trigger_interval, "update"
        )
