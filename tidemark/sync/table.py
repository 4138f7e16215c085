"""Sync a single source table to its target."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from tidemark.errors import describe_error
from tidemark.model import FULL_REFRESH, Attempt, RowCounts, Run, TablePlan
from tidemark.operators.conform import add_audit_columns, require_columns
from tidemark.operators.extract import (
    key_columns,
    compute_next_watermark,
    filter_after_watermark,
    filter_to_upper_bound,
)
from tidemark.store import Store, Table
from tidemark.store.base import TARGET_SCHEMA, SyncProgress
from tidemark.sync.changes import merge_staged

log = logging.getLogger(__name__)

ReadFn = Callable[[], DataFrame]
# Loads a target, given its watermark and the sync time. Returns row counts and any new watermark.
LoadFn = Callable[[Table, str | None, datetime], tuple[RowCounts, str | None]]


def sync_table(
    store: Store,
    plan: TablePlan,
    source: DataFrame | ReadFn,
    run: Run | None = None,
    *,
    live: bool = False,
) -> Attempt:
    """Load a table from its saved watermark, then save the new state and log the attempt.

    `source` is the full table, or a function that reads it. Set `live` if it can change while being
    read. Failures are recorded and returned rather than raised, and leave the watermark unchanged.
    """
    read_fn = source if callable(source) else lambda: source
    return run_and_record_attempt(
        store, plan, run or Run(), build_load_fn(plan, read_fn, live)
    )


def run_and_record_attempt(
    store: Store, plan: TablePlan, run: Run, load_fn: LoadFn
) -> Attempt:
    """Run one load attempt from the saved state and record the result."""
    (attempt,) = store.ledger.record(
        [run_attempt(store, plan, store.progress(plan), run, load_fn)]
    )
    return attempt


def run_attempt(
    store: Store, plan: TablePlan, progress: SyncProgress, run: Run, load_fn: LoadFn
) -> Attempt:
    """Run one load attempt for a table. The caller is responsible for recording it."""
    started_at = run.clock()
    counts = RowCounts()
    watermark = None
    error_message = None
    try:
        target = store.table(TARGET_SCHEMA, progress.stored_as)
        # If the target no longer exists, its watermark is invalid and a full reload is required.
        counts, watermark = load_fn(
            target, progress.mark if target.exists() else None, started_at
        )
        log.info(
            "%s (%s): %d loaded, %d deleted",
            plan.table,
            plan.mode,
            counts.loaded,
            counts.deleted,
        )
    except Exception as error:
        error_message = describe_error(error)
        log.error("%s failed: %s", plan.table, error_message.partition("\n")[0])
        log.debug("%s failed", plan.table, exc_info=error)
    return Attempt(
        run.id,
        plan,
        started_at,
        run.clock(),
        counts,
        watermark,
        error_message,
        progress.stored_as,
    )


def build_load_fn(plan: TablePlan, read_fn: ReadFn, live: bool) -> LoadFn:
    """Build the load function for a plan: a full refresh, or a merge of rows after the watermark."""

    def load(
        target: Table, watermark: str | None, synced_at: datetime
    ) -> tuple[RowCounts, str | None]:
        if plan.mode == FULL_REFRESH:
            return (
                RowCounts(
                    target.replace(add_audit_columns(read_fn(), plan.table, synced_at))
                ),
                None,
            )
        return _load_incremental(target, plan, read_fn, watermark, synced_at, live)

    return load


def _load_incremental(
    target: Table,
    plan: TablePlan,
    read_fn: ReadFn,
    watermark: str | None,
    synced_at: datetime,
    live: bool,
) -> tuple[RowCounts, str | None]:
    """Merge rows after the watermark and propagate deletes. Return counts and any new watermark."""
    source_df = read_fn()
    require_columns(source_df, [*plan.key, plan.cursor])

    def prepare_for_target(df: DataFrame) -> DataFrame:
        return target.prepare(add_audit_columns(df, plan.table, synced_at))

    if target.exists():
        target.evolve(prepare_for_target(source_df).schema)

    changed_df = filter_after_watermark(
        source_df, plan.cursor, watermark, plan.lookback
    )
    if live:
        # Parallel reads see different snapshots of the table. Cap the batch at the maximum cursor
        # value from before they start, so any change they miss stays above the new watermark.
        (upper_bound,) = changed_df.agg(
            compute_next_watermark(changed_df, plan.cursor)
        ).first()
        changed_df = filter_after_watermark(
            read_fn(), plan.cursor, watermark, plan.lookback
        )
        changed_df = filter_to_upper_bound(changed_df, plan.cursor, upper_bound)

    observation = Observation()
    changed_df = changed_df.observe(
        observation,
        compute_next_watermark(changed_df, plan.cursor, watermark).alias("mark"),
    )
    with target.stage() as stage:
        batch = stage.write(prepare_for_target(changed_df))
        if live:
            # Read the keys after the batch; otherwise they could miss the newest loaded rows.
            source_keys = stage.write(
                target.prepare(key_columns(read_fn(), plan.key))
            ).rows
        elif watermark is not None:
            # No staging needed: the merge reads these keys once, and task retries see the same data.
            source_keys = target.prepare(key_columns(source_df, plan.key))
        else:
            source_keys = batch.rows if target.exists() else None
        counts = merge_staged(target, stage, batch, plan.key, source_keys)
    return counts, observation.get["mark"]
