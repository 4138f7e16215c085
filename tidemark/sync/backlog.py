"""Load a backlog of extracts, either as individual scheduled runs or as a single batch."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.marks import format_watermark
from tidemark.model import OK, Attempt, RowCounts, Run, TablePlan
from tidemark.operators.conform import add_audit_columns, get_column_type
from tidemark.operators.extract import (
    watermark_literal,
    compute_next_watermark,
    filter_after_watermark,
)
from tidemark.operators.versions import (
    EXTRACTED_AT,
    marks_by_run,
    newest_versions,
    rows_loaded_by_run,
)
from tidemark.store import Store, Table
from tidemark.sync.changes import merge
from tidemark.sync.table import run_and_record_attempt

_RUN_ID, _SCHEDULED = "_etl_run_id", "scheduled__"


def sync_each_extract(
    store: Store,
    plan: TablePlan,
    extracts_df: DataFrame,
    source_keys: DataFrame,
    stop_after: int | None = None,
) -> list[Attempt]:
    """Run one sync per extract in chronological order, each from the previous run's watermark.

    The last run also deletes rows whose key is not in `source_keys`. Processing stops on failure or
    after `stop_after` runs; the next call resumes after the last successful run in the log. If no
    extracts are pending, a single attempt applies the deletes.

    Every run validates its batch keys, and the first and last runs also validate all target keys.
    There must be no other writes to the target between runs.
    """
    timestamp = format_watermark(
        F.col(EXTRACTED_AT), get_column_type(extracts_df, EXTRACTED_AT)
    )
    tagged_df = extracts_df.withColumn(
        _RUN_ID, F.concat(F.lit(_SCHEDULED), F.translate(timestamp, " ", "T"))
    )
    successful_runs_df = store.ledger.runs().where(
        plan.table.matches() & (F.col("status") == OK)
    )
    (last_run_id,) = (
        successful_runs_df.where(F.col("run_id").startswith(_SCHEDULED))
        .agg(F.max("run_id"))
        .first()
    )
    pending_df = tagged_df.where(F.col(_RUN_ID) > (last_run_id or "")).dropDuplicates(
        [_RUN_ID, *plan.key]
    )

    attempts = []
    with store.copy_of(plan.table).stage() as stage:
        staged_df = stage.write(pending_df, partition_by=_RUN_ID).rows
        runs = [
            Run(run_id)
            for (run_id,) in sorted(staged_df.select(_RUN_ID).distinct().collect())
        ]
        runs = runs or [Run()]
        for run in runs[:stop_after]:
            extract_df = staged_df.where(F.col(_RUN_ID) == run.id).drop(_RUN_ID)
            keys_df = source_keys if run is runs[-1] else None
            load_fn = partial(
                _load_extract, plan, extract_df, keys_df, target_checked=bool(attempts)
            )
            attempts.append(run_and_record_attempt(store, plan, run, load_fn))
            if attempts[-1].status != OK:
                break
    return attempts


def sync_backlog(
    store: Store, plan: TablePlan, extracts_df: DataFrame, source_keys: DataFrame
) -> Attempt:
    """Load the backlog in one attempt, with the same target and watermark as `sync_each_extract`.

    Per-run watermarks can be derived from the extracts alone, so the target is written only once
    regardless of the backlog size.
    """

    def load(
        target: Table, mark: str | None, _: datetime
    ) -> tuple[RowCounts, str | None]:
        initial_watermark = (
            F.lit(None)
            if mark is None
            else watermark_literal(extracts_df, plan.cursor, mark)
        )
        with target.stage() as stage:
            watermarks_df = stage.write(
                marks_by_run(extracts_df, plan.cursor, initial_watermark)
            ).rows
            loaded_df = rows_loaded_by_run(
                extracts_df, watermarks_df, plan.key, plan.cursor
            )
            latest_df = newest_versions(loaded_df, plan.key, [EXTRACTED_AT])
            return _merge_versions(target, plan, latest_df, source_keys)

    return run_and_record_attempt(store, plan, Run(), load)


def _load_extract(
    plan: TablePlan,
    extract_df: DataFrame,
    source_keys: DataFrame | None,
    target: Table,
    mark: str | None,
    _: datetime,
    *,
    target_checked: bool,
) -> tuple[RowCounts, str | None]:
    versions_df = filter_after_watermark(extract_df, plan.cursor, mark)
    return _merge_versions(
        target, plan, versions_df, source_keys, target_checked=target_checked
    )


def _merge_versions(
    target: Table,
    plan: TablePlan,
    versions_df: DataFrame,
    source_keys: DataFrame | None,
    *,
    target_checked: bool = False,
) -> tuple[RowCounts, str | None]:
    """Merge rows using their extract time as the sync time. Return counts and any new watermark."""
    observation = Observation()
    versions_df = versions_df.observe(
        observation, compute_next_watermark(versions_df, plan.cursor).alias("mark")
    )
    batch_df = add_audit_columns(versions_df, plan.table, F.col(EXTRACTED_AT)).drop(
        EXTRACTED_AT
    )
    counts = merge(
        target, batch_df, plan.key, source_keys, target_checked=target_checked
    )
    return counts, observation.get["mark"]
