"""Jobs for individual load steps: extract, stage, normalize, merge and record sync state."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import InvalidWatermarkError
from tidemark.functions.marks import get_watermark_for_cursor
from tidemark.functions.times import timestamp_literal
from tidemark.jobs.dataset import (
    COPY_WATERMARK,
    INVOICE_LINES,
    INVOICES,
    LAST_DAY,
    PRODUCTS,
    SNAPSHOT_TIME,
    adopt,
    create_table,
    read,
)
from tidemark.model import AUDIT_COLUMNS
from tidemark.operators import conform, extract, history, state, versions
from tidemark.operators.key_diff import KeyDiff
from tidemark.operators.merge import classify_merge_actions
from tidemark.sync.changes import delete_missing, merge

log = logging.getLogger(__name__)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice lines sold since February, using predicate pushdown and column pruning."""
    since_february = F.col("created_at") >= timestamp_literal(datetime(2025, 2, 1))
    return extract.scan_source(
        read(spark, data_dir, "invoice_lines"),
        ["id", "invoice_id", "item", "subtotal"],
        (F.col("quantity") > 0) & since_february,
    )


def scan_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines after the saved watermark."""
    table_id = INVOICE_LINES.table
    cursor = INVOICE_LINES.cursor
    watermark = state.get_saved_watermark(
        read(spark, data_dir, "sync_state"), table_id, cursor
    )
    return _extract_next_batch(
        read(spark, data_dir, "invoice_lines"), cursor, watermark
    )


def _extract_next_batch(
    source_df: DataFrame, cursor: str, watermark: str | None
) -> DataFrame:
    """Return the next run's batch, or no rows if an invalid watermark would fail that run."""
    try:
        return extract.filter_after_watermark(source_df, cursor, watermark)
    except InvalidWatermarkError as error:
        log.error("%s", error)
        return source_df.limit(0)


def scan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invoice line keys used for delete detection."""
    return extract.get_distinct_keys(
        read(spark, data_dir, "invoice_lines"), INVOICE_LINES.key
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch's row count and resulting watermark for each of three tables."""
    state_df = read(spark, data_dir, "sync_state")
    summaries = []
    for plan in (INVOICES, INVOICE_LINES, PRODUCTS):
        table_state_df = state_df.where(plan.table.matches())
        state_row = table_state_df.select(
            get_watermark_for_cursor(F.lit(plan.cursor)), "last_value"
        ).first()
        watermark, last_value = state_row or (None, None)
        batch_df = _extract_next_batch(
            read(spark, data_dir, plan.table.table), plan.cursor, watermark
        )
        summaries.append(
            batch_df.agg(
                F.lit(plan.table.table).alias("source_table"),
                F.count("*").alias("batch_rows"),
                F.coalesce(
                    extract.compute_next_watermark(batch_df, plan.cursor),
                    F.lit(last_value),
                ).alias("new_mark"),
            )
        )
    return reduce(DataFrame.union, summaries)


def _read_changed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.filter_after_watermark(
        read(spark, data_dir, "invoices"), INVOICES.cursor, COPY_WATERMARK
    )


def stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns to changed invoices and stage them so later steps read the same rows."""
    changed_df = _read_changed_invoices(spark, data_dir)
    batch_df = conform.add_audit_columns(changed_df, INVOICES.table, SNAPSHOT_TIME)
    return create_table(spark).stage().write(batch_df).rows


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast product columns to target database types, serializing nested values as JSON."""
    return conform.normalize_types(read(spark, data_dir, "products"))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices the next run would read, insert, update and delete."""
    target_df = read(spark, data_dir, "synced_invoices")
    source_df = read(spark, data_dir, "invoices")
    return KeyDiff(
        target_df, _read_changed_invoices(spark, data_dir), INVOICES.key, source_df
    ).counts()


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed invoices into the target table and return each row with its merge action."""
    target = adopt(create_table(spark), data_dir, "synced_invoices")
    batch_df = _read_changed_invoices(spark, data_dir)
    merge(
        target,
        conform.add_audit_columns(batch_df, INVOICES.table, SNAPSHOT_TIME),
        INVOICES.key,
    )
    actions_df = classify_merge_actions(
        read(spark, data_dir, "synced_invoices"), batch_df, INVOICES.key
    )
    merged_df = target.read().drop(*AUDIT_COLUMNS)
    return merged_df.join(actions_df, list(INVOICES.key), "left").fillna(
        {"action": "kept"}
    )


def propagate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target invoices that no longer exist in the source."""
    target = adopt(create_table(spark), data_dir, "synced_invoices")
    deleted_count = delete_missing(
        target, read(spark, data_dir, "invoices"), INVOICES.key
    )
    log.info("%s: %d rows deleted", INVOICES.table, deleted_count)
    return target.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the invoices target table, retaining the column dropped from the source."""
    target = adopt(create_table(spark), data_dir, "synced_invoices")
    source_df = read(spark, data_dir, "invoices")
    target.replace(conform.add_audit_columns(source_df, INVOICES.table, SNAPSHOT_TIME))
    return target.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an invoice amount history from the target and append every extracted version."""
    target_df = read(spark, data_dir, "synced_invoices")
    extracts_df = read(spark, data_dir, "invoice_extracts")
    history_table = create_table(spark)
    history_table.append(
        target_df.select("id", "status", "total", "updated_at", "fax_ref")
    )
    history_table.append(extracts_df.select("updated_at", "total", "status", "id"))
    return history_table.read()


def compact_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the backlog of invoice extracts by key and write it as a single batch."""
    batch_table = create_table(spark)
    extracts_df = read(spark, data_dir, "invoice_extracts")
    batch_table.replace(
        versions.compact_extracts(extracts_df, INVOICES.key, INVOICES.cursor)
    )
    return batch_table.read()


def keep_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 invoice history with a validity interval for each version."""
    table_names = "synced_invoices", "invoice_extracts", "invoices"
    target_df, extracts_df, source_df = (
        read(spark, data_dir, name) for name in table_names
    )
    history_table = create_table(spark)
    history_table.replace(
        history.build_scd2_history(
            target_df, extracts_df, source_df, INVOICES.key, SNAPSHOT_TIME
        )
    )
    return history_table.read()


def update_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sync state with the attempts logged since it was last saved."""
    state_table = adopt(create_table(spark), data_dir, "sync_state")
    with state_table.stage() as stage:
        state_df = state_table.read()
        attempts_df = state.get_unapplied_attempts(
            read(spark, data_dir, "sync_runs"), state_df
        )
        state_table.load(
            stage.write(state.apply_attempts_to_state(attempts_df, state_df)),
            replace=True,
        )
    return state_table.read()


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last day's attempts to the run log without rewriting earlier entries."""
    attempts_df = read(spark, data_dir, "sync_runs").drop(
        "incremental_column", "new_last_value"
    )
    before_last_day = F.col("started_at") < timestamp_literal(LAST_DAY)
    run_log = create_table(spark)
    run_log.append(attempts_df.where(before_last_day))
    run_log.append(state.to_run_log_rows(attempts_df.where(~before_last_day)))
    return run_log.read()
