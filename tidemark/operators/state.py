"""Schemas for the sync state and run log, and transforms that apply load attempts to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.marks import get_watermark_for_cursor
from tidemark.model import ERROR, TABLE_ID_COLUMNS, TableId
from tidemark.operators.skew import skew_aware_join

# One row per source table: its target table, watermark and latest attempt's outcome.
STATE_SCHEMA = """
    source_alias string, source_schema string, source_table string, target_table string,
    mode string, incremental_column string, last_value string, last_run_at timestamp_ntz,
    last_status string, last_error string, rows_loaded_last bigint, rows_loaded_total bigint
"""

# One row per table load attempt. IDs increase in the order attempts are logged.
RUN_LOG_SCHEMA = """
    id bigint, run_id string, source_alias string, source_schema string, source_table string,
    target_table string, mode string, started_at timestamp_ntz, finished_at timestamp_ntz,
    status string, rows_loaded bigint, error_message string, incremental_column string,
    new_last_value string
"""

# Extra column in a store's internal state and run log that holds the physical table name. It
# matches the target name unless another table already uses that name.
STORED_AS = "stored_as"

# Error messages in the state and run log are truncated to this many characters.
MAX_ERROR_LENGTH = 2000


def attempt_order() -> Column:
    """Return the sort key for attempts: start time, then ID."""
    return F.struct("started_at", "id")


def to_run_log_rows(attempts_df: DataFrame) -> DataFrame:
    """Convert attempts to run log rows, truncating errors and zeroing row counts for failures."""
    rows_loaded = F.when(F.col("status") == ERROR, 0).otherwise(
        F.coalesce("rows_loaded", F.lit(0))
    )
    return attempts_df.withColumns(
        {
            "rows_loaded": rows_loaded,
            "error_message": F.substring("error_message", 1, MAX_ERROR_LENGTH),
        }
    )


def get_saved_watermark(
    state_df: DataFrame, table: TableId, cursor_col: str
) -> str | None:
    """Return the watermark to resume from, or None if the table needs a full load."""
    rows = (
        state_df.where(table.matches())
        .select(get_watermark_for_cursor(F.lit(cursor_col)))
        .collect()
    )
    return rows[0][0] if rows else None


def with_state(tables_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add `has_state` and the saved state columns, which are null for tables that have never run."""
    state_cols = ["target_table", "mode", "incremental_column", "last_value"]
    saved_state_df = state_df.select(
        *TABLE_ID_COLUMNS, F.lit(True).alias("has_state"), *state_cols
    )
    return tables_df.join(saved_state_df, TABLE_ID_COLUMNS, "left").fillna(
        {"has_state": False}
    )


def get_unapplied_attempts(attempts_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return attempts that started after their table's `last_run_at`, or whose table has none."""
    last_run_at = F.col("last_run_at")
    joined_df = skew_aware_join(
        attempts_df,
        state_df.select(*TABLE_ID_COLUMNS, last_run_at),
        TABLE_ID_COLUMNS,
        ["id"],
        "left",
    )
    return joined_df.where(
        last_run_at.isNull() | (F.col("started_at") > last_run_at)
    ).drop("last_run_at")


def apply_attempts_to_state(
    attempts_df: DataFrame,
    state_df: DataFrame | None = None,
    *,
    forget_foreign_marks: bool = False,
) -> DataFrame:
    """Return each table's new state: latest attempt, latest non-null watermark and total rows loaded.

    The existing state row is treated as the table's earliest attempt, so this is a single
    aggregation that also works on a stream. With `forget_foreign_marks`, the watermark is cleared
    when the table's cursor column changes, so it is never compared against the wrong column.
    """
    events_df = attempts_df.selectExpr(
        *TABLE_ID_COLUMNS,
        "target_table",
        "mode",
        "incremental_column",
        "new_last_value AS last_value",
        "coalesce(finished_at, started_at) AS last_run_at",
        "status AS last_status",
        f"substring(error_message, 1, {MAX_ERROR_LENGTH}) AS last_error",
        "rows_loaded AS rows_loaded_last",
        "coalesce(rows_loaded, 0) AS rows_loaded_total",
        *{STORED_AS}.intersection(attempts_df.columns),
        "started_at",
        "id",
    )
    state_cols = events_df.columns[:-2]
    if state_df is not None:
        events_df = events_df.unionByName(
            state_df.select(state_cols), allowMissingColumns=True
        )

    excluded_cols = {*TABLE_ID_COLUMNS, "last_value", "rows_loaded_total"}
    attempt_struct = F.struct(
        *(name for name in state_cols if name not in excluded_cols)
    )
    watermark_struct = F.struct("last_value", "incremental_column")
    aggregated_df = events_df.groupBy(TABLE_ID_COLUMNS).agg(
        F.max_by(attempt_struct, attempt_order()).alias("newest"),
        F.max_by(
            watermark_struct, F.when(F.isnotnull("last_value"), attempt_order())
        ).alias("mark"),
        F.sum("rows_loaded_total").alias("rows_loaded_total"),
    )
    last_value = F.col("mark.last_value")
    if forget_foreign_marks:
        last_value = F.when(
            F.col("mark.incremental_column") == F.col("newest.incremental_column"),
            last_value,
        )
    return aggregated_df.select("*", "newest.*", last_value.alias("last_value")).select(
        state_cols
    )
