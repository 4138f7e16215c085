"""Initial load in resumable chunks, for tables too large to load in a single run."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.functions.names import quoted_col, quote_identifier
from tidemark.model import OK, Attempt, RowCounts, Run, TablePlan
from tidemark.operators.conform import add_audit_columns
from tidemark.operators.extract import compute_next_watermark, filter_after_watermark
from tidemark.operators.key_diff import KeyDiff
from tidemark.store import Store, Table
from tidemark.sync.table import run_and_record_attempt

_MONTH_COLUMN = "_etl_month"


def _month_start(cursor: str) -> Column:
    return F.trunc(quoted_col(cursor).cast("date"), "month").alias("month_start")


def load_in_chunks(
    store: Store,
    plan: TablePlan,
    source_df: DataFrame,
    run: Run | None = None,
    stop_after: int | None = None,
) -> list[Attempt]:
    """Load rows with a null cursor, then one chunk per calendar month of the cursor, oldest first.

    `stop_after` limits the number of chunks per call; the next call resumes from there. Each chunk
    saves its watermark, so regular incremental runs can continue after the last one.

    Each call reads its chunks once and stages them partitioned by month; for later chunks it reads
    only the cursor column. Null or duplicate keys in the staged data or the target raise an error
    before anything is loaded. Processing stops at the first failed chunk.
    """
    run = run or Run()
    target = store.copy_of(plan.table)
    attempts = []
    with target.stage() as stage:
        pending_df = (
            _get_pending_rows(source_df, target, plan.cursor)
            if target.exists()
            else source_df
        )
        target.evolve(
            target.prepare(add_audit_columns(source_df, plan.table, run.clock())).schema
        )
        with_month_df = target.prepare(pending_df).withColumn(
            _MONTH_COLUMN, _month_start(plan.cursor)
        )
        if stop_after is not None:
            with_month_df = _filter_first_chunks(with_month_df, plan.cursor, stop_after)
        staged_df = stage.write(with_month_df, partition_by=_MONTH_COLUMN).rows
        KeyDiff(target.read(), staged_df, plan.key).require_safe()

        months_df = (
            staged_df.select(_MONTH_COLUMN)
            .distinct()
            .orderBy(_MONTH_COLUMN)
            .select(F.unix_date(_MONTH_COLUMN))
        )
        for (month,) in months_df.collect():
            chunk_df = staged_df.where(
                F.unix_date(_MONTH_COLUMN).eqNullSafe(month)
            ).drop(_MONTH_COLUMN)
            attempts.append(
                run_and_record_attempt(
                    store, plan, run, partial(_append_chunk, plan, chunk_df)
                )
            )
            if attempts[-1].status != OK:
                break
    return attempts


def _filter_first_chunks(df: DataFrame, cursor: str, num_chunks: int) -> DataFrame:
    """Filter to the first `num_chunks` chunks using a cursor predicate that can be pushed down."""
    cutoff_row = (
        df.select(_MONTH_COLUMN)
        .distinct()
        .orderBy(_MONTH_COLUMN)
        .offset(num_chunks)
        .first()
    )
    if cutoff_row is None:
        return df
    cursor_col = quoted_col(cursor)
    return (
        df.where(cursor_col.isNull() | (cursor_col < cutoff_row[_MONTH_COLUMN]))
        if num_chunks
        else df.limit(0)
    )


def _append_chunk(
    plan: TablePlan,
    chunk_df: DataFrame,
    target: Table,
    _: str | None,
    synced_at: datetime,
) -> tuple[RowCounts, str | None]:
    observation = Observation()
    chunk_df = chunk_df.observe(
        observation, compute_next_watermark(chunk_df, plan.cursor).alias("mark")
    )
    return (
        RowCounts(target.append(add_audit_columns(chunk_df, plan.table, synced_at))),
        observation.get["mark"],
    )


def _get_pending_rows(source_df: DataFrame, target: Table, cursor: str) -> DataFrame:
    """Return the source rows that come after the chunks already loaded into the target.

    Chunks are written atomically, so progress can be derived from the target even if the job
    crashed before saving the watermark.
    """
    target_df = target.read()
    row_count, watermark = target_df.agg(
        F.count("*"), compute_next_watermark(target_df, cursor)
    ).first()
    if not row_count:
        return source_df
    return filter_after_watermark(
        source_df.where(quoted_col(cursor).isNotNull()), cursor, watermark
    )


def build_chunk_report(target_df: DataFrame, cursor: str) -> DataFrame:
    """Return one row per chunk in load order, with its row count, watermark and running total."""
    chunks_df = target_df.groupBy(_month_start(cursor)).agg(
        F.count("*").alias("rows_loaded"), F.max(quote_identifier(cursor)).alias("mark")
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    load_order = Window.orderBy(F.asc_nulls_first("month_start"))
    return chunks_df.select(
        F.row_number().over(load_order).alias("chunk_no"),
        "*",
        F.sum("rows_loaded").over(load_order).alias("rows_total"),
    )
