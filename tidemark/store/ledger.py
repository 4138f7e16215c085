"""Persistence for per-table sync state and the run log."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import describe_error
from tidemark.model import INCREMENTAL, OK, TABLE_ID_COLUMNS, Attempt, TablePlan
from tidemark.operators.conform import align_columns, cast_to_schema
from tidemark.operators.skew import skew_aware_join
from tidemark.operators.state import (
    RUN_LOG_SCHEMA,
    STATE_SCHEMA,
    STORED_AS,
    to_run_log_rows,
    apply_attempts_to_state,
)
from tidemark.session import create_local_dataframe
from tidemark.store.table import Table

log = logging.getLogger(__name__)

ATTEMPT_SCHEMA = f"{RUN_LOG_SCHEMA}, rows_deleted bigint, {STORED_AS} string"
PROGRESS_SCHEMA = f"{STATE_SCHEMA}, {STORED_AS} string"


def _next_log_id() -> int:
    """Return an increasing log ID, derived from the clock to avoid reading the log."""
    return time.time_ns()


class Ledger(ABC):
    """Maintains one state row per table and one log row per attempt.

    An attempt is recorded after its data has been written. If a run crashes in between, the next
    run resumes from the previous watermark and merges the same rows again, which is idempotent.
    """

    def __init__(self, spark: SparkSession, state_table: Table, log_table: Table):
        self._spark = spark
        self.state_table = state_table
        self.log_table = log_table

    @abstractmethod
    def state(self) -> DataFrame:
        """Return one state row per table, with `PROGRESS_SCHEMA`."""

    @abstractmethod
    def write(self, attempts: Sequence[Attempt]) -> None:
        """Write attempts to the state and log atomically, raising on failure."""

    def runs(self) -> DataFrame:
        return self._read(self.log_table, ATTEMPT_SCHEMA)

    def record(self, attempts: Sequence[Attempt]) -> list[Attempt]:
        """Write attempts and return them with their final status. Write errors are not raised.

        A successful attempt that cannot be written has not saved its watermark, so it is converted
        to a failure, which is recorded on a best-effort basis. Other tables are not affected.
        """
        if not attempts:
            return []
        try:
            self.write(attempts)
            return list(attempts)
        except Exception as error:
            reason = describe_error(error)
        if midpoint := len(attempts) // 2:
            return self.record(attempts[:midpoint]) + self.record(attempts[midpoint:])
        (unrecorded,) = attempts
        log.error("cannot record %s: %s", unrecorded.plan.table, reason)
        if unrecorded.status != OK:
            return [unrecorded]
        return self.record(
            [unrecorded.as_failure(f"the load could not be recorded: {reason}")]
        )

    def start_from(self, plan: TablePlan, watermark: str | None) -> None:
        """Reset a table's state to the watermark of imported data, or to None for a full reload."""
        existing_row = (
            self.state().where(plan.table.matches()).select(STORED_AS).first()
        )
        row = (
            *plan.table,
            plan.table.target,
            plan.mode,
            plan.cursor,
            watermark,
            None,
            None,
            None,
            0,
            0,
        )
        state_df = create_local_dataframe(
            self._spark, [(*row, existing_row and existing_row[0])], PROGRESS_SCHEMA
        )
        state_df = self.state_table.prepare(self._as_starting_point(state_df))
        if self.state_table.exists():
            self.state_table.swap(TABLE_ID_COLUMNS, state_df, state_df)
        else:
            self.state_table.append(state_df)

    def _as_starting_point(self, state_df: DataFrame) -> DataFrame:
        return state_df

    def _read(self, table: Table, ddl: str) -> DataFrame:
        """Read a control table and conform it to `ddl`, even if its columns or types differ."""
        if not table.exists():
            return create_local_dataframe(self._spark, [], ddl)
        df, schema = table.read(), StructType.fromDDL(ddl)
        return (
            df
            if df.schema == schema
            else align_columns(cast_to_schema(df, schema), schema)
        )

    def _log_rows(self, attempts: Sequence[Attempt]) -> DataFrame:
        rows = (
            (
                log_id,
                attempt.run_id,
                *attempt.plan.table,
                attempt.plan.table.target,
                attempt.plan.mode,
                attempt.started_at,
                attempt.finished_at,
                attempt.status,
                attempt.rows.loaded,
                attempt.error,
                attempt.plan.cursor if attempt.plan.mode == INCREMENTAL else None,
                attempt.mark,
                attempt.rows.deleted,
                attempt.stored_as,
            )
            for log_id, attempt in enumerate(attempts, _next_log_id())
        )
        return to_run_log_rows(
            create_local_dataframe(self._spark, rows, ATTEMPT_SCHEMA)
        ).coalesce(1)


class AppendOnlyLedger(Ledger):
    """Records attempts with a single append to the log, and derives the state from the log.

    This lets runs for any number of sources write concurrently. The state table holds only
    baselines: migrated state and the rows written by `start_from`.
    """

    def state(self) -> DataFrame:
        baseline_df = self._read(
            self.state_table, f"{PROGRESS_SCHEMA}, first_log_id bigint"
        )
        if not self.log_table.exists():
            return baseline_df.drop("first_log_id")
        if not self.state_table.exists():
            return apply_attempts_to_state(self.runs(), forget_foreign_marks=True)
        first_ids_df = baseline_df.select(*TABLE_ID_COLUMNS, "first_log_id")
        attempts_df = skew_aware_join(
            self.runs(), first_ids_df, TABLE_ID_COLUMNS, ["id"], "left"
        )
        new_attempts_df = attempts_df.where(
            "first_log_id IS NULL OR id >= first_log_id"
        )
        return apply_attempts_to_state(
            new_attempts_df, baseline_df, forget_foreign_marks=True
        )

    def write(self, attempts: Sequence[Attempt]) -> None:
        self.log_table.append_shared(self._log_rows(attempts))

    def _as_starting_point(self, state_df: DataFrame) -> DataFrame:
        return state_df.withColumn("first_log_id", F.lit(_next_log_id()))
