"""Central store interface and target table name resolution."""

from __future__ import annotations

import hashlib
import json
from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.marks import get_watermark_for_cursor
from tidemark.functions.names import target_name
from tidemark.model import TABLE_ID_COLUMNS, TableId, TablePlan
from tidemark.operators.state import STORED_AS
from tidemark.store.ledger import Ledger
from tidemark.store.table import Table

# Schemas (or directories) for the target and control tables, and the control table names.
TARGET_SCHEMA = "synced"
CONTROL_SCHEMA = "etl_meta"
STATE_TABLE = "sync_state"
RUN_LOG_TABLE = "sync_runs"


class SyncProgress(NamedTuple):
    """A table's resolved target name and the watermark to resume from."""

    stored_as: str
    mark: str | None


class Store(ABC):
    """Stores one target table per source table, plus the ledger that records each load.

    Target names can collide. The first table to request a name becomes its owner (`holder`). The
    others get a hash suffix, and the ledger records the resolved name.
    """

    ledger: Ledger
    # Number of significant bytes in a table name.
    name_bytes = 255

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._holders: dict[bytes, TableId] = {}

    @abstractmethod
    def table(self, schema: str, name: str) -> Table:
        """Return a handle to a table in the store. The table need not exist yet."""

    def control_tables(self) -> tuple[Table, Table]:
        return self.table(CONTROL_SCHEMA, STATE_TABLE), self.table(
            CONTROL_SCHEMA, RUN_LOG_TABLE
        )

    def copy_of(self, table: TableId) -> Table:
        """Return a source table's target table, which no other source table shares."""
        if self._holders.get(self._claim(table)) == table:
            return self.table(TARGET_SCHEMA, table.target)
        return self.table(TARGET_SCHEMA, self.progress(TablePlan(table)).stored_as)

    def progress(self, plan: TablePlan) -> SyncProgress:
        """Return a table's resolved target name and watermark, using a single state query."""
        candidates_df = self.ledger.state().where(
            self._claims() == F.lit(self._claim(plan.table))
        )
        watermark = get_watermark_for_cursor(F.lit(plan.cursor))
        state_rows = candidates_df.select(
            F.array(TABLE_ID_COLUMNS), STORED_AS, watermark, _target_name_priority()
        ).collect()
        progress_by_table = {
            TableId(*table): SyncProgress(*values) for table, *values, _ in state_rows
        }
        stored_as, watermark = progress_by_table.get(plan.table, (None, None))
        priorities = [priority for *_, priority in state_rows if priority]
        return SyncProgress(
            self.place(plan.table, stored_as, priorities and min(priorities).holder),
            watermark,
        )

    def with_places(self, tables_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Add the `stored_as` and `holder` columns that `place` needs for each table."""
        owners_df = state_df.groupBy(self._claims().alias("claim")).agg(
            F.min(_target_name_priority()).alias("title")
        )
        return (
            tables_df.join(
                state_df.select(*TABLE_ID_COLUMNS, STORED_AS), TABLE_ID_COLUMNS, "left"
            )
            .join(owners_df, self._claims() == F.col("claim"), "left")
            .select(*tables_df.columns, STORED_AS, "title.holder")
        )

    def place(
        self, table: TableId, stored_as: str | None, holder: list[str] | None
    ) -> str:
        """Resolve a table's target name from its saved state, adding a hash suffix on collision."""
        if stored_as not in (None, table.target):
            return stored_as
        if (
            self._holders.setdefault(self._claim(table), TableId(*holder or table))
            == table
        ):
            return table.target
        suffix = f"__{hashlib.sha256(json.dumps(table).encode()).hexdigest()[:12]}"
        return (
            self._claim(table)[: self.name_bytes - len(suffix)].decode(errors="ignore")
            + suffix
        )

    def _claim(self, table: TableId) -> bytes:
        return table.target.encode()[: self.name_bytes]

    def _claims(self) -> Column:
        return F.substring(target_name().cast("binary"), 1, self.name_bytes)


def _target_name_priority() -> Column:
    """Return a state row's priority for owning its target name (lowest wins, null if ineligible).

    Migrated rows have no `stored_as` and rank after rows that have one.
    """
    is_unassigned = F.col(STORED_AS).isNull()
    priority = F.struct(
        is_unassigned.alias("unplaced"), F.array(TABLE_ID_COLUMNS).alias("holder")
    )
    return F.when(is_unassigned | (F.col(STORED_AS) == target_name()), priority)
