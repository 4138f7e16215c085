"""Core types and constants shared across the library."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.errors import SyncError

# Columns that identify a source table in catalogs, plans, state and the run log.
TABLE_ID_COLUMNS = ["source_alias", "source_schema", "source_table"]

# Persisted values for load modes and attempt statuses.
INCREMENTAL = "incremental"
FULL_REFRESH = "full_refresh"
OK = "ok"
ERROR = "error"

# Audit columns on every target table: each row's load time and source table.
SYNCED_AT = "_etl_synced_at"
LINEAGE_COLUMNS = ["_etl_source_alias", "_etl_source_schema", "_etl_source_table"]
AUDIT_COLUMNS = [SYNCED_AT, *LINEAGE_COLUMNS]


class TableId(NamedTuple):
    """Source table identifier. Schema and table are case-sensitive."""

    alias: str
    schema: str
    table: str

    def __str__(self) -> str:
        return ".".join(self)

    @property
    def target(self) -> str:
        """The name of the target table."""
        return re.sub(r"\W", "_", "_".join(self).lower())

    def matches(self) -> Column:
        """Return a predicate selecting this table's rows in a catalog, state or log DataFrame."""
        alias, schema, table = (
            F.col(name) == part for name, part in zip(TABLE_ID_COLUMNS, self)
        )
        return alias & schema & table


@dataclass(frozen=True)
class TablePlan:
    """Load configuration for one table.

    `key` identifies rows, and `cursor` is the column whose maximum loaded value is the watermark.
    `lookback` is how far behind the watermark to re-read, to catch late commits.
    """

    table: TableId
    key: Sequence[str] = ()
    cursor: str | None = None
    lookback: timedelta | int | None = None

    def __post_init__(self) -> None:
        # Target column names are lowercase.
        object.__setattr__(self, "key", tuple(name.lower() for name in self.key))

    @property
    def mode(self) -> str:
        """The load mode. Incremental needs a cursor to detect changes and a key to merge them."""
        return INCREMENTAL if self.key and self.cursor else FULL_REFRESH


def manual_run_id() -> str:
    """Generate an id for a run that has no scheduler-assigned id."""
    return f"manual_{uuid.uuid4().hex[:12]}"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, which is how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Run context: the id used to log attempts and the clock used to time them."""

    id: str = field(default_factory=manual_run_id)
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def at(cls, timestamp: datetime, run_id: str | None = None) -> Run:
        """Create a run with its clock frozen at `timestamp`, for reproducible output."""
        return cls(run_id or manual_run_id(), lambda: timestamp)


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a load. A merge changes the table's size by `inserted - deleted`.

    `vanished` rows were read, but deleted from the source before its keys were listed. They count
    as both loaded and deleted.
    """

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    vanished: int = 0

    @property
    def loaded(self) -> int:
        return self.inserted + self.updated


@dataclass(frozen=True)
class Attempt:
    """The result of one attempt to load a table. `mark` is None if the watermark is unchanged."""

    run_id: str
    plan: TablePlan
    started_at: datetime
    finished_at: datetime
    rows: RowCounts = RowCounts()
    mark: str | None = None
    error: str | None = None
    stored_as: str | None = None

    @property
    def status(self) -> str:
        return OK if self.error is None else ERROR

    def as_failure(self, error: str) -> Attempt:
        """Return a failed copy of this attempt, with zero row counts and no watermark update."""
        return replace(self, rows=RowCounts(), mark=None, error=error)

    def require_ok(self) -> Attempt:
        """Raise `SyncError` if the attempt failed, for callers that require the table."""
        if self.error is not None:
            raise SyncError(f"{self.plan.table}: {self.error}")
        return self
