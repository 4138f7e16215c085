"""Storage-independent interface for tables in the central store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.operators.conform import (
    normalize_types,
    cast_to_schema,
    lowercase_column_names,
)
from tidemark.store.stage import Stage, Staged


class Table(ABC):
    """A table with all-or-nothing writes and additive schema evolution.

    Columns are resolved by name. A write adds any columns missing from the table.
    """

    keeps_nested_types = False
    counts_removed_rows = False

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def stage(self) -> Stage:
        """Complete any interrupted write and return a staging area for use with `load`."""

    @abstractmethod
    def evolve(self, incoming_schema: StructType) -> None:
        """Create the table if it does not exist, or add any missing columns."""

    @abstractmethod
    def load(self, staged: Staged, *, replace: bool) -> None:
        """Append prepared, staged rows to the table, or overwrite it if `replace` is set.

        The staged files may be moved into the table, so they must not be read afterwards.
        """

    @abstractmethod
    def swap(
        self,
        key: Sequence[str],
        delete_df: DataFrame,
        insert_df: DataFrame | None = None,
        *,
        partial_rows: bool = False,
    ) -> int | None:
        """Delete rows whose key is in `delete_df`, and insert the prepared rows in `insert_df`.

        With `partial_rows`, columns missing from `insert_df` keep their existing values.
        Returns the number of deleted rows if the table sets `counts_removed_rows`.
        """

    def enforce_key(self, key: Sequence[str]) -> None:
        """Enforce a unique constraint on `key` for all writers, if the backend supports it."""

    def exists(self) -> bool:
        return self.schema() is not None

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Lowercase column names and cast columns to this table's storage types."""
        normalized_df = normalize_types(
            lowercase_column_names(rows), keep_nested=self.keeps_nested_types
        )
        return cast_to_schema(normalized_df, self.schema() or StructType())

    def append(self, rows: DataFrame) -> int:
        """Append rows without modifying existing ones, and return the number written."""
        return self._write(rows, replace=False)

    def append_shared(self, rows: DataFrame) -> None:
        """Append a small batch. Safe for concurrent writers."""
        self.append(rows)

    def compact(self) -> None:
        """Compact data fragmented by small appends, if the backend does not do so itself."""

    def replace(self, rows: DataFrame) -> int:
        """Overwrite all rows, preserving the table definition, and return the new row count.

        The caller must retry an interrupted overwrite. Rows derived from the table itself
        should therefore be staged and passed to `load`.
        """
        return self._write(rows, replace=True)

    def _write(self, rows: DataFrame, *, replace: bool) -> int:
        with self.stage() as stage:
            staged = stage.write(self.prepare(rows))
            self.load(staged, replace=replace)
        return staged.count
