"""Column name quoting and target table naming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.model import TABLE_ID_COLUMNS


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def quoted_col(name: str) -> Column:
    """Return a column reference with the name quoted."""
    return F.col(quote_identifier(name))


def target_name() -> Column:
    """Return the target table name as a column expression equivalent to `TableId.target`."""
    return F.regexp_replace(
        F.lower(F.concat_ws("_", *TABLE_ID_COLUMNS)), r"[^\p{L}\p{N}]", "_"
    )
