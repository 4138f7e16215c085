"""Extract source data using projections and filters that can be pushed down."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import InvalidWatermarkError
from tidemark.functions.marks import format_watermark, parse_watermark
from tidemark.functions.names import quote_identifiers, quoted_col
from tidemark.operators.conform import get_column_type, lowercase_column_names


def scan_source(
    source: DataFrame,
    columns: Sequence[str] | None = None,
    condition: Column | str | None = None,
) -> DataFrame:
    """Filter the source, then select `columns`. The condition may reference unselected columns."""
    df = source if condition is None else source.where(condition)
    return df if columns is None else df.select(quote_identifiers(columns))


def key_columns(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the key columns with lowercase names. No other column is read."""
    return lowercase_column_names(source).select(
        quote_identifiers(name.lower() for name in key)
    )


def get_distinct_keys(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys in the source."""
    return key_columns(source, key).distinct()


def watermark_literal(source: DataFrame, cursor: str, watermark: str) -> Column:
    """Convert a saved watermark to a literal of the cursor column's type.

    Casting the watermark rather than the column allows predicate pushdown.
    """
    cursor_type = get_column_type(source, cursor)
    value = parse_watermark(F.lit(watermark), cursor_type)
    if source.sparkSession.sql("VALUES (0)").select(value.isNull()).first()[0]:
        raise InvalidWatermarkError(
            f"the saved mark {watermark!r} is not a value of {cursor} ({cursor_type.simpleString()})"
        )
    return value


def filter_after_watermark(
    source: DataFrame,
    cursor: str,
    watermark: str | None,
    lookback: timedelta | int | None = None,
) -> DataFrame:
    """Return rows whose cursor is strictly above the watermark, or all rows if there is none.

    A lookback also includes rows up to that far behind the watermark, and rows with a null cursor.
    """
    if watermark is None:
        return source
    cursor_col = quoted_col(cursor)
    watermark_value = watermark_literal(source, cursor, watermark)
    if lookback is None:
        return source.where(cursor_col > watermark_value)
    return source.where(
        cursor_col.isNull() | (cursor_col >= watermark_value - F.lit(lookback))
    )


def filter_to_upper_bound(
    source: DataFrame, cursor: str, upper_bound: str | None
) -> DataFrame:
    """Return rows with a null cursor and, if `upper_bound` is set, rows at or below it."""
    limit = parse_watermark(
        F.lit(upper_bound).cast("string"), get_column_type(source, cursor)
    )
    return source.where(quoted_col(cursor).isNull() | (quoted_col(cursor) <= limit))


def compute_next_watermark(
    batch: DataFrame, cursor: str, watermark: str | None = None
) -> Column:
    """Build an aggregate for the maximum cursor as a string, null if none exceeds `watermark`."""
    cursor_type = get_column_type(batch, cursor)
    cursor_col = quoted_col(cursor)
    if watermark is not None:
        cursor_col = F.when(
            cursor_col > parse_watermark(F.lit(watermark), cursor_type), cursor_col
        )
    return format_watermark(F.max(cursor_col), cursor_type)
