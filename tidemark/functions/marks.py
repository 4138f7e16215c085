"""Watermarks are stored as strings, so one column fits all tables, and compared as typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import from_utc, to_utc

# Serialized watermark formats. A plain cast is too lenient for parsing: it would interpret the
# ID '9600', saved for a different cursor column, as the date 9600-01-01.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

_LENGTH_WITH_FRACTION = len("YYYY-MM-DD HH:MM:SS.ffffff")


def format_watermark(value: Column, cursor_type: DataType) -> Column:
    """Serialize a cursor value. Timestamps are in UTC, with either zero or six decimal places."""
    if isinstance(cursor_type, TimestampType):
        return format_watermark(to_utc(value), TimestampNTZType())
    text = value.cast("string")
    if isinstance(cursor_type, TimestampNTZType):
        return F.when(
            text.contains("."), F.rpad(text, _LENGTH_WITH_FRACTION, "0")
        ).otherwise(text)
    return F.hex(value) if isinstance(cursor_type, BinaryType) else text


def parse_watermark(text: Column, cursor_type: DataType) -> Column:
    """Parse a watermark string into a cursor value, returning null if it is invalid."""
    match cursor_type:
        case IntegralType():
            return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        case DateType():
            return F.when(text.rlike(DATE_PATTERN), text.try_cast(cursor_type))
        case TimestampNTZType():
            return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(cursor_type))
        case TimestampType():
            return F.when(text.rlike(TIMESTAMP_PATTERN), from_utc(text))
        case BinaryType():
            return F.unhex(text)
    return text.try_cast(cursor_type)


def get_watermark_for_cursor(cursor: Column) -> Column:
    """Return a state row's watermark if non-empty and saved for this exact cursor, else null."""
    watermark = F.col("last_value")
    return F.when(
        (F.col("incremental_column") == cursor) & (watermark != ""), watermark
    )
