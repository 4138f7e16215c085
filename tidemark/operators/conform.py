"""Conform source data to a target table: column names, audit columns, schema and types."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tidemark.errors import SyncError
from tidemark.functions.names import quote_identifiers, quoted_col, quote_identifier
from tidemark.functions.times import timestamp_literal
from tidemark.functions.types import NESTED_TYPES, safe_cast, to_storage_type
from tidemark.model import AUDIT_COLUMNS, TableId


def get_types_by_name(schema: StructType) -> dict[str, DataType]:
    """Map lowercase column names to their data types."""
    return {field.name.lower(): field.dataType for field in schema}


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Look up a column's type case-insensitively. Raise `SyncError` if the column is missing."""
    try:
        return get_types_by_name(df.schema)[name.lower()]
    except KeyError:
        raise SyncError(f"the table has no column {name!r}") from None


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a readable `SyncError` if any of the columns is missing."""
    for name in names:
        get_column_type(df, name)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names. Raise `SyncError` if any would collide."""
    lowercased = [name.lower() for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(lowercased).items() if count > 1
    )
    if duplicates:
        raise SyncError(f"column names differ only in case: {', '.join(duplicates)}")
    return df if lowercased == df.columns else df.toDF(*lowercased)


def add_audit_columns(
    df: DataFrame, table_id: TableId, synced_at: datetime | Column
) -> DataFrame:
    """Lowercase the column names and add or overwrite the load time and source audit columns."""
    if isinstance(synced_at, datetime):
        synced_at = timestamp_literal(synced_at)
    audit_values = [
        synced_at,
        F.lit(table_id.alias.lower()),
        F.lit(table_id.schema),
        F.lit(table_id.table),
    ]
    return lowercase_column_names(df).withColumns(
        dict(zip(AUDIT_COLUMNS, audit_values))
    )


def evolve_schema(current: StructType | None, incoming: StructType) -> StructType:
    """Return `current` with the new columns of `incoming` appended, lowercased and nullable.

    Columns are never dropped, renamed or retyped, so existing data stays readable.
    """
    current = current or StructType()
    current_types = get_types_by_name(current)
    new_fields = [
        StructField(name, data_type)
        for name, data_type in get_types_by_name(incoming.toNullable()).items()
        if name not in current_types
    ]
    return StructType([*current, *new_fields])


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, filling those missing from `df` with nulls."""
    existing_types = get_types_by_name(df.schema)
    return df.select(
        *(
            (
                quote_identifier(field.name)
                if field.name.lower() in existing_types
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast matching columns to their types in `schema`. A value that cannot be cast is an error."""
    target_types = get_types_by_name(schema)
    casts = {}
    for field in df.schema:
        target = target_types.get(field.name.lower(), field.dataType)
        if target.simpleString() != field.dataType.simpleString():
            value = quoted_col(field.name)
            error_message = (
                f"a value of column {field.name!r} does not fit {target.simpleString()}"
            )
            casts[field.name] = F.coalesce(
                safe_cast(value, field.dataType, target),
                F.when(value.isNotNull(), F.raise_error(error_message)),
            )
    return df.withColumns(casts) if casts else df


def normalize_types(df: DataFrame, *, keep_nested: bool = False) -> DataFrame:
    """Cast columns to storage types: widened integers, UTC timestamps and JSON for nested data."""
    storage_fields = [
        StructField(field.name, to_storage_type(field.dataType))
        for field in df.schema
        if not (keep_nested and isinstance(field.dataType, NESTED_TYPES))
    ]
    return cast_to_schema(df, StructType(storage_fields))


def check_cast_compatibility(
    df: DataFrame, key: Sequence[str], name: str, target: DataType
) -> DataFrame:
    """Return each row's key, `raw_value`, value cast to `target`, and a `fits` validity flag.

    Applies the same rule as `cast_to_schema` does during a load, but invalid values do not raise.
    """
    raw_value = quoted_col(name)
    cast_value = safe_cast(raw_value, get_column_type(df, name), target)
    return df.select(
        *quote_identifiers(key),
        raw_value.alias("raw_value"),
        cast_value.alias(name),
        (raw_value.isNull() | cast_value.isNotNull()).alias("fits"),
    )
