"""Type mappings for the target store, and casts that guard against silent data loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import from_utc, to_utc

# Spark type to target database type. Decimals map to NUMERIC, and other unlisted types to TEXT.
SQL_TYPES = {
    "boolean": "BOOLEAN",
    "tinyint": "INTEGER",
    "smallint": "INTEGER",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "binary": "BYTEA",
    "string": "TEXT",
}

# Source catalog type to the Spark type it is read as.
CATALOG_TYPES = {
    "boolean": "boolean",
    "smallint": "smallint",
    "integer": "int",
    "bigint": "bigint",
    "real": "float",
    "double precision": "double",
    "date": "date",
    "timestamp with time zone": "timestamp",
    "timestamp without time zone": "timestamp_ntz",
    "bytea": "binary",
    "text": "string",
}

# Spark's default for numeric columns with no declared precision or scale.
UNBOUNDED_NUMERIC = "NUMERIC(38,18)"

NESTED_TYPES = (ArrayType, MapType, StructType)
_PADDED_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def to_sql_type(data_type: DataType) -> str:
    """Return the database column type used to store a Spark type."""
    if isinstance(data_type, DecimalType):
        return f"NUMERIC({data_type.precision},{data_type.scale})"
    return SQL_TYPES.get(data_type.simpleString(), "TEXT")


def catalog_column_to_sql_type() -> Column:
    """Return an expression equivalent to `to_sql_type` for rows of catalog column metadata."""
    data_type = F.col("data_type")
    numeric_type = F.concat(
        F.lit("NUMERIC("), "numeric_precision", F.lit(","), "numeric_scale", F.lit(")")
    )
    result = F.when(
        data_type == "numeric", F.coalesce(numeric_type, F.lit(UNBOUNDED_NUMERIC))
    )
    for catalog_type, spark_type in CATALOG_TYPES.items():
        result = result.when(data_type == catalog_type, SQL_TYPES[spark_type])
    return result.otherwise("TEXT")


def to_catalog_type(data_type: DataType) -> str:
    """Return the database catalog type name for a Spark type."""
    if isinstance(data_type, DecimalType):
        return "numeric"
    type_map = {
        spark_type: catalog_type for catalog_type, spark_type in CATALOG_TYPES.items()
    }
    return type_map.get(data_type.simpleString(), data_type.simpleString())


def to_storage_type(data_type: DataType) -> DataType:
    """Return the Spark type used to store `data_type` values in the target database."""
    if isinstance(data_type, (ByteType, ShortType)):
        return IntegerType()
    if isinstance(data_type, TimestampType):
        return TimestampNTZType()
    return StringType() if to_sql_type(data_type) == "TEXT" else data_type


def safe_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast `value` to the target type, returning null on truncation, overflow or invalid input."""
    if isinstance(source, NESTED_TYPES) and isinstance(target, NESTED_TYPES):
        # Convert via JSON to match struct fields by name. A cast would match them by position.
        text = to_json_text(value)
        converted = F.from_json(text, target)
        return F.when(
            to_json_text(F.from_json(to_json_text(converted), source)) == text,
            converted,
        )

    converted = value.try_cast(target)
    match source, target:
        case TimestampType(), TimestampNTZType():
            return to_utc(value)
        case TimestampNTZType(), TimestampType():
            return from_utc(value)
        case _, StringType():
            return (
                to_json_text(value) if isinstance(source, NESTED_TYPES) else converted
            )
        case StringType(), IntegralType():
            return F.when(value.rlike(_PADDED_INTEGER_PATTERN), converted)
        case StringType(), DecimalType():
            max_scale_type = DecimalType(38, 38 - target.precision + target.scale)
            return F.when(
                converted.cast(max_scale_type) == value.try_cast(max_scale_type),
                converted,
            )
        case StringType() | NullType(), _:
            return converted
    return F.when(converted.try_cast(source) == value, converted)


def to_json_text(value: Column) -> Column:
    """Serialize to JSON with microsecond UTC timestamps (Spark defaults to milliseconds)."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(value, options)
