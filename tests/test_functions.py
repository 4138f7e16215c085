from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidemark import TableId
from tidemark.functions.marks import format_watermark, parse_watermark
from tidemark.functions.names import target_name
from tidemark.functions.times import (
    hour_start,
    minute_index,
    minutes_between,
    seconds_between,
)
from tidemark.functions.types import safe_cast, to_sql_type
from tidemark.sources.catalog import TABLE_ID_SCHEMA


@pytest.mark.parametrize(
    ("literal", "text"),
    [
        ("TIMESTAMP_NTZ '2025-02-28 22:59:41.25'", "2025-02-28 22:59:41.250000"),
        ("TIMESTAMP_NTZ '2025-03-09 02:30:00'", "2025-03-09 02:30:00"),
        ("TIMESTAMP '2025-11-02 01:30:00.000001-05:00'", "2025-11-02 06:30:00.000001"),
        ("DATE '2025-01-31'", "2025-01-31"),
        ("9223372036854775807L", "9223372036854775807"),
        ("0", "0"),
        ("12.50BD", "12.50"),
        ("'it''s'", "it's"),
        ("X'00FF'", "00FF"),
    ],
)
def test_watermarks_round_trip_through_strings(spark, literal, text):
    df = spark.sql(f"SELECT {literal} AS cursor")
    data_type = df.schema["cursor"].dataType
    serialized = format_watermark(F.col("cursor"), data_type)
    matches_original = parse_watermark(serialized, data_type) == F.col("cursor")
    assert tuple(df.select(serialized, matches_original).first()) == (text, True)


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("9600", "timestamp_ntz"),
        ("9600", "date"),
        ("2025-02-30 00:00:00", "timestamp"),
        ("1.5", "int"),
    ],
)
def test_parse_watermark_returns_null_on_type_mismatch(spark, text, kind):
    assert (
        spark.range(1)
        .select(parse_watermark(F.lit(text), DataType.fromDDL(kind)))
        .first()[0]
        is None
    )


@pytest.mark.parametrize(
    ("literal", "target", "expected"),
    [
        ("' +007 '", "int", 7),
        ("'1.0'", "int", None),
        ("'2147483648'", "int", None),
        ("5L", "int", 5),
        ("3000000000L", "int", None),
        ("2.5D", "bigint", None),
        ("1.230BD", "decimal(5,2)", Decimal("1.23")),
        ("1.235BD", "decimal(5,2)", None),
        ("'1.235'", "decimal(5,2)", None),
        ("TIMESTAMP_NTZ '2025-01-01 00:00:00'", "date", date(2025, 1, 1)),
        ("TIMESTAMP_NTZ '2025-01-01 00:00:01'", "date", None),
        (
            "TIMESTAMP '2025-01-01 00:00:00+01:00'",
            "timestamp_ntz",
            datetime(2024, 12, 31, 23),
        ),
        ("12", "string", "12"),
        ("'2025-01-31'", "date", date(2025, 1, 31)),
        ("'soon'", "date", None),
        (
            "array(TIMESTAMP_NTZ '2025-01-01 00:00:00.000001')",
            "string",
            '["2025-01-01T00:00:00.000001"]',
        ),
        ("named_struct('b', 2, 'a', 1)", "struct<a:int,b:bigint,c:int>", (1, 2, None)),
        ("named_struct('a', 1, 'new', 2)", "struct<a:int,b:int>", None),
        ("array(1L, 3000000000L)", "array<int>", None),
    ],
)
def test_safe_cast_allows_only_lossless_conversions(spark, literal, target, expected):
    df = spark.sql(f"SELECT {literal} AS value")
    converted = safe_cast(
        F.col("value"), df.schema["value"].dataType, DataType.fromDDL(target)
    )
    assert df.select(converted).first()[0] == expected


def test_safe_cast_treats_timestamp_ntz_as_utc(spark):
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:01.5'")
    timestamp_ltz = safe_cast(
        timestamp_ntz, *map(DataType.fromDDL, ["timestamp_ntz", "timestamp"])
    )
    assert spark.range(1).select(F.unix_micros(timestamp_ltz)).first()[0] == 1_500_000


def test_maps_spark_types_to_sql_types(spark):
    expected = {
        "tinyint": "INTEGER",
        "float": "REAL",
        "decimal(12,2)": "NUMERIC(12,2)",
        "timestamp": "TIMESTAMP",
        "binary": "BYTEA",
        "array<int>": "TEXT",
        "interval day": "TEXT",
    }
    assert {ddl: to_sql_type(DataType.fromDDL(ddl)) for ddl in expected} == expected


def test_time_arithmetic_ignores_daylight_saving(frame):
    timestamps = datetime(2025, 3, 9, 1, 59, 30), datetime(2025, 3, 9, 2, 30, 0, 1)
    start, end = F.col("start"), F.col("end")
    result_df = frame("start timestamp_ntz, end timestamp_ntz", timestamps).select(
        seconds_between(start, end),
        minutes_between(start, end),
        minute_index(end) - minute_index(start),
        hour_start(end),
    )
    assert tuple(result_df.first()) == (1830.000001, 30, 31, datetime(2025, 3, 9, 2))


def test_target_names_match_in_python_and_spark(frame):
    expected_names = {
        TableId("DB1", "Año-2", "X.y"): "db1_año_2_x_y",
        TableId("a", "倉  b", "ré📦"): "a_倉__b_re__",
        TableId("İ", "ΟΔΟΣ", "m²"): "i__οδος_m²",
    }
    assert [table.target for table in expected_names] == list(expected_names.values())
    spark_rows = frame(TABLE_ID_SCHEMA, *expected_names).select(target_name()).collect()
    assert [name for (name,) in spark_rows] == list(expected_names.values())
