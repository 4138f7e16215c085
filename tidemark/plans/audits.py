"""Audit sync state and catalogs for problems that a regular run would not report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.marks import INTEGER_PATTERN, parse_watermark
from tidemark.model import INCREMENTAL, TABLE_ID_COLUMNS
from tidemark.operators.skew import skew_aware_join
from tidemark.plans.scope import get_base_tables
from tidemark.sources.catalog import NOT_NULLABLE

# Cursor columns that are set on insert and do not change on update.
INSERT_ONLY_CURSORS = ["id", "created_at"]


def _filter_incremental_tables(state_df: DataFrame) -> DataFrame:
    return state_df.where(
        (F.col("mode") == INCREMENTAL) & F.isnotnull("incremental_column")
    )


def find_orphaned_targets(
    state_df: DataFrame, sources_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Return target tables that are no longer synced, each with a `reason`."""
    base_tables_df = get_base_tables(tables_df).withColumn("listed", F.lit(True))
    known_sources_df = sources_df.withColumn("known", F.lit(True))
    is_schema_synced = F.array_contains(
        "schema_names", F.col("source_schema")
    ).eqNullSafe(True)
    reason = (
        F.when(F.isnull("known"), "source_removed")
        .when(~is_schema_synced, "schema_removed")
        .when(F.isnull("listed"), "table_dropped")
    )
    return (
        skew_aware_join(
            state_df, known_sources_df, ["source_alias"], TABLE_ID_COLUMNS, "left"
        )
        .join(base_tables_df, TABLE_ID_COLUMNS, "left")
        .select(
            *TABLE_ID_COLUMNS, "target_table", "last_run_at", reason.alias("reason")
        )
        .where(F.isnotnull("reason"))
    )


def find_cursor_risks(state_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Find cursor columns that can miss changes, with one row per incremental table and `risk`."""
    cursors_df = _filter_incremental_tables(state_df).select(
        *TABLE_ID_COLUMNS, "incremental_column"
    )
    is_cursor = F.col("column_name") == F.col("incremental_column")
    is_nullable = F.max(F.when(is_cursor, F.col("is_nullable") != NOT_NULLABLE))
    nullability_df = (
        columns_df.join(cursors_df, TABLE_ID_COLUMNS)
        .groupBy(cursors_df.columns)
        .agg(is_nullable.alias("nullable"))
    )
    risks = F.array(
        F.when(
            F.lower("incremental_column").isin(INSERT_ONLY_CURSORS), "misses_updates"
        ),
        F.when(F.col("nullable"), "nullable"),
        F.when(F.isnull("nullable"), "column_missing"),
    )
    risks_df = nullability_df.select(
        *TABLE_ID_COLUMNS, F.explode(risks).alias("risk"), "incremental_column"
    )
    return risks_df.where(F.isnotnull("risk"))


def broken_marks(state_df: DataFrame) -> DataFrame:
    """Return saved watermarks that are invalid, each with its `problem`.

    A `missing` watermark forces a full reload, a `malformed` one fails the table's load, and a
    `future` one causes all changes to be skipped until that time is reached.
    """
    raw_watermark = F.col("last_value")
    watermark_ts = parse_watermark(raw_watermark, TimestampNTZType())
    problem = (
        F.when(raw_watermark.isNull() | (raw_watermark == ""), "missing")
        .when(
            F.lower("incremental_column") == "id",
            F.when(~raw_watermark.rlike(INTEGER_PATTERN), "malformed"),
        )
        .when(watermark_ts.isNull(), "malformed")
        .when(watermark_ts > F.col("last_run_at"), "future")
        .alias("problem")
    )
    watermarks_df = _filter_incremental_tables(state_df).select(
        *TABLE_ID_COLUMNS, "incremental_column", raw_watermark, problem
    )
    return watermarks_df.where(F.isnotnull("problem"))


def detect_schema_drift(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return columns whose presence or type differs between same-named tables across sources."""
    table_key = ["source_schema", "source_table"]
    base_tables_df = get_base_tables(tables_df)
    source_counts_df = base_tables_df.groupBy(table_key).agg(
        F.count("*").alias("source_count")
    )
    # Both collected sets stay small: they are bounded by the number of sources and of SQL types.
    column_stats_df = (
        columns_df.join(base_tables_df, TABLE_ID_COLUMNS, "left_semi")
        .groupBy(*table_key, F.lower("column_name").alias("column_name"))
        .agg(
            F.size(F.collect_set("source_alias"))
            .cast("bigint")
            .alias("sources_with_column"),
            F.sort_array(F.collect_set("data_type")).alias("data_types"),
        )
    )
    return (
        column_stats_df.join(source_counts_df, table_key)
        .where("sources_with_column < source_count OR size(data_types) > 1")
        .select(
            *table_key,
            "column_name",
            "source_count",
            "sources_with_column",
            "data_types",
        )
    )
