"""Catalog-based jobs: table, column and key discovery, load planning and audits.

Arrays are returned as delimited strings so that every result can be exported as a flat table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.dataset import read, read_catalog
from tidemark.model import TABLE_ID_COLUMNS
from tidemark.operators.merge import anti_join_keys
from tidemark.operators.state import with_state
from tidemark.plans import audits, columns, dependencies, keys, scope
from tidemark.plans.load_plan import (
    PlanRules,
    plan_loads,
    with_modes,
    with_target_names,
)
from tidemark.plans.scope import Scope


def _read_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.get_base_tables(read(spark, data_dir, "catalog_tables"))


def _join_names(names: Column | str) -> Column:
    return F.array_join(names, ",")


def _array_length(column_name: str) -> Column:
    return F.size(column_name).cast("bigint")


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base tables in each source's configured schemas, numbered in sync order."""
    tables_df = read(spark, data_dir, "catalog_tables")
    sources_df = read(spark, data_dir, "sync_sources")
    return scope.with_sync_order(scope.get_configured_tables(tables_df, sources_df))


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns in order, with their types and the NOT NULL subset."""
    column_specs = F.transform(
        "columns", lambda col: F.concat_ws(":", col["name"], col["type"])
    )
    return columns.column_lists(read(spark, data_dir, "catalog_columns")).select(
        *TABLE_ID_COLUMNS,
        _array_length("columns").alias("column_count"),
        _join_names(column_specs).alias("column_list"),
        _join_names("not_null").alias("not_null_columns"),
    )


def discover_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each primary key with its columns in declared order."""
    keys_df = keys.primary_keys(
        read(spark, data_dir, "catalog_constraints"),
        read(spark, data_dir, "catalog_key_usage"),
    )
    key_str = _join_names("key_columns")
    return keys_df.withColumns(
        {"key_columns": key_str, "key_size": _array_length("key_columns")}
    )


def discover_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's UNIQUE constraints as ordered column lists."""
    keys_df = keys.unique_keys(
        read(spark, data_dir, "catalog_constraints"),
        read(spark, data_dir, "catalog_key_usage"),
    )
    keys_str = F.array_join(F.transform("unique_keys", _join_names), ";")
    return keys_df.withColumns(
        {"unique_keys": keys_str, "key_count": _array_length("unique_keys")}
    )


def exclude_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter every source's audit trail, import buffer and ledger tables out of the catalog."""
    excluded_tables = ["public.audit_trail", "STAGING.Import_Buffer", "trade.ledger"]
    return scope.drop_excluded_tables(
        read(spark, data_dir, "catalog_tables"), excluded_tables
    )


def select_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tables to sync for each of four example scopes."""
    scopes = [
        Scope("HUB"),
        Scope("Hub", "public"),
        Scope("hub", "trade", all_sources=True),
        Scope(schema="Public", all_sources=True),
    ]
    tables_df = read(spark, data_dir, "catalog_tables")
    sources_df = read(spark, data_dir, "sync_sources")
    return scope.resolve_scope_tables(tables_df, sources_df, scopes)


def pick_cursor_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's cursor column and its type, or nulls if it has none."""
    cursors_df = columns.cursor_columns(read(spark, data_dir, "catalog_columns"))
    return _read_base_tables(spark, data_dir).join(cursors_df, TABLE_ID_COLUMNS, "left")


def pick_effective_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a safe merge key for each table and report its constraint type."""
    catalog = read_catalog(spark, data_dir)
    keys_df = scope.get_base_tables(catalog.tables).join(
        keys.effective_keys(catalog), TABLE_ID_COLUMNS, "left"
    )
    return keys_df.withColumn("key_columns", _join_names("key_columns")).fillna(
        {"key_kind": "none"}
    )


def decide_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each table's load mode, with and without the full refresh fallback."""
    catalog = read_catalog(spark, data_dir)
    modes_df = with_modes(scope.get_base_tables(catalog.tables), catalog)
    return modes_df.select(
        *TABLE_ID_COLUMNS, "has_cursor", "has_key", "mode", "mode_without_fallback"
    )


def target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's target name and the number of source tables that map to it."""
    return with_target_names(_read_base_tables(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's target name, flagging collisions that would fail the load."""
    return columns.target_columns(read(spark, data_dir, "catalog_columns"))


def create_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target column definitions for tables that have never been synced."""
    unsynced_df = anti_join_keys(
        _read_base_tables(spark, data_dir),
        read(spark, data_dir, "sync_state"),
        TABLE_ID_COLUMNS,
    )
    return columns.target_definitions(
        unsynced_df, read(spark, data_dir, "catalog_columns")
    )


def lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's sync state, or nulls if it has never been synced."""
    return with_state(
        _read_base_tables(spark, data_dir), read(spark, data_dir, "sync_state")
    )


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next run for all sources: target, key, cursor, load mode and starting watermark."""
    plan_df = plan_loads(
        read_catalog(spark, data_dir),
        read(spark, data_dir, "sync_sources"),
        read(spark, data_dir, "sync_state"),
        PlanRules(excluded_tables=["public.audit_trail"]),
    )
    return plan_df.withColumn("key_columns", _join_names("key_columns")).drop(
        "cursor_type"
    )


def dependency_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table to a load wave so that parent tables load before their children."""
    return dependencies.compute_load_waves(
        read(spark, data_dir, "catalog_tables"),
        read(spark, data_dir, "catalog_constraints"),
    )


def consistency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that are connected by foreign keys and should be synced together."""
    return dependencies.find_consistency_groups(
        read(spark, data_dir, "catalog_tables"),
        read(spark, data_dir, "catalog_constraints"),
    )


def orphaned_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target tables no longer synced because their source, schema or table was removed."""
    return audits.find_orphaned_targets(
        read(spark, data_dir, "sync_state"),
        read(spark, data_dir, "sync_sources"),
        read(spark, data_dir, "catalog_tables"),
    )


def cursor_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incremental tables whose cursor column can silently miss changes."""
    return audits.find_cursor_risks(
        read(spark, data_dir, "sync_state"), read(spark, data_dir, "catalog_columns")
    )


def broken_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved watermarks that are missing, malformed or in the future."""
    return audits.broken_marks(read(spark, data_dir, "sync_state"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between tables with the same name in different sources."""
    drift_df = audits.detect_schema_drift(
        read(spark, data_dir, "catalog_tables"),
        read(spark, data_dir, "catalog_columns"),
    )
    return drift_df.withColumn("data_types", _join_names("data_types"))
