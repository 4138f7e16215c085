"""Data quality jobs: profile source tables, reconcile targets against them, and repair targets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidemark.jobs.dataset import (
    COPY_WATERMARK,
    INVOICE_LINES,
    INVOICES,
    PRODUCTS,
    SNAPSHOT_TIME,
    adopt,
    select_data_and_load_time,
    create_table,
    read,
)
from tidemark.operators import profile, reconcile
from tidemark.operators.candidate_keys import find_minimal_keys
from tidemark.operators.conform import check_cast_compatibility
from tidemark.operators.merge import find_key_violations
from tidemark.sync.changes import backfill_columns, repair_target

log = logging.getLogger(__name__)


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "invoices"), read(spark, data_dir, "synced_invoices")


def reconcile_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that are missing, extra or mismatched in the target."""
    return reconcile.find_row_differences(
        *_read_source_and_target(spark, data_dir), INVOICES.key
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target invoice counts and amounts per business day."""
    return reconcile.compare_totals(
        *_read_source_and_target(spark, data_dir), "issued_on", "total"
    )


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums for each range of 1,024 invoice ids."""
    return reconcile.compare_key_ranges(
        *_read_source_and_target(spark, data_dir), "id", bits=10
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice changes that incremental syncs will never pick up, with the reason for each."""
    source, target = _read_source_and_target(spark, data_dir)
    return reconcile.find_missed_changes(
        source, target, INVOICES.key, INVOICES.cursor, COPY_WATERMARK
    )


def estimate_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate drift between source and target, to decide whether a repair is needed."""
    return reconcile.estimate_drift(
        *_read_source_and_target(spark, data_dir), INVOICES.key
    )


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines with no parent invoice in the target, with the reason for each."""
    lines = read(spark, data_dir, "invoice_lines").select(
        "id", "invoice_id", "subtotal"
    )
    source, target = _read_source_and_target(spark, data_dir)
    return reconcile.find_orphan_rows(lines, "invoice_id", target, source, "id")


def repair_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the target to match the source invoices, changing only the rows that differ."""
    target = adopt(create_table(spark), data_dir, "synced_invoices")
    source = read(spark, data_dir, "invoices")
    counts = repair_target(target, source, INVOICES.key, INVOICES.table, SNAPSHOT_TIME)
    log.info("%s repaired: %s", INVOICES.table, counts)
    return select_data_and_load_time(target.read())


def backfill_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill `channel` in existing target rows, where incremental syncs would leave it null."""
    target = adopt(create_table(spark), data_dir, "synced_invoices")
    backfill_columns(
        target, read(spark, data_dir, "invoices"), INVOICES.key, ["channel"]
    )
    return select_data_and_load_time(target.read())


def type_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which pack sizes, now strings at the source, still fit the target's integer column."""
    products = read(spark, data_dir, "products")
    cast_results = check_cast_compatibility(
        products, PRODUCTS.key, "pack_size", IntegerType()
    )
    if not cast_results.where("NOT fits").isEmpty():
        log.warning(
            "%s is not loadable: some values of pack_size do not fit int",
            PRODUCTS.table,
        )
    return cast_results


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of (invoice_id, line_no) as a merge key for the invoice lines."""
    return find_key_violations(
        read(spark, data_dir, "invoice_lines"), ["invoice_id", "line_no"]
    )


def find_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal candidate keys of up to three columns for lineitem, which has no primary key."""
    return find_minimal_keys(read(spark, data_dir, "lineitem")).select(
        F.array_join("key_columns", ",").alias("key_columns"),
        F.size("key_columns").alias("key_size"),
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-committing invoice lines missed by lookback windows from zero to one day."""
    lines = read(spark, data_dir, "invoice_lines")
    return profile.profile_late_commits(
        lines, "id", INVOICE_LINES.cursor, [0, 1, 10, 60, 360, 1440]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in each column of the invoice lines."""
    return profile.profile_columns(read(spark, data_dir, "invoice_lines"))


def read_partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds for reading the invoice lines in parallel as 4 or 64 balanced partitions."""
    lines = read(spark, data_dir, "invoice_lines")
    return profile.compute_range_bounds(lines, ["id", "invoice_id"], [4, 64])


def hot_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice ids and items frequent enough in the invoice lines to cause data skew."""
    return profile.find_heavy_hitters(
        read(spark, data_dir, "invoice_lines"), ["invoice_id", "item"]
    )
