"""Compare each SQL-expressible job with its reference query on sample, edge-case and empty data."""

from __future__ import annotations

import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, get_physical_plan, run_sql
from tidemark.jobs import get_job_sql, loading, quality, reporting
from tidemark.jobs.__main__ import main


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize(
    "job", [reporting.state_report, reporting.recent_runs], ids=name_of
)
def test_report_row_order_matches_reference_sql(spark, job, awkward_dir):
    _, expected = run_sql(get_job_sql(job.__name__), awkward_dir)
    assert [tuple(row) for row in job(spark, awkward_dir).collect()] == expected


def test_product_type_normalization_is_lossless(spark, data_dir):
    normalized_df = loading.conform_types(spark, data_dir)
    assert {("on_hand", "int"), ("tags", "string"), ("dims", "string")} < set(
        normalized_df.dtypes
    )

    def parse_json_columns(row: dict) -> dict:
        null_dims = dict.fromkeys(["width_mm", "height_mm", "depth_mm"])
        tags = None if row["tags"] is None else json.loads(row["tags"])
        dims = None if row["dims"] is None else null_dims | json.loads(row["dims"])
        return row | {"tags": tags, "dims": dims}

    original = pq.read_table(f"{data_dir}/products.parquet").sort_by("id").to_pylist()
    assert [
        parse_json_columns(row.asDict())
        for row in normalized_df.orderBy("id").collect()
    ] == original


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (loading.scan_incremental, "GreaterThan(created_at,2025-02-28T22:59:41.250)"),
        (loading.scan_table, "GreaterThan(quantity,0)"),
        (loading.scan_keys, "ReadSchema: struct<id:bigint>"),
        (loading.high_water_mark, "GreaterThan(id,"),
        (loading.load_counts, "ReadSchema: struct<id:bigint,updated_at:timestamp_ntz>"),
        (reporting.recent_runs, "TakeOrderedAndProject"),
        (reporting.costly_refreshes, "row_number(), 10, Partial"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_physical_plan_uses_pushdown_or_column_pruning(
    spark, sample_dir, job, expected
):
    assert expected in get_physical_plan(job(spark, sample_dir))


def test_type_drift_check_logs_tables_with_incompatible_values(
    spark, awkward_dir, empty_dir, caplog
):
    quality.type_drift_check(spark, empty_dir)
    assert "not loadable" not in caplog.text
    quality.type_drift_check(spark, awkward_dir)
    assert "depot.stock.products is not loadable" in caplog.text


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(["broken_marks", sample_dir, "--output", str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(output_df, get_job_sql("broken_marks"), sample_dir)
