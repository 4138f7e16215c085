"""Tests for repeated syncs of one table. Tests that take `store` run on Parquet and a database."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.support import count_scanned_rows, values
from tidemark import RowCounts, TableId, TablePlan, sync_table

ORDERS = TablePlan(TableId("shop", "Sales", "Orders"), key=["ID"], cursor="Version")
ORDERS_SCHEMA = "ID int, Item string, Version int"
NOON = datetime(2025, 3, 1, 12)


def test_static_source_keys_are_scanned_once(spark, parquet_store):
    num_rows = 10_000
    df = spark.range(num_rows).selectExpr("id", "id AS version")
    sync_table(parquet_store, ORDERS, df).require_ok()
    scanned = count_scanned_rows(
        spark, lambda: sync_table(parquet_store, ORDERS, df).require_ok()
    )
    # Expect three scans: rows past the watermark, source keys and target keys.
    assert scanned // num_rows == 3


def test_retried_tasks_count_and_write_each_row_once(spark, parquet_store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 50_000, numPartitions=2).selectExpr("id", "id AS version")
    attempt = sync_table(
        parquet_store, ORDERS, df.mapInArrow(fail_first_attempt, df.schema)
    )
    assert (attempt.rows, attempt.mark) == (RowCounts(inserted=50_000), "49999")
    assert parquet_store.copy_of(ORDERS.table).read().count() == 50_000


EDITS = st.dictionaries(
    st.integers(60, 68), st.sampled_from(["delete", None, "", "x"]), min_size=1
)
