"""Tests that backlogs, chunked loads and streams produce the same result as a single batch."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from unittest import mock

import pytest

from tests.support import count_scanned_rows, values
from tidemark import ParquetStore, RowCounts, TableId, TablePlan, sync_table
from tidemark.errors import InvalidMergeKeyError
from tidemark.operators.state import RUN_LOG_SCHEMA
from tidemark.store import Ledger, ParquetTable, Stage
from tidemark.streaming.batches import read_file_stream
from tidemark.streaming.extracts import (
    apply_extracts,
    stream_into_copy,
    stream_into_landing,
)
from tidemark.streaming.run_log import stream_into_incidents, stream_into_state
from tidemark.sync.backlog import sync_backlog, sync_each_extract
from tidemark.sync.chunks import load_in_chunks

ORDERS = TablePlan(TableId("shop", "sales", "orders"), key=["id"], cursor="version")
ORDERS_SCHEMA = "id int, item string, version int"
EXTRACTS_SCHEMA = f"{ORDERS_SCHEMA}, extracted_at timestamp_ntz"


def at_minute(minutes: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def test_hourly_runs_resume_after_stop_and_match_backlog_sync(spark, frame, tmp_path):
    versions = [
        {1: None, 2: None, 9: None},
        {1: 5, 3: None},
        {1: 5, 2: 2},
        {2: 6, 3: 4, 4: 10},
    ]
    rows = [
        (key, f"hour {hour}", version, at_minute(60 * hour))
        for hour, extract in enumerate(versions)
        for key, version in extract.items()
    ]
    extracts_df = frame(EXTRACTS_SCHEMA, *rows[::-1], *rows)
    keys_df = frame("id int", *zip([1, 2, 3, 4]))
    for stop_after in (2, None):
        hourly_store = ParquetStore(spark, str(tmp_path / "stepwise"))
        assert (
            len(
                sync_each_extract(
                    hourly_store, ORDERS, extracts_df, keys_df, stop_after
                )
            )
            == 2
        )
    run_log_df = hourly_store.ledger.runs().where("finished_at > started_at")
    assert values(
        run_log_df, "run_id", "rows_loaded", "new_last_value", "rows_deleted"
    ) == [
        ("scheduled__2025-03-01T00:00:00", 3, None, 0),
        ("scheduled__2025-03-01T01:00:00", 2, "5", 0),
        ("scheduled__2025-03-01T02:00:00", 0, None, 0),
        ("scheduled__2025-03-01T03:00:00", 2, "10", 1),
    ]

    backlog_store = ParquetStore(spark, str(tmp_path / "together"))
    assert sync_backlog(backlog_store, ORDERS, extracts_df, keys_df).mark == "10"
    assert backlog_store.ledger.runs().count() == 1
    for store in (hourly_store, backlog_store):
        actual = values(
            store.copy_of(ORDERS.table).read(), "id", "version", "_etl_synced_at"
        )
        assert actual == [
            (1, 5, at_minute(60)),
            (2, 6, at_minute(180)),
            (3, None, at_minute(60)),
            (4, 10, at_minute(180)),
        ]


def test_hourly_runs_scan_target_keys_once_per_run(spark, frame, parquet_store):
    num_rows, hours = 10_000, 4
    source_df = spark.range(num_rows).selectExpr(
        "int(id)", "'a' AS item", "0 AS version"
    )
    parquet_store.copy_of(ORDERS.table).replace(source_df)
    extracts_df = frame(
        EXTRACTS_SCHEMA,
        *((hour, "b", hour, at_minute(60 * hour)) for hour in range(hours)),
    )
    rows_read = count_scanned_rows(
        spark, lambda: sync_each_extract(parquet_store, ORDERS, extracts_df, source_df)
    )
    # Each run does three scans: key lookup, staging and overwrite. The first and last runs also
    # validate the target keys, and the last run stages and compares the source keys.
    assert rows_read // num_rows == 3 * hours + 2 + 2
    assert (
        parquet_store.copy_of(ORDERS.table).read().where("item = 'b'").count() == hours
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_subsequent_hourly_runs_count_rows_and_validate_keys(
    parquet_store, frame, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    target = parquet_store.copy_of(ORDERS.table)
    target.replace(
        frame(f"{ORDERS_SCHEMA}, old string", (1, "a", 0, "x"), (2, "a", 0, "y"))
    )
    second_extract = [
        (2, None, 2, at_minute(60)),
        (3, "c", 2, at_minute(60)),
        (4, "c", 2, at_minute(60)),
    ]
    later_rows = (
        (1, "no cursor", None, at_minute(120)),
        (None, "d", 3, at_minute(180)),
        (5, "e", 4, at_minute(240)),
    )
    extracts_df = frame(
        EXTRACTS_SCHEMA,
        (1, "b", 1, at_minute(0)),
        *second_extract,
        *second_extract,
        *later_rows,
    )
    *successful_runs, failed_run = sync_each_extract(
        parquet_store, ORDERS, extracts_df, frame("id int")
    )
    assert [run.rows for run in successful_runs] == [
        RowCounts(0, 1),
        RowCounts(2, 1),
        RowCounts(),
    ]
    assert "1 row(s) have a null in their key" in failed_run.error
    expected = [(1, "b", "x"), (2, None, "y"), (3, "c", None), (4, "c", None)]
    assert values(target.read(), "id", "item", "old") == expected


@pytest.mark.parametrize(
    ("key", "complaint"), [(9, "repeat a key"), (None, "null in their key")]
)
def test_hourly_runs_reject_target_with_invalid_merge_key(
    parquet_store, frame, key, complaint
):
    extracts_df = frame(
        EXTRACTS_SCHEMA,
        *((9 - hour, "a", hour, at_minute(60 * hour)) for hour in range(3)),
    )
    sync_each_extract(parquet_store, ORDERS, extracts_df, extracts_df, stop_after=1)
    parquet_store.copy_of(ORDERS.table).append(frame(ORDERS_SCHEMA, (key, "b", 0)))
    (resumed_run,) = sync_each_extract(parquet_store, ORDERS, extracts_df, extracts_df)
    assert complaint in resumed_run.error


def test_chunked_load_reads_source_once_and_rejects_duplicate_keys(
    spark, parquet_store
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    version_expr = "make_timestamp_ntz(2025, int(id) + 1, 1, 0, 0, 0) AS version"
    source_df = spark.range(4).selectExpr("id", version_expr)
    with pytest.raises(InvalidMergeKeyError, match="repeat a key"):
        load_in_chunks(
            parquet_store, ORDERS, source_df.selectExpr("id % 3 AS id", "version")
        )
    assert (
        len(
            load_in_chunks(
                parquet_store,
                ORDERS,
                source_df.mapInArrow(count_rows, source_df.schema),
            )
        )
        == 4
    )
    assert rows_read.value == 4


def test_each_chunked_load_run_stages_only_its_own_chunks(
    parquet_store, frame, monkeypatch
):
    timestamps = [
        None,
        at_minute(-1),
        at_minute(0),
        at_minute(1),
        at_minute(60 * 24 * 31),
    ]
    source_df = frame("id int, version timestamp_ntz", *enumerate(timestamps))
    original_write, staged_counts = Stage.write, []

    def spy_write(stage, rows, partition_by=None):
        staged = original_write(stage, rows, partition_by)
        if partition_by:
            staged_counts.append(staged.count)
        return staged

    monkeypatch.setattr(Stage, "write", spy_write)
    runs = [
        load_in_chunks(parquet_store, ORDERS, source_df, stop_after=n)
        for n in (0, 2, 1, 5)
    ]
    assert [[a.rows.loaded for a in attempts] for attempts in runs] == [
        [],
        [1, 1],
        [2],
        [1],
    ]
    assert staged_counts == [0, 2, 2, 1]
    assert values(
        parquet_store.copy_of(ORDERS.table).read(), "id", "version"
    ) == values(source_df)


def test_chunked_load_recovers_from_crash_before_saving_watermark(
    parquet_store, frame, monkeypatch
):
    timestamps = [
        None,
        datetime(1999, 12, 31, 23, 59, 59),
        datetime(2000, 1, 1),
        datetime(2025, 6, 5),
    ]
    source_df = frame("id int, version timestamp_ntz", *enumerate(timestamps * 2))
    assert [
        a.mark for a in load_in_chunks(parquet_store, ORDERS, source_df, stop_after=1)
    ] == [None]

    def simulate_crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Ledger, "record", simulate_crash)
        load_in_chunks(parquet_store, ORDERS, source_df)

    watermarks = [
        attempt.mark for attempt in load_in_chunks(parquet_store, ORDERS, source_df)
    ]
    assert watermarks == ["2000-01-01 00:00:00", "2025-06-05 00:00:00"]
    assert values(
        parquet_store.copy_of(ORDERS.table).read(), "id", "version"
    ) == values(source_df)
    assert load_in_chunks(parquet_store, ORDERS, source_df) == []
    assert sync_table(parquet_store, ORDERS, source_df).rows.loaded == 0


class CrashingTable(ParquetTable):
    """A table that raises after each write, before the stream can commit the micro-batch."""

    def load(self, staged, *, replace):
        super().load(staged, replace=replace)
        raise OSError("crash")

    def swap(self, *args, **kwargs):
        super().swap(*args, **kwargs)
        raise OSError("crash")


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that appends input rows, crashes and restarts a stream, and reads its sink."""
    input_dir, checkpoint_dir, table_path = (
        str(tmp_path / name) for name in ("inbox", "checkpoint", "table")
    )

    def run(start_query, ddl: str, *rows):
        frame(ddl, *rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(ddl).parquet(input_dir)
        with pytest.raises(Exception, match="crash"):
            start_query(
                stream_df, checkpoint_dir, CrashingTable(spark, table_path)
            ).awaitTermination()
        start_query(
            stream_df, checkpoint_dir, ParquetTable(spark, table_path)
        ).awaitTermination()
        return ParquetTable(spark, table_path).read()

    return run


def test_streaming_upsert_ignores_stale_versions_and_propagates_deletes(deliver, frame):
    keys = [1, 2, 3, 4]
    start_query = partial(
        stream_into_copy, plan=ORDERS, source_keys=lambda: frame("id int", *zip(keys))
    )
    deliver(
        start_query,
        EXTRACTS_SCHEMA,
        *((key, "second", 5, at_minute(60)) for key in keys),
    )
    keys.remove(4)
    late_rows = [
        (1, "first", 5, at_minute(0)),
        (2, "first", 6, at_minute(0)),
        (3, "third", None, at_minute(120)),
    ]
    target_df = deliver(start_query, EXTRACTS_SCHEMA, *late_rows)
    assert values(target_df, "id", "item") == [
        (1, "second"),
        (2, "first"),
        (3, "second"),
    ]


def test_batch_applies_upserts_and_deletes_in_single_write(spark, frame, tmp_path):
    target = ParquetTable(spark, str(tmp_path))
    apply_extracts(
        target,
        ORDERS,
        frame(EXTRACTS_SCHEMA, (1, "a", 1, at_minute(0)), (2, "a", 1, at_minute(0))),
    )
    with mock.patch.object(target, "swap", wraps=target.swap) as swap_spy:
        apply_extracts(
            target,
            ORDERS,
            frame(EXTRACTS_SCHEMA, (1, "b", 2, at_minute(60))),
            frame("id int", (1,)),
        )
    assert (swap_spy.call_count, values(target.read(), "id", "item")) == (1, [(1, "b")])


def test_landing_deduplicates_extracts_regardless_of_lateness(deliver):
    start_query = partial(stream_into_landing, key=["id"])
    older_row = (1, None, None, at_minute(0))
    newer_row = (1, None, None, at_minute(10**6))
    assert values(deliver(start_query, EXTRACTS_SCHEMA, older_row, older_row)) == [
        older_row
    ]
    assert values(deliver(start_query, EXTRACTS_SCHEMA, newer_row, older_row)) == [
        older_row,
        newer_row,
    ]


def make_attempt(
    attempt_id: int,
    minute: int,
    status: str,
    rows_loaded: int = 0,
    watermark: str | None = None,
) -> tuple:
    common_fields = "run", "a", "s", "t", "a_s_t", "incremental"
    return (
        attempt_id,
        *common_fields,
        at_minute(minute),
        None,
        status,
        rows_loaded,
        None,
        "id",
        watermark,
    )


def test_streaming_state_counts_each_attempt_once_in_event_time_order(deliver):
    deliver(
        stream_into_state,
        RUN_LOG_SCHEMA,
        make_attempt(1, 60, "error"),
        make_attempt(2, 0, "ok", 5, "5"),
    )
    state_df = deliver(
        stream_into_state, RUN_LOG_SCHEMA, make_attempt(3, 30, "ok", 2, "7")
    )
    assert values(state_df, "last_status", "last_value", "rows_loaded_total") == [
        ("error", "7", 7)
    ]


def test_late_arriving_failure_merges_two_incidents(deliver):
    separate_failures = make_attempt(1, 0, "error"), make_attempt(2, 20, "error")
    assert (
        deliver(stream_into_incidents, RUN_LOG_SCHEMA, *separate_failures).count() == 2
    )
    merged_df = deliver(
        stream_into_incidents, RUN_LOG_SCHEMA, make_attempt(3, 10, "error")
    )
    assert values(merged_df) == [("a", at_minute(0), at_minute(20), 3)]
    final_df = deliver(
        stream_into_incidents, RUN_LOG_SCHEMA, make_attempt(4, 31, "error")
    )
    assert values(final_df) == [
        ("a", at_minute(0), at_minute(20), 3),
        ("a", at_minute(31), at_minute(31), 1),
    ]


def test_file_backlog_is_processed_in_bounded_micro_batches(spark, frame, tmp_path):
    for key in range(3):
        frame(EXTRACTS_SCHEMA, (key, "a", 1, at_minute(0))).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
    target = ParquetTable(spark, str(tmp_path / "copy"))
    stream_df = read_file_stream(
        spark, str(tmp_path / "inbox"), EXTRACTS_SCHEMA, batch_bytes=1
    )
    query = stream_into_copy(stream_df, str(tmp_path / "checkpoint"), target, ORDERS)
    query.awaitTermination()
    assert (query.lastProgress.batchId, target.read().count()) == (2, 3)
