"""Tests for run log statistics and models, using holdout data and synthetic logs."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, values
from tidemark.functions.times import timestamp_literal
from tidemark.jobs import reporting
from tidemark.jobs.dataset import LAST_DAY, read
from tidemark.model import TABLE_ID_COLUMNS
from tidemark.monitoring.anomalies import detect_volume_anomalies
from tidemark.monitoring.durations import predict_durations
from tidemark.monitoring.errors import infer_error_causes
from tidemark.monitoring.failures import predict_failures
from tidemark.operators.state import RUN_LOG_SCHEMA

DURATION_SECONDS_SQL = "date_sub('microsecond', started_at, finished_at) / 1e6"


@pytest.fixture
def run_log(frame):
    """Return a factory that builds a run log from one dict of field overrides per attempt."""

    def make_row(
        key,
        table="t",
        hour=0,
        alias="a",
        mode="incremental",
        rows=0,
        seconds=1,
        error=None,
    ):
        start = LAST_DAY + timedelta(hours=hour)
        metadata = key, "run", alias, "public", table, "target", mode
        outcome = "ok" if error is None else "error", rows, error, None, None
        return *metadata, start, start + timedelta(seconds=seconds), *outcome

    return lambda attempts: frame(
        RUN_LOG_SCHEMA, *(make_row(n, **a) for n, a in enumerate(attempts))
    )


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        f"""SELECT source_alias, mode, list_sort(list({DURATION_SECONDS_SQL})) FROM sync_runs
            WHERE status = 'ok' AND finished_at >= started_at GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    actual = values(reporting.load_time_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*keys, len(durations)) for *keys, durations in groups
    ]
    for row, (_, _, durations) in zip(actual, groups):
        for quantile, value in zip([0.5, 0.95, 0.99], row[3:]):
            low_rank = bisect_left(durations, value)
            high_rank = bisect_right(durations, value)
            assert low_rank < high_rank
            assert (
                low_rank / len(durations) - 0.001
                <= quantile
                <= high_rank / len(durations) + 0.001
            )


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    train_filter = f"status = 'ok' AND started_at < '{LAST_DAY}'"
    _, train_rows = run_sql(
        f"SELECT {DURATION_SECONDS_SQL} FROM sync_runs WHERE {train_filter}", sample_dir
    )
    baseline = median(seconds for (seconds,) in train_rows)
    loads = reporting.predict_load_seconds(spark, sample_dir).collect()
    error = mean(abs(math.log(predicted / actual)) for _, actual, predicted in loads)
    assert error < 0.4 * mean(
        abs(math.log(baseline / actual)) for _, actual, _ in loads
    )


def test_duration_model_handles_unseen_sizes_sources_and_modes(run_log):
    train = [
        {"hour": -1, "rows": rows, "seconds": 2 + rows / 100} for rows in (0, 100, 5000)
    ]
    holdout = [
        {"rows": 1_000_000},
        {"rows": 300, "alias": "new"},
        {"rows": None},
        {"mode": "other"},
    ]
    predicted = [
        row[2] for row in values(predict_durations(run_log(train + holdout), LAST_DAY))
    ]
    assert predicted == pytest.approx([10_002, 5, (2 * 3 * 52) ** (1 / 3), 1], rel=1e-3)


def test_failure_model_has_high_auc_and_matches_failure_rate(spark, sample_dir):
    scored = reporting.predict_failures(spark, sample_dir).collect()
    ok_scores = sorted(score for _, failed, score in scored if not failed)
    failure_ranks = [
        (bisect_left(ok_scores, score) + bisect_right(ok_scores, score))
        / 2
        / len(ok_scores)
        for _, failed, score in scored
        if failed
    ]
    assert mean(failure_ranks) > 0.88
    failure_rate = len(failure_ranks) / len(scored)
    assert mean(row.failure_score for row in scored) == pytest.approx(
        failure_rate, abs=0.02
    )


def test_failure_score_has_no_leakage_from_current_or_future_outcomes(spark, data_root):
    runs = read(spark, str(data_root / "sf0.001"), "sync_runs").dropna(subset="status")
    (attempt_id, cutoff), *_ = (
        runs.orderBy("started_at").select("id", "started_at").tail(200)
    )
    flipped = F.when(F.col("status") == "ok", "error").otherwise("ok")
    at_or_after_cutoff = F.col("started_at") >= timestamp_literal(cutoff)
    modified_status = F.when(at_or_after_cutoff, flipped).otherwise(F.col("status"))
    original, modified = (
        predict_failures(log, LAST_DAY).where(f"id = {attempt_id}").first()
        for log in (runs, runs.withColumn("status", modified_status))
    )
    assert original.failed != modified.failed
    assert original.failure_score == pytest.approx(modified.failure_score)


def test_every_holdout_attempt_gets_valid_prediction(spark, data_dir):
    holdout_sql = f"FROM sync_runs WHERE started_at >= '{LAST_DAY}' AND"
    _, labels = run_sql(
        f"SELECT id, status = 'error' {holdout_sql} status IN ('ok', 'error')", data_dir
    )
    scored = values(reporting.predict_failures(spark, data_dir))
    assert [row[:2] for row in scored] == sorted(labels)
    assert all(0 <= score <= 1 for _, _, score in scored)

    has_duration = "status = 'ok' AND finished_at > started_at"
    _, durations = run_sql(
        f"SELECT id, {DURATION_SECONDS_SQL} {holdout_sql} {has_duration}", data_dir
    )
    predicted = values(reporting.predict_load_seconds(spark, data_dir))
    assert [row[:2] for row in predicted] == sorted(durations)
    assert all(0 < seconds < math.inf for _, _, seconds in predicted)


@pytest.mark.parametrize("always_failing", [0, 5, 40])
def test_failure_scores_match_tables_that_always_fail_or_succeed(
    run_log, always_failing
):
    attempts = [
        {
            "table": f"t{table}",
            "hour": hour,
            "error": "down" if table < always_failing else None,
        }
        for table in range(40)
        for hour in range(-200, 1)
    ]
    for _, failed, score in predict_failures(run_log(attempts), LAST_DAY).collect():
        assert score == pytest.approx(float(failed), abs=0.05)


def test_anomaly_detection_uses_per_table_daily_seasonality(run_log):
    rng = random.Random(1)

    def office_hours_volume(hour: int) -> int:
        return int(rng.uniform(700, 1400)) if 9 <= hour % 24 < 18 else 0

    volumes = {
        "office": office_hours_volume,
        "nightly": lambda hour: 50_000 if hour % 24 == 2 else 3,
        "idle": lambda hour: 0,
        "trickle": lambda hour: rng.choice([0, 0, 1, 2]),
        "spiking": lambda hour: {34: 40_000, 51: 1000}.get(
            hour, office_hours_volume(hour)
        ),
        "stalled": lambda hour: 0 if hour >= 68 or hour == 10 else 200,
        "long_stalled": lambda hour: 0 if hour >= 20 else 200,
        "paused": lambda hour: 0 if 30 <= hour < 33 else 200,
    }
    attempts = [
        {"table": "office", "hour": 12, "error": "down"},
        {"table": "office", "rows": None},
    ]
    for hour in range(72):
        attempts += [
            {"table": t, "hour": hour, "rows": rows(hour)}
            for t, rows in volumes.items()
        ]
        attempts += [
            {
                "mode": "full_refresh",
                "hour": hour,
                "rows": 0 if hour == 7 else 500 + hour,
            }
        ]
    attempts += [{"table": "young", "hour": h, "rows": 10**h} for h in range(6)]
    attempts += [{"table": "abandoned", "hour": h, "rows": 9} for h in range(60)]
    attempts += [{"table": "daily", "hour": h, "rows": 9} for h in range(0, 72, 24)]

    actual = (
        detect_volume_anomalies(run_log(attempts))
        .orderBy("source_table", "hour_start")
        .collect()
    )
    hours = [(row.hour_start - LAST_DAY) // timedelta(hours=1) for row in actual]
    assert [attempts[row.id]["hour"] for row in actual[1:-1]] == hours[1:-1]
    assert [
        (row.source_table, row.anomaly, hour) for row, hour in zip(actual, hours)
    ] == [
        ("abandoned", "silent", 60),
        *(("long_stalled", "silent", hour) for hour in range(20, 72)),
        *(("paused", "silent", hour) for hour in range(30, 33)),
        ("spiking", "spike", 34),
        ("spiking", "spike", 51),
        *(("stalled", "silent", hour) for hour in range(68, 72)),
        ("t", "empty_refresh", 7),
        ("young", "silent", 6),
    ]


@pytest.mark.parametrize(
    ("mode", "kind"), [("incremental", "silent"), ("full_refresh", "empty_refresh")]
)
def test_flags_volume_dropping_to_zero_after_seven_loads(run_log, mode, kind):
    attempts = [
        {"mode": mode, "hour": hour, "rows": 50_000 * (hour < 7)} for hour in range(48)
    ]
    anomalies = detect_volume_anomalies(run_log(attempts))
    expected = [(hour, kind, 50_000, 7) for hour in range(7, 48)]
    assert (
        values(anomalies, "id", "anomaly", "expected_rows", "history_hours") == expected
    )


def test_nightly_batch_is_flagged_silent_when_stopped_but_not_when_shifted(run_log):
    batch_hours = {
        "stopped": {2, 26, 50},
        "shifting": {2, 26, 51, 74, 97, 122},
        "skipped_once": {2, 26, 50, 98, 122},
        "one_off": {2},
    }
    attempts = [
        {"table": table, "hour": hour, "rows": 50_000 * (hour in hours)}
        for table, hours in batch_hours.items()
        for hour in range(144)
    ]
    silent = detect_volume_anomalies(run_log(attempts)).where("anomaly = 'silent'")
    expected = [("stopped", hour, 50_000) for hour in (74, 98, 122)]
    assert values(silent, "source_table", "id", "expected_rows") == expected


def test_anomaly_partition_size_stays_bounded_as_log_grows(run_log, monkeypatch):
    monkeypatch.setattr("tidemark.monitoring.anomalies.ATTEMPTS_PER_TASK", 50)
    for num_tables in (60, 360):
        attempts = [
            {
                "table": f"t{table}",
                "mode": "full_refresh",
                "hour": hour,
                "rows": 500 * (hour != 3),
            }
            for table in range(num_tables)
            for hour in range(5)
        ]
        anomalies = detect_volume_anomalies(run_log(attempts)).select(
            "id", F.spark_partition_id()
        )
        ids, partition_ids = zip(*values(anomalies))
        assert ids == tuple(range(3, len(attempts), 5))
        assert max(map(partition_ids.count, partition_ids)) <= 25


def test_distinguishes_stalled_tables_from_seasonality_in_ten_day_log(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    _, tables = run_sql(
        """WITH loads AS (
               SELECT [source_alias, source_schema, source_table] AS name, rows_loaded,
                      count_if(rows_loaded > 0) OVER (PARTITION BY name ORDER BY started_at) AS lull
               FROM branch_runs WHERE status = 'ok' AND mode = 'incremental'),
           lulls AS (
               SELECT name, count_if(rows_loaded = 0) AS empty, count_if(rows_loaded > 9) AS large
               FROM loads GROUP BY name, lull)
           SELECT name, max(empty), sum(large) FROM lulls GROUP BY name""",
        dataset_dir,
    )
    stalled = {
        tuple(name)
        for name, max_empty, num_large in tables
        if max_empty > 72 and num_large > 5
    }
    active = {tuple(name) for name, max_empty, _ in tables if max_empty < 3}
    anomalies = detect_volume_anomalies(read(spark, dataset_dir, "branch_runs"))
    silent = set(
        values(
            anomalies.where("anomaly = 'silent' AND id IS NOT NULL"), *TABLE_ID_COLUMNS
        )
    )
    assert len(stalled) > 30 and stalled <= silent and not active & silent
    assert len(silent) < 0.2 * len(tables)


def test_detects_empty_refreshes_and_spikes_in_two_day_log(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    _, loads = run_sql(
        """SELECT id, mode, rows_loaded, median(rows_loaded) OVER (
               PARTITION BY source_alias, source_schema, source_table, mode)
           FROM sync_runs WHERE status = 'ok' AND rows_loaded IS NOT NULL""",
        dataset_dir,
    )
    empty_ids = {
        n
        for n, mode, rows, baseline in loads
        if mode == "full_refresh" and rows == 0 < baseline
    }
    spike_ids = {n for n, _, rows, baseline in loads if rows > 20 * baseline + 1000}
    actual = values(
        reporting.load_volume_anomalies(spark, dataset_dir).dropna(), "id", "anomaly"
    )
    flagged = {n for n, kind in actual if kind == "empty_refresh"}
    assert len(empty_ids) > 50 and len(flagged & empty_ids) >= 0.95 * len(
        empty_ids | flagged
    )
    assert (
        len(spike_ids & {n for n, kind in actual if kind == "spike"})
        >= 0.95 * len(spike_ids)
        > 0
    )
    assert len(actual) < 0.003 * len(loads)


def test_errors_are_grouped_by_cause(run_log):
    # Synthetic database and JVM error messages, one list per cause.
    causes = [
        [
            "Connection to db-1.example.com:5432 refused",
            "connection to reports.example.org refused\n\tat Socket.open(Socket.java:12)",
            "Job aborted\n  at Task.run\nCaused by: Connection to 10.0.0.7 refused\n  at Net.poll",
        ],
        [
            "permission denied for orders - copy",
            "permission denied for public.orders - copy",
        ],
        [
            f"password rejected for user {user}"
            for user in ("ann", "bob", "cy", "di", "ed", "flo")
        ],
        ["java.lang.OutOfMemoryError"],
        ["java.lang.NullPointerException"],
        ["java.net.UnknownHostException: db1", "java.net.UnknownHostException: db2"],
        *(
            [f"failed with SQLSTATE {code}"]
            for code in ("23505", "40P01", *range(42601, 42607))
        ),
        *(
            [f"ORA-0094{digit}: gave up after {n} s" for n in (5, 60)]
            for digit in (2, 3)
        ),
        *(
            [f"connection was {outcome}"]
            for outcome in ("refused", "reset", "unauthorized")
        ),
        ["value 'a b' is too long for \"note\"", "value '' is too long for \"title\""],
        ["cannot read the file"],
        ["cannot write the file"],
        ["", " \n"],
    ]
    attempts = [
        {"table": "orders - copy", "error": msg}
        for messages in causes
        for msg in messages
    ]
    actual = infer_error_causes(run_log([*attempts, {}])).orderBy("id").collect()
    groups = {}
    for row in actual:
        groups.setdefault(row.cause_id, []).append(attempts[row.id]["error"])
    assert list(groups.values()) == causes
    assert all(row.cause_failures == len(groups[row.cause_id]) for row in actual)
    assert actual[0].cause == "connection to <*> refused"


def test_every_failure_gets_a_cause_and_anomalies_stay_rare(spark, data_dir):
    _, failures = run_sql(
        "SELECT id FROM sync_runs WHERE status = 'error' ORDER BY id", data_dir
    )
    clustered = values(reporting.cluster_error_messages(spark, data_dir), "id", "cause")
    assert [row[:1] for row in clustered] == failures
    assert len({cause for _, cause in clustered}) <= 10
    anomalies = reporting.load_volume_anomalies(spark, data_dir).collect()
    assert sum(row.id is not None for row in anomalies) <= len(failures) / 10
