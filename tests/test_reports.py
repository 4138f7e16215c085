"""Tests for reports and audits on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.support import values
from tidemark.monitoring import errors, outages, reports
from tidemark.operators.state import RUN_LOG_SCHEMA, STATE_SCHEMA
from tidemark.plans import audits
from tidemark.plans.scope import get_configured_tables, drop_excluded_tables
from tidemark.sources.catalog import COLUMNS_SCHEMA, TABLES_SCHEMA
from tidemark.sources.source import SOURCES_SCHEMA


def at_minute(minute: int | None) -> datetime | None:
    return None if minute is None else datetime(2025, 3, 1) + timedelta(minutes=minute)


# Fields: run ID, source, table, start minute, end minute, status, rows loaded, synthetic error.
# Attempt IDs start at 1.
ATTEMPTS = [
    ("r0", "shop", "orders", 0, 5, "error", 0, "lost after 12 ms\n  in step 3"),
    ("r0", "shop", "orders", 10, 56, "ok", 30, None),
    ("r0", "shop", "prices", 0, 1, "ok", 60, None),
    ("r0", "shop", "prices", 10, 11, "ok", 10, None),
    ("r0", "depot", "prices", 0, 55, "ok", None, None),
    ("r3", "shop", "orders", 180, 181, "error", 0, "lost after 7 ms"),
    ("r3", "shop", "orders", 185, None, None, None, None),
    ("r3", "shop", "orders", 190, 191, "error", 0, None),
    ("r3", "shop", "prices", 180, 181, "ok", 0, None),
]


@pytest.fixture(scope="module")
def runs(frame):
    modes = {"orders": "incremental", "prices": "full_refresh"}
    rows = (
        (
            key,
            run_id,
            alias,
            "s",
            table,
            "t",
            modes[table],
            at_minute(start),
            at_minute(end),
            *outcome,
            None,
            None,
        )
        for key, (run_id, alias, table, start, end, *outcome) in enumerate(ATTEMPTS, 1)
    )
    return frame(RUN_LOG_SCHEMA, *rows)


@pytest.fixture(scope="module")
def sources(frame):
    return frame(SOURCES_SCHEMA, ("shop", ["s"]), ("depot", ["S", None]))


@pytest.fixture(scope="module")
def tables(frame):
    shop_tables = [
        ("shop", "s", name, "BASE TABLE") for name in ("orders", "a-b", "A b")
    ]
    other_tables = [
        ("shop", "s", "best", "VIEW"),
        ("depot", "s", "orders", "BASE TABLE"),
    ]
    return frame(TABLES_SCHEMA, *shop_tables, *other_tables)


@pytest.fixture(scope="module")
def columns(frame):
    column_specs = [
        ("shop", "ID", "bigint", "YES"),
        ("shop", "note", "text", "YES"),
        ("shop", "at", "date", "NO"),
        ("depot", "id", "integer", "NO"),
        ("depot", "at", "date", "NO"),
    ]
    rows = (
        (alias, "s", "orders", *column, 1, None, None)
        for alias, *column in column_specs
    )
    return frame(COLUMNS_SCHEMA, *rows)


@pytest.fixture(scope="module")
def state(frame):
    watermarks = [
        ("shop", "orders", "ID", "12x"),
        ("shop", "best", "at", ""),
        ("depot", "orders", "AT", "2025-03-01 00:00:00.1"),
        ("gone", "orders", "at", "2025-03-01 00:00:00"),
    ]
    rows = (
        (a, "s", t, "t", "incremental", *watermark, at_minute(0), *[None] * 4)
        for a, t, *watermark in watermarks
    )
    return frame(STATE_SCHEMA, *rows)


def test_run_summary_uses_latest_attempt_per_table(runs, sources):
    assert values(reports.summarize_runs(runs, sources)) == [
        ("r0", "depot", 1, 1, 0, 0, False),
        ("r0", "shop", 2, 2, 0, 40, False),
        ("r3", "depot", 0, 0, 0, 0, True),
        ("r3", "shop", 2, 1, 1, 0, True),
    ]


def test_table_is_stale_two_hours_after_last_success(runs):
    assert values(reports.compute_table_freshness(runs, at_minute(120))) == [
        ("depot", "s", "prices", at_minute(0), at_minute(0), 120, True),
        ("shop", "s", "orders", at_minute(10), at_minute(10), 110, False),
        ("shop", "s", "prices", at_minute(10), at_minute(10), 110, False),
    ]


def test_retry_summary_counts_recoveries_and_redundant_loads(runs):
    expected = [("depot", 1, 0, 0, 0, 0), ("shop", 4, 2, 2, 1, 1)]
    assert values(reports.summarize_retries(runs)) == expected


def test_only_runs_over_55_minutes_are_long_running(runs):
    assert values(reports.find_long_running_runs(runs)) == [
        ("r0", "shop", at_minute(0), at_minute(56), 4, "s", "orders")
    ]


def test_full_refresh_report_includes_fraction_of_source_rows(runs):
    expected = [
        ("depot", "s", "prices", 1, 1, 0, None),
        ("shop", "s", "prices", 1, 3, 70, 0.7),
    ]
    assert values(reports.find_largest_full_refreshes(runs)) == expected


def test_unfinished_attempt_does_not_break_failure_streak(runs):
    assert values(outages.find_failure_streaks(runs)) == [
        (1, "shop", "s", "orders", 1, at_minute(0), at_minute(0), at_minute(10)),
        (6, "shop", "s", "orders", 2, at_minute(180), at_minute(190), None),
    ]


def test_missed_runs_are_reported_only_between_attempts(runs):
    expected = [
        ("shop", "s", table, at_minute(60), 2) for table in ("orders", "prices")
    ]
    assert values(outages.find_missed_runs(runs)) == expected


def test_errors_are_grouped_by_first_line_pattern(runs):
    expected = [
        ("", 1, 1, 1, at_minute(190), at_minute(190)),
        ("lost after # ms", 2, 1, 1, at_minute(0), at_minute(180)),
    ]
    assert values(errors.summarize_errors(runs)) == expected


def test_orphaned_targets_report_first_matching_reason(state, sources, tables):
    actual = values(
        audits.find_orphaned_targets(state, sources, tables), "source_alias", "reason"
    )
    reasons = {
        "depot": "schema_removed",
        "gone": "source_removed",
        "shop": "table_dropped",
    }
    assert actual == list(reasons.items())


def test_cursor_can_have_multiple_risks(state, columns):
    actual = values(audits.find_cursor_risks(state, columns), "source_alias", "risk")
    assert actual == [
        ("depot", "column_missing"),
        ("shop", "misses_updates"),
        ("shop", "nullable"),
    ]


def test_detects_missing_malformed_and_future_watermarks(state):
    actual = values(audits.broken_marks(state), "last_value", "problem")
    assert actual == [
        ("", "missing"),
        ("12x", "malformed"),
        ("2025-03-01 00:00:00.1", "future"),
    ]


def test_schema_drift_reports_missing_columns_and_type_mismatches(tables, columns):
    assert values(audits.detect_schema_drift(tables, columns)) == [
        ("s", "orders", "id", 2, 2, ["bigint", "integer"]),
        ("s", "orders", "note", 2, 1, ["text"]),
    ]
