from __future__ import annotations

from datetime import datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import values
from tidemark.errors import SyncError, InvalidMergeKeyError
from tidemark.operators.conform import normalize_types, lowercase_column_names
from tidemark.operators.history import get_snapshot_as_of, build_scd2_history
from tidemark.operators.key_diff import DELETE_FLAG, KeyDiff
from tidemark.operators.merge import classify_merge_actions
from tidemark.operators.profile import profile_late_commits
from tidemark.operators.reconcile import (
    compare_key_ranges,
    find_row_differences,
    estimate_drift,
)
from tidemark.operators.skew import skew_aware_join, with_row_number, with_running_max
from tidemark.operators.state import RUN_LOG_SCHEMA, apply_attempts_to_state

IDS = st.integers(-70, 70) | st.sampled_from([-(2**63), 2**63 - 1, 2**63 - 64])
KEYS = st.sets(st.tuples(IDS, st.sampled_from(["a", "A"])), max_size=60)


@pytest.mark.parametrize("kind", ["bigint", "decimal(19,0)"], ids=["packed", "plain"])
@settings(max_examples=12)
@given(target=KEYS, batch=KEYS, others=KEYS)
def test_key_diff_matches_set_operations(frame, kind, target, batch, others):
    key_columns = ["id", "tenant"]
    source = others | set(sorted(target | batch)[::2])
    target_df, batch_df, source_df = (
        frame(f"id {kind}, tenant string", *keys) for keys in (target, batch, source)
    )
    metrics = Observation()
    outdated = KeyDiff(target_df, batch_df, key_columns, source_df).outdated_keys(
        metrics
    )

    expected = target & batch | (target | batch) - source
    assert values(outdated, *key_columns, DELETE_FLAG) == sorted(
        (*k, k not in source) for k in expected
    )
    assert metrics.get == {
        "rows_before": len(target),
        "inserted": len(batch - target),
        "updated": len(batch & target),
        "deleted": len((target | batch) - source),
        "vanished": len(batch - source),
        "repeats_in_batch": 0,
        "repeats_in_target": 0,
        "incomplete": 0,
    }


@pytest.mark.parametrize("kind", ["int", "string"])
@pytest.mark.parametrize(
    ("target", "batch", "complaint"),
    [
        ([1], [2, 2, 2], "2 row.* in the batch"),
        ([63, 63], [], "in the target"),
        ([1], [None], "null"),
    ],
)
def test_rejects_duplicate_or_null_merge_keys(frame, kind, target, batch, complaint):
    target_df, batch_df = (
        frame("id int", *zip(ids)).selectExpr(f"{kind}(id) AS id")
        for ids in (target, batch)
    )
    with pytest.raises(InvalidMergeKeyError, match=complaint):
        KeyDiff(target_df, batch_df, ["id"]).require_safe()


def test_merge_inserts_new_keys_and_updates_existing_keys(frame):
    target = frame("`k.1` int", (1,), (2,))
    batch = frame("`k.1` int, action int", (2, 0), (3, 0))
    assert values(classify_merge_actions(target, batch, ["k.1"])) == [
        (2, "updated"),
        (3, "inserted"),
    ]


def test_scd2_history_supports_point_in_time_snapshots(frame):
    t1, t2, t3, end = (datetime(2025, 3, 1, hour) for hour in (1, 2, 3, 4))
    rows = [(1, "a", t3), (1, "A", t2), (1, "a", t1), (1, "A", t2), (2, None, t2)]
    extracts = frame("id int, item string, extracted_at timestamp_ntz", *rows)
    target = frame("id int, item string, old int", (1, "a", 0))
    keys = frame("id int", (1,), (3,))
    history = build_scd2_history(target, extracts, keys, ["id"], end)
    assert values(history) == [
        (1, 1, "a", None, t2, False),
        (1, 2, "A", t2, t3, False),
        (1, 3, "a", t3, None, False),
        (2, 1, None, t2, end, True),
    ]
    snapshots = [values(get_snapshot_as_of(history, as_of)) for as_of in (t1, t2, end)]
    assert snapshots == [[(1, "a")], [(1, "A"), (2, None)], [(1, "a")]]


def test_key_range_comparison_ignores_timestamp_normalization(spark):
    source = spark.range(4).selectExpr(
        "id", "timestamp_seconds(id) AS At", "array(id) AS tags"
    )
    target = normalize_types(source).toDF("id", "at", "tags").where("id <> 3")
    assert values(compare_key_ranges(source, target, "id", 1)) == [
        (0, 2, 2, True),
        (2, 2, 1, False),
    ]


def test_late_commit_profile_counts_ties_as_at_risk_for_strict_watermark(frame):
    times = [datetime(2025, 3, 1, 0, minute) for minute in (10, 10, 8, 11, 0)]
    profile = profile_late_commits(
        frame("id int, at timestamp_ntz", *enumerate(times)), "id", "at", [0, 5]
    )
    assert values(profile, "lookback_minutes", "rows_at_risk") == [
        (None, 3),
        (0, 2),
        (5, 1),
    ]


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(SyncError, match="differ only in case: id"):
        lowercase_column_names(spark.sql("SELECT 1 AS id, 2 AS ID"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(2000).selectExpr(key_expr, "id")
    lookup = spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS found")
    salted = skew_aware_join(df, lookup, ["key"], ["id"], how)
    assert values(salted) == values(df.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS tag"
    )
    joined = skew_aware_join(df, spark.range(10).toDF("key"), ["key"], ["tag"], "left")
    by_partition = joined.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [
        size for _, size, _ in by_partition.agg(F.count("*"), F.max("tag")).collect()
    ]
    assert max(sizes) < 0.3 * sum(sizes)


def test_row_numbers_continue_across_range_partitions(spark):
    df = spark.range(200_000).selectExpr(
        "least(id % 4, 1) AS part", "md5(string(id)) AS name"
    )
    actual = values(with_row_number(df, ["part"], ["name"], "number"))
    assert [row_number for _, _, row_number in actual] == [
        *range(1, 50_001),
        *range(1, 150_001),
    ]


def test_running_max_continues_across_range_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id", "IF(id = 7, 300000, id - pmod(hash(id), 9)) AS at"
    )
    actual = values(with_running_max(df, "id", "at", "so_far"))
    assert [row[2] for row in actual] == [
        None,
        *accumulate((row[1] for row in actual[:-1]), max),
    ]


def test_row_diff_distinguishes_null_from_empty_and_compares_nested_values(frame):
    ddl = "id int, text string, tags array<string>"
    source = frame(
        ddl, (1, None, []), (2, "a", [None, "x"]), (3, "a", None), (4, "a", None)
    )
    target = frame(
        ddl, (1, "", []), (2, "a", ["x", None]), (3, "a", None), (5, None, None)
    )
    assert values(find_row_differences(source, target, ["id"])) == [
        (1, "changed", "text"),
        (2, "changed", "tags"),
        (4, "missing", None),
        (5, "extra", None),
    ]


def test_row_diff_ignores_map_entry_order(spark):
    source = spark.sql("VALUES (1, map('a', 1, 'b', 2)), (2, map('a', 1)) t(id, tags)")
    target = spark.sql("VALUES (1, map('b', 2, 'a', 1)), (2, map('a', 2)) t(id, tags)")
    assert values(find_row_differences(source, target, ["id"])) == [
        (2, "changed", "tags")
    ]


def test_sampled_drift_estimate_is_accurate_and_deterministic(spark):
    source = spark.range(0, 450_000).selectExpr("id", "'same' AS text")
    target = spark.range(100_000, 500_000).selectExpr(
        "id", "IF(id < 250000, NULL, 'same') AS text"
    )
    fractions = dict(estimate_drift(source, target, ["id"]).collect())
    expected = {"missing": 0.2, "extra": 0.1, "changed": 0.3, "same": 0.4}
    assert fractions == pytest.approx(expected, abs=0.01)
    assert sum(fractions.values()) == pytest.approx(1)
    assert (
        dict(estimate_drift(source.repartition(3), target, ["id"]).collect())
        == fractions
    )
    empty_input_drift = estimate_drift(source.limit(0), target.limit(0), ["id"])
    assert dict(empty_input_drift.collect()) == dict.fromkeys(expected, 0)


def test_incremental_state_updates_match_full_rebuild(frame):
    columns = [
        "last_value",
        "last_status",
        "last_error",
        "rows_loaded_last",
        "rows_loaded_total",
    ]
    expected_states = {
        ("ok", 9, None, "9"): ("9", "ok", None, 9, 9),
        ("ok", 0, None, None): ("9", "ok", None, 0, 9),
        ("error", 0, "boom", None): ("9", "error", "boom", 0, 9),
        ("ok", 2, None, "11"): ("11", "ok", None, 2, 11),
    }
    metadata = "run", "a", "s", "t", "a_s_t", "incremental"
    attempts, state = [], None
    for hour, ((status, rows, error, watermark), expected) in enumerate(
        expected_states.items()
    ):
        start = datetime(2025, 3, 1, hour)
        attempts.append(
            (-hour, *metadata, start, None, status, rows, error, "id", watermark)
        )
        state = apply_attempts_to_state(frame(RUN_LOG_SCHEMA, attempts[-1]), state)
        assert values(state, *columns) == [expected]
    assert values(
        apply_attempts_to_state(frame(RUN_LOG_SCHEMA, *reversed(attempts)))
    ) == values(state)
