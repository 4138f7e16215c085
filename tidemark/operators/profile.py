"""Profile large tables to help choose a key, cursor, lookback window and split column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import quoted_col, quote_identifier
from tidemark.operators.skew import (
    approx_most_frequent,
    with_row_number,
    aggregate_sketches,
    with_running_max,
)
from tidemark.session import create_local_dataframe

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
HLL_BITS = 14

# The quantile sketch has a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# The quantile sketch uses doubles, which lose integer precision above this value.
MAX_EXACT_DOUBLE_INT = 2**53

BOUNDS_SCHEMA = "split_column string, range_count int, cut_no int, upper_bound bigint"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact `row_count` and `null_count`, and its `distinct_estimate`."""

    def build_column_stats(name: str) -> Column:
        value = quoted_col(name)
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_estimate(hll_sketch).alias("distinct_estimate"),
        )

    profiles_df = aggregate_sketches(
        df, F.array(*map(build_column_stats, df.columns)).alias("profiles")
    )
    return profiles_df.select(F.inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Return non-null values found in at least `min_fraction` of rows, with a `rows_estimate`.

    Counts come from a fixed-size sketch. The reporting threshold is 75% of `min_fraction`, to
    allow for sketch error in either direction.
    """
    threshold = 0.75 * min_fraction
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            approx_most_frequent(
                quoted_col(name).cast("string"), math.ceil(1 / threshold)
            ).alias("frequent"),
        )
        for name in columns
    ]
    return (
        aggregate_sketches(
            df, F.count("*").alias("total"), F.array(*sketches).alias("sketches")
        )
        .select("total", F.inline("sketches"))
        .select("total", "column_name", F.inline("frequent"))
        .where(F.isnotnull("item") & (F.col("count") >= threshold * F.col("total")))
        .selectExpr("column_name", "item AS key_value", "count AS rows_estimate")
    )


def compute_range_bounds(
    df: DataFrame, columns: Sequence[str], range_counts: Sequence[int]
) -> DataFrame:
    """Compute bounds that split each integer column's non-null values into equal-sized ranges.

    `database.range_predicates` converts the bounds into predicates for a parallel read.
    """
    splits = [
        (range_count, split_index)
        for range_count in range_counts
        for split_index in range(1, range_count)
    ]
    quantiles = F.lit(
        [split_index / range_count for range_count, split_index in splits]
    )
    sketches = (
        F.percentile_approx(
            quoted_col(name).cast("bigint"), quantiles, QUANTILE_ACCURACY
        )
        for name in columns
    )
    result = []
    for name, bounds in zip(columns, aggregate_sketches(df, *sketches).first()):
        if bounds and max(map(abs, bounds)) >= MAX_EXACT_DOUBLE_INT:
            bounds = _compute_exact_bounds(df, name, splits)
        result += [(name, *split, bound) for split, bound in zip(splits, bounds or [])]
    return create_local_dataframe(df.sparkSession, result, BOUNDS_SCHEMA)


def _compute_exact_bounds(
    df: DataFrame, column_name: str, splits: Sequence[tuple[int, int]]
) -> list[int]:
    """Compute exact bounds with a full distributed sort, for IDs too large for the sketch."""
    values_df = df.select(quoted_col(column_name).alias("value")).dropna()
    ranked_df = with_row_number(values_df, [], ["value"], "rank")
    row_count = ranked_df.count()
    ranks = [
        -(-row_count * split_index // range_count)
        for range_count, split_index in splits
    ]
    value_by_rank = {
        rank: value
        for value, rank in ranked_df.where(F.col("rank").isin(ranks)).collect()
    }
    return [value_by_rank[rank] for rank in ranks]


def profile_late_commits(
    df: DataFrame,
    commit_order_col: str,
    cursor_col: str,
    lookback_minutes: Sequence[int],
) -> DataFrame:
    """Count `rows_at_risk` per lookback window, and their `share` of rows with a non-null cursor.

    A row is at risk of being missed if an earlier commit has a cursor ahead of it by more than the
    lookback: a run between the two commits would have advanced the watermark too far to read it.
    The null lookback represents strict sync, which also misses rows that tie with an earlier one.
    """
    commits_df = df.select(
        quote_identifier(commit_order_col), quote_identifier(cursor_col)
    ).dropna()
    delay = F.col("_etl_mark") - quoted_col(cursor_col)
    late_conditions = {None: delay >= F.lit(timedelta(0))}
    late_conditions |= {
        minutes: delay > F.lit(timedelta(minutes=minutes))
        for minutes in lookback_minutes
    }
    metrics = (
        F.struct(
            F.lit(minutes).cast("int").alias("lookback_minutes"),
            F.count_if(is_late).alias("rows_at_risk"),
            F.try_divide(F.count_if(is_late), F.count("*")).alias("share"),
        )
        for minutes, is_late in late_conditions.items()
    )
    watermarked_df = with_running_max(
        commits_df, commit_order_col, cursor_col, "_etl_mark"
    )
    return watermarked_df.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )
