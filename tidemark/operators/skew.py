"""Joins and window operations that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import quote_identifiers, quote_identifier
from tidemark.session import can_broadcast, materialize

# A frequent-items sketch of this size has an error below 0.05% of the row count.
SKETCH_SIZE = 6_000
MAX_SALT_BUCKETS = 1_000
MAX_PARTIAL_SKETCHES = 16_384

_RANGE, _PLACE = "_etl_range", "_etl_place"


def aggregate_sketches(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute sketch aggregates over the entire DataFrame.

    A single task merges the partial sketches, so their number is capped regardless of table size.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES).agg(*aggregates)


def approx_most_frequent(column: Column, k: int) -> Column:
    """Return a fixed-memory aggregate of the approximate top `k` values, as (item, count) structs."""
    return F.call_function("approx_top_k", column, F.lit(k), F.lit(SKETCH_SIZE))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading hot keys across tasks.

    A small enough lookup is left for Spark to broadcast. Otherwise, a sketch of the join keys
    detects those that would fill half a shuffle partition on their own. Their rows are salted with
    a hash of the `salt_by` columns, which is deterministic across task retries. Only the lookup
    rows for hot keys are replicated to every salt bucket.
    """
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(2 * num_partitions, MAX_SALT_BUCKETS)
    key_hash = F.xxhash64(*quote_identifiers(join_keys))
    row_count, frequent_items = aggregate_sketches(
        df, F.count("*"), approx_most_frequent(key_hash, num_buckets)
    ).first()
    hot_key_hashes = [
        item for item, count in frequent_items if count * num_buckets > row_count
    ]
    if not hot_key_hashes:
        return df.join(lookup_df, list(join_keys), how)

    is_hot_key = key_hash.isin(hot_key_hashes)
    row_salt = F.when(
        is_hot_key, F.pmod(F.hash(*quote_identifiers(salt_by)), F.lit(num_buckets))
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_buckets - 1).otherwise(0))
    )
    salt_col = "_etl_salt"
    joined_df = df.withColumn(salt_col, row_salt).join(
        lookup_df.withColumn(salt_col, lookup_salts), [*join_keys, salt_col], how
    )
    return joined_df.drop(salt_col)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_cols`.

    `row_number` would sort an entire group in one task. Instead, rows are sorted in evenly sized
    range partitions, and each partition's numbers are offset by the preceding partitions' counts.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_cols])
    partition_keys = [*group_cols, _RANGE]
    counts_df = sorted_df.groupBy(quote_identifiers(partition_keys)).agg(
        F.count("*").alias("_etl_size"), F.max(_PLACE).alias("_etl_last_place")
    )
    cumulative_window = Window.partitionBy(quote_identifiers(group_cols)).orderBy(
        _RANGE
    )
    offset = F.sum("_etl_size").over(cumulative_window) - F.col("_etl_last_place")
    offsets_df = counts_df.select(
        *quote_identifiers(partition_keys), offset.alias("_etl_shift")
    )
    row_number = F.col(_PLACE) + F.col("_etl_shift")
    return sorted_df.join(offsets_df, partition_keys, "left").select(
        *quote_identifiers(df.columns), row_number.alias(output_col)
    )


def with_running_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over all preceding rows, ordered by the unique `order_col`.

    Each range partition computes its own running maximum, seeded from the preceding partitions.
    """
    sorted_df = _range_partition_and_sort(df, [order_col])
    partition_max_df = sorted_df.groupBy(_RANGE).agg(
        F.max(quote_identifier(value_col)).alias(output_col)
    )
    # This unpartitioned window only processes one row per shuffle partition.
    preceding_window = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    preceding_max_df = partition_max_df.withColumn(
        output_col, F.max(output_col).over(preceding_window)
    )
    partition_window = Window.partitionBy(_RANGE).orderBy(quote_identifier(order_col))
    local_max = F.max(quote_identifier(value_col)).over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest(output_col, local_max).alias(output_col)
    return sorted_df.join(preceding_max_df, _RANGE, "left").select(
        *quote_identifiers(df.columns), running_max
    )


def _range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df`, adding a partition ID and a monotonically increasing row ID.

    Range bounds are sampled, so the result is materialized to keep all downstream reads consistent.
    """
    sort_key = quote_identifiers(order_cols)
    sorted_df = df.repartitionByRange(*sort_key).sortWithinPartitions(sort_key)
    position_cols = {
        _RANGE: F.spark_partition_id(),
        _PLACE: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols), "ranges")
