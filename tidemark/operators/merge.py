"""Join-based helpers for merging by key.

No join hints are used, because a batch can be as large as its table. Spark broadcasts a side only
when its measured size is under the session's threshold, and shuffles both sides otherwise.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import quote_identifiers, quoted_col
from tidemark.operators.conform import get_types_by_name


def has_null_key(key: Sequence[str]) -> Column:
    """True for rows with a null in any key column. Such rows never match in a join."""
    return reduce(operator.or_, (quoted_col(name).isNull() for name in key))


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null and duplicate merge keys, with their `row_count` and `problem`."""
    key_counts = df.groupBy(quote_identifiers(key)).agg(F.count("*").alias("row_count"))
    is_null_key = has_null_key(key)
    return key_counts.where(is_null_key | (F.col("row_count") > 1)).withColumn(
        "problem", F.when(is_null_key, "null_key").otherwise("duplicate")
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `keys_df`."""
    return _filter_by_keys(df, keys_df, key, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `keys_df`."""
    return _filter_by_keys(df, keys_df, key, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    return df.join(keys_df.select(quote_identifiers(key)), list(key), how).select(
        quote_identifiers(df.columns)
    )


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows whose key exists in `keys_df`. Unlike an outer join, this never duplicates rows."""
    # Alias the outer keys, since the subquery would resolve a shared name to its own column.
    outer_keys = {f"_etl_key_{i}": quoted_col(name) for i, name in enumerate(key)}
    keys_match = reduce(
        operator.and_,
        (F.col(name).outer() == column for name, column in outer_keys.items()),
    )
    return (
        df.withColumns(outer_keys)
        .withColumn(flag_column, keys_df.where(keys_match).exists())
        .drop(*outer_keys)
    )


def fill_missing_columns_from_target(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the columns missing from the batch, using values from the matching target rows."""
    batch_types = get_types_by_name(batch.schema)
    missing_columns = [
        name for name in target.columns if name.lower() not in batch_types
    ]
    if not missing_columns:
        return batch
    # An outer join cannot broadcast its preserved side. Semi-join the target first so that a
    # small batch never causes the target to be shuffled.
    target_values = semi_join_keys(
        target.select(quote_identifiers([*key, *missing_columns])), batch, key
    )
    return batch.join(target_values, list(key), "left")


def classify_merge_actions(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each batch key with its merge `action`: inserted or updated."""
    target_keys = target.select(
        *quote_identifiers(key), F.lit("updated").alias("action")
    )
    return fill_missing_columns_from_target(
        batch.select(quote_identifiers(key)), target_keys, key
    ).fillna({"action": "inserted"})


def get_rows_to_insert(
    batch: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one batch row per key not in the target. Rows that share a key must be identical."""
    return anti_join_keys(batch.dropDuplicates(list(key)), target, key)
