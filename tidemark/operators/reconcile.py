"""Reconcile a target table with its source, using null-safe equality and exact string matching."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType

from tidemark.functions.names import quote_identifiers, quoted_col, quote_identifier
from tidemark.functions.types import safe_cast, to_json_text
from tidemark.model import AUDIT_COLUMNS
from tidemark.operators.conform import get_column_type, get_types_by_name
from tidemark.operators.extract import watermark_literal
from tidemark.operators.skew import skew_aware_join

MISSING = "missing"
EXTRA = "extra"
CHANGED = "changed"
SAME = "same"

# Acceptable probability that the error of a drift estimate exceeds its tolerance.
DRIFT_ERROR_PROBABILITY = 1e-8


def get_common_columns(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> list[str]:
    """Return the non-key, non-audit columns present in both DataFrames, in source order."""
    excluded_cols = {*AUDIT_COLUMNS, *(name.lower() for name in key)}
    target_cols = get_types_by_name(target_df.schema).keys() - excluded_cols
    return [name for name in get_types_by_name(source_df.schema) if name in target_cols]


def _build_row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct of values to compare, replacing strings and binaries with 64-bit hashes.

    Hashing avoids shuffling large values. Hashes are only compared between the two rows that share
    a key, so the probability of a collision hiding a change is 2**-64.
    """
    fields = []
    for name in columns:
        value = quoted_col(name)
        data_type = get_column_type(df, name)
        if isinstance(data_type, (StringType, BinaryType)):
            value = F.when(value.isNotNull(), F.xxhash64(value))
        elif isinstance(data_type, MapType):
            value = F.array_sort(F.map_entries(value))
        fields.append(value.alias(name))
    return F.struct(*fields)


def _join_and_compare(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    how: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Join row digests on `key` and classify each `difference`, keeping source `passthrough_cols`."""
    columns = get_common_columns(source_df, target_df, key)
    selected_cols = dict.fromkeys(name.lower() for name in [*key, *passthrough_cols])
    left_df = source_df.select(
        *quote_identifiers(selected_cols),
        _build_row_digest(source_df, columns).alias("_etl_source"),
    )
    right_df = target_df.select(
        *quote_identifiers(key),
        _build_row_digest(target_df, columns).alias("_etl_copy"),
    )
    diff_type = (
        F.when(F.isnull("_etl_copy"), MISSING)
        .when(F.isnull("_etl_source"), EXTRA)
        .when(F.equal_null("_etl_source", "_etl_copy"), SAME)
        .otherwise(CHANGED)
    )
    return left_df.join(right_df, list(key), how).withColumn("difference", diff_type)


def find_row_differences(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each mismatched key with its `difference` and, if changed, its `changed_columns`."""
    column_diffs = [
        F.when(
            ~F.equal_null(
                f"_etl_source.{quote_identifier(name)}",
                f"_etl_copy.{quote_identifier(name)}",
            ),
            name,
        )
        for name in get_common_columns(source_df, target_df, key)
    ]
    diff_type = F.col("difference")
    changed_columns = F.when(diff_type == CHANGED, F.concat_ws(",", *column_diffs))
    diff_df = _join_and_compare(source_df, target_df, key, "full").where(
        diff_type != SAME
    )
    return diff_df.select(
        *quote_identifiers(key), diff_type, changed_columns.alias("changed_columns")
    )


def find_missed_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    cursor_col: str,
    watermark: str,
) -> DataFrame:
    """Return inserts and updates that runs resuming from `watermark` will miss, with a `reason`."""
    cursor_value = quoted_col(cursor_col)
    watermark_value = watermark_literal(source_df, cursor_col, watermark)
    skipped_df = source_df.where(
        cursor_value.isNull() | (cursor_value <= watermark_value)
    )
    diff_type = F.col("difference")
    reason = (
        F.when(cursor_value.isNull(), "null_cursor")
        .when(cursor_value == watermark_value, "at_mark")
        .otherwise("below_mark")
    )
    diff_df = _join_and_compare(skipped_df, target_df, key, "left", [cursor_col]).where(
        diff_type != SAME
    )
    cursor_in_key = cursor_col.lower() in (name.lower() for name in key)
    return diff_df.select(
        *quote_identifiers(key),
        F.when(diff_type == MISSING, "insert").otherwise("update").alias("change"),
        reason.alias("reason"),
        *([] if cursor_in_key else [cursor_value]),
    )


def estimate_drift(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    tolerance: float = 0.02,
) -> DataFrame:
    """Estimate the fractions of keys that are missing, extra, changed and unchanged.

    Both sides keep the keys with the smallest hashes, which samples the same keys without a join.
    Only the sample is shuffled, regardless of table size. The sample size is derived from
    Hoeffding's inequality to keep every estimate within `tolerance`.
    """
    diff_types = [MISSING, EXTRA, CHANGED, SAME]
    sample_size = math.log(2 * len(diff_types) / DRIFT_ERROR_PROBABILITY) / (
        2 * tolerance**2
    )
    counts_df = source_df.groupBy().count().union(target_df.groupBy().count())
    max_row_count = max(row_count for (row_count,) in counts_df.collect())
    key_strings = (quoted_col(name).cast("string") for name in key)
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*key_strings), 11) / 2**53
    is_sampled = normalized_hash * max_row_count < sample_size
    fractions_df = _join_and_compare(
        source_df.where(is_sampled), target_df.where(is_sampled), key, "full"
    ).agg(
        *(
            F.avg((F.col("difference") == diff_type).cast("int")).alias(diff_type)
            for diff_type in diff_types
        )
    )
    return fractions_df.fillna(0.0).unpivot([], diff_types, "kind", "share_estimate")


def compare_totals(
    source_df: DataFrame, target_df: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Compare source and target row counts and sums per group, flagging matches in `agrees`."""

    def tag_with_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            quote_identifier(group_col),
            quote_identifier(amount_col),
            F.lit(side).alias("_etl_side"),
        )

    side_filters = {side: F.col("_etl_side") == side for side in ("source", "copy")}
    amount = F.coalesce(
        quoted_col(amount_col), F.lit(0).cast(get_column_type(source_df, amount_col))
    )
    counts = [
        F.count_if(condition).alias(f"{side}_rows")
        for side, condition in side_filters.items()
    ]
    sums = [
        F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).alias(f"{side}_total")
        for side, condition in side_filters.items()
    ]
    combined_df = tag_with_side(source_df, "source").union(
        tag_with_side(target_df, "copy")
    )
    totals_df = combined_df.groupBy(quote_identifier(group_col)).agg(*counts, *sums)
    totals_match = F.expr("source_rows = copy_rows AND source_total = copy_total")
    return totals_df.withColumn("agrees", totals_match)


def compare_key_ranges(
    source_df: DataFrame, target_df: DataFrame, key: str, bits: int
) -> DataFrame:
    """Return both row counts and an `agrees` flag per range of `2**bits` integer key values.

    Each task pre-aggregates checksums by range, so individual rows are not shuffled. This locates
    drift at a fraction of the cost of `find_row_differences`, which can then be run on just the
    mismatched ranges. Source values are cast to the target's types before being checksummed.
    """
    checksum_cols = [key, *get_common_columns(source_df, target_df, [key])]
    range_start = F.shiftleft(F.shiftright(quoted_col(key).cast("bigint"), bits), bits)

    def compute_checksums(df: DataFrame) -> DataFrame:
        values = []
        for name in checksum_cols:
            value = quoted_col(name)
            input_type = get_column_type(df, name)
            target_type = get_column_type(target_df, name)
            types_match = input_type.simpleString() == target_type.simpleString()
            values.append(
                (
                    value if types_match else safe_cast(value, input_type, target_type)
                ).alias(name)
            )
        # JSON includes field names, so moving a value to another column changes the checksum.
        checksum = F.xxhash64(to_json_text(F.struct(*values))).cast("decimal(19,0)")
        return df.select(range_start.alias("range_start"), checksum.alias("checksum"))

    checksum_dfs = compute_checksums(source_df), compute_checksums(target_df)
    return compare_totals(*checksum_dfs, "range_start", "checksum").drop(
        "source_total", "copy_total"
    )


def find_orphan_rows(
    child_df: DataFrame,
    foreign_key: str,
    target_parent_df: DataFrame,
    source_parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return child rows whose `foreign_key` matches no parent in the target, with a `cause`."""

    def select_parent_keys(parent_df: DataFrame, is_target: bool) -> DataFrame:
        return parent_df.select(
            quoted_col(parent_key).alias(foreign_key),
            F.lit(is_target).alias("_etl_copied"),
        )

    parent_keys_df = select_parent_keys(target_parent_df, True).union(
        select_parent_keys(source_parent_df, False)
    )
    parent_keys_df = parent_keys_df.groupBy(quote_identifier(foreign_key)).agg(
        F.max("_etl_copied").alias("_etl_copied")
    )
    joined_df = skew_aware_join(
        child_df, parent_keys_df, [foreign_key], child_df.columns, "left"
    )
    parent_in_target = F.col("_etl_copied")
    cause = (
        F.when(quoted_col(foreign_key).isNull(), "no_reference")
        .when(parent_in_target.isNull(), "not_in_source")
        .otherwise("not_synced")
    )
    orphans_df = joined_df.where(parent_in_target.isNull() | ~parent_in_target)
    return orphans_df.select(*quote_identifiers(child_df.columns), cause.alias("cause"))
