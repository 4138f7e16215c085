"""Build SCD Type 2 history and query point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import quote_identifiers
from tidemark.functions.times import timestamp_literal
from tidemark.operators.conform import align_columns
from tidemark.operators.extract import get_distinct_keys
from tidemark.operators.versions import EXTRACTED_AT


def build_scd2_history(
    snapshot: DataFrame,
    extracts: DataFrame,
    source_keys: DataFrame,
    key: Sequence[str],
    keys_read_at: datetime,
) -> DataFrame:
    """Return each key's versions with `version_no`, `valid_from`, `valid_to` and `is_deleted`.

    Rows from the initial `snapshot` come first, with a null `valid_from`, followed by the extracts
    in time order. Each record that differs from the previous one starts a new version. If a key is
    missing from `source_keys`, its last version is closed at `keys_read_at`.

    Extracts are deduplicated first, so the window processes one row per key and extract.
    """
    columns = quote_identifiers(extracts.drop(EXTRACTED_AT).columns)
    records = align_columns(snapshot, extracts.schema).union(
        extracts.dropDuplicates([*key, EXTRACTED_AT])
    )
    key_window = Window.partitionBy(quote_identifiers(key)).orderBy(EXTRACTED_AT)
    has_changed = ~F.struct(*columns).eqNullSafe(
        F.lag(F.struct(*columns)).over(key_window)
    )
    changes = records.withColumn("_etl_opens", has_changed).where("_etl_opens")
    versions = changes.select(
        *columns,
        F.row_number().over(key_window).alias("version_no"),
        F.col(EXTRACTED_AT).alias("valid_from"),
        F.lead(EXTRACTED_AT).over(key_window).alias("valid_to"),
    )
    active_keys = get_distinct_keys(source_keys, key).withColumn(
        "_etl_present", F.lit(True)
    )
    is_deleted = F.isnull("valid_to") & F.isnull("_etl_present")
    return versions.join(active_keys, list(key), "left").select(
        *quote_identifiers(key),
        "version_no",
        *quote_identifiers(extracts.drop(*key, EXTRACTED_AT).columns),
        "valid_from",
        F.coalesce(
            "valid_to", F.when(is_deleted, timestamp_literal(keys_read_at))
        ).alias("valid_to"),
        is_deleted.alias("is_deleted"),
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the table at `as_of`."""
    as_of_ts = timestamp_literal(as_of)
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_valid = (start.isNull() | (start <= as_of_ts)) & (
        end.isNull() | (end > as_of_ts)
    )
    return history.where(is_valid).drop(
        "version_no", "valid_from", "valid_to", "is_deleted"
    )
