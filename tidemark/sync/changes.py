"""Apply key-based changes to a target table. Each function modifies rows in a single operation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.errors import InvalidMergeKeyError
from tidemark.functions.names import quote_identifiers
from tidemark.model import RowCounts, TableId
from tidemark.operators.conform import add_audit_columns, require_columns
from tidemark.operators.extract import key_columns, scan_source
from tidemark.operators.key_diff import DELETE_FLAG, KeyDiff
from tidemark.operators.merge import (
    get_rows_to_insert,
    has_null_key,
    semi_join_keys,
    anti_join_keys,
)
from tidemark.operators.reconcile import (
    CHANGED,
    EXTRA,
    MISSING,
    find_row_differences,
    get_common_columns,
)
from tidemark.session import can_broadcast
from tidemark.store import Stage, Staged, Table


def merge_staged(
    target: Table,
    stage: Stage,
    batch: Staged,
    key: Sequence[str],
    source_keys: DataFrame | None = None,
    *,
    target_checked: bool = False,
) -> RowCounts:
    """Upsert a staged batch and delete rows whose key is not in `source_keys`.

    Only key columns are shuffled to compute the diff. Nothing is written to the target if key
    validation fails or there are no changes.

    Set `target_checked` if the target's last write was a merge on this key, so its keys are known
    to be valid. If there are no deletes and the batch keys can be broadcast, only the batch is then
    validated. The update count comes from the swap, which has to find the matching rows anyway.
    """
    target_exists = target.exists()
    validate_batch_only = (
        target_exists
        and target_checked
        and target.counts_removed_rows
        and source_keys is None
        and can_broadcast(key_columns(batch.rows, key))
    )
    target_df = (
        target.read()
        if target_exists and not validate_batch_only
        else batch.rows.limit(0)
    )
    diff = KeyDiff(target_df, batch.rows, key, source_keys)
    observation = Observation()
    outdated_keys = stage.write(diff.outdated_keys(observation))
    metrics = observation.get
    diff.require_safe(metrics)
    if target_exists:
        target.evolve(batch.schema)
        target.enforce_key(key)

    if validate_batch_only and batch.count:
        updated_count = target.swap(key, batch.rows, batch.rows, partial_rows=True)
        return RowCounts(inserted=batch.count - updated_count, updated=updated_count)
    if outdated_keys.count or (batch.count and metrics["rows_before"]):
        upserts_df = batch.rows
        if metrics["vanished"]:
            upserts_df = anti_join_keys(
                upserts_df, outdated_keys.rows.where(DELETE_FLAG), key
            )
        target.swap(
            key,
            outdated_keys.rows,
            upserts_df if batch.count else None,
            partial_rows=True,
        )
    elif batch.count or not target_exists:
        target.load(batch, replace=False)
    if not target_exists:
        target.enforce_key(key)
    return RowCounts(
        *(metrics[name] for name in ("inserted", "updated", "deleted", "vanished"))
    )


def merge(
    target: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    source_keys: DataFrame | None = None,
    *,
    target_checked: bool = False,
) -> RowCounts:
    """Stage and merge a batch. `source_keys` must cover the entire source, not just the batch."""
    with target.stage() as stage:
        staged = stage.write(target.prepare(batch_df))
        if source_keys is not None:
            source_keys = stage.write(
                target.prepare(key_columns(source_keys, key))
            ).rows
        return merge_staged(
            target, stage, staged, key, source_keys, target_checked=target_checked
        )


def upsert_rows(target: Table, df: DataFrame, key: Sequence[str]) -> int:
    """Upsert complete rows by key and return the number of rows written.

    The input must already be unique by key, such as the output of an aggregation. Unlike `merge`,
    this avoids shuffling the target's keys.
    """
    observation = Observation()
    df = df.observe(observation, F.count_if(has_null_key(key)).alias("incomplete"))
    with target.stage() as stage:
        staged = stage.write(target.prepare(df))
        if observation.get["incomplete"]:
            raise InvalidMergeKeyError(
                f"cannot merge on ({', '.join(key)}): a key holds a null"
            )
        if staged.count:
            target.swap(key, staged.rows, staged.rows)
    return staged.count


def insert_missing(target: Table, batch_df: DataFrame, key: Sequence[str]) -> int:
    """Insert one row per key missing from the target and return the number of rows inserted."""
    with target.stage() as stage:
        staged_inserts = stage.write(
            get_rows_to_insert(target.prepare(batch_df), target.read(), key)
        )
        target.load(staged_inserts, replace=False)
    return staged_inserts.count


def delete_missing(target: Table, source_df: DataFrame, key: Sequence[str]) -> int:
    """Delete rows whose key is no longer in the source and return the number of rows deleted."""
    with target.stage() as stage:
        target_df = target.read()
        source_keys = target.prepare(key_columns(source_df, key))
        staged_deletes = stage.write(
            KeyDiff(target_df, target_df.limit(0), key, source_keys).outdated_keys()
        )
        if staged_deletes.count:
            target.swap(key, staged_deletes.rows)
    return staged_deletes.count


def repair_target(
    target: Table,
    source_df: DataFrame,
    key: Sequence[str],
    source_table: TableId,
    synced_at: datetime,
) -> RowCounts:
    """Reconcile the target with its source, ignoring the watermark and changing only mismatched rows.

    Only columns common to both are compared and repaired.
    """
    diff_type = F.col("difference")
    observation = Observation()
    count_exprs = (
        F.count_if(diff_type == name).alias(name) for name in (MISSING, CHANGED, EXTRA)
    )
    with target.stage() as stage:
        target_df = target.read()
        source_df = target.prepare(
            scan_source(
                source_df, [*key, *get_common_columns(source_df, target_df, key)]
            )
        )
        mismatched_keys = (
            find_row_differences(source_df, target_df, key)
            .observe(observation, *count_exprs)
            .select(quote_identifiers(key))
        )
        mismatched_keys = stage.write(mismatched_keys)
        if mismatched_keys.count:
            corrected_df = add_audit_columns(
                semi_join_keys(source_df, mismatched_keys.rows, key),
                source_table,
                synced_at,
            )
            corrected_df = stage.write(target.prepare(corrected_df)).rows
            KeyDiff(target_df.limit(0), corrected_df, key).require_safe()
            target.swap(key, mismatched_keys.rows, corrected_df, partial_rows=True)
    counts = observation.get
    return RowCounts(
        inserted=counts[MISSING], updated=counts[CHANGED], deleted=counts[EXTRA]
    )


def backfill_columns(
    target: Table, source_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> None:
    """Backfill `columns` in all target rows, reading only those columns and the key from the source."""
    require_columns(source_df, columns)
    with target.stage() as stage:
        target_df = target.read()
        values_df = target.prepare(scan_source(source_df, [*key, *columns]))
        backfilled = stage.write(
            target_df.drop(*columns).join(values_df, list(key), "left")
        )
        if backfilled.count != target_df.count():
            raise InvalidMergeKeyError(
                f"cannot backfill by ({', '.join(key)}): the source repeats a key"
            )
        target.load(backfilled, replace=True)
