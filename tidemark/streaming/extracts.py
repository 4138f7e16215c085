"""Streaming ingestion of extracts that may be duplicated or arrive out of order.

These jobs need no streaming state, because they deduplicate against the target table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.marks import format_watermark, parse_watermark
from tidemark.functions.names import quote_identifiers, quoted_col
from tidemark.model import TablePlan
from tidemark.operators.conform import add_audit_columns, get_column_type
from tidemark.operators.extract import get_distinct_keys
from tidemark.operators.merge import get_rows_to_insert, semi_join_keys
from tidemark.operators.versions import EXTRACTED_AT, newest_versions
from tidemark.store import Table
from tidemark.streaming.batches import start_foreach_batch
from tidemark.sync.changes import merge, upsert_rows

# Extraction time of a target row; null if the row was not loaded from an extract.
ETL_EXTRACTED_AT = "_etl_extracted_at"


def stream_into_copy(
    extracts_df: DataFrame,
    checkpoint: str,
    target: Table,
    plan: TablePlan,
    source_keys: Callable[[], DataFrame] | None = None,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert a stream of extracts into the target table.

    Extracts do not capture deletes. To propagate them, pass `source_keys`, which is called for each
    micro-batch and returns all source keys. A batch applies its upserts and deletes in one write.
    """
    target.evolve(_prepare_for_target(target, plan, extracts_df).schema)

    def process_batch(batch_df: DataFrame) -> None:
        apply_extracts(target, plan, batch_df, source_keys and source_keys())

    return start_foreach_batch(extracts_df, process_batch, checkpoint, trigger_interval)


def apply_extracts(
    target: Table,
    plan: TablePlan,
    extracts_df: DataFrame,
    source_keys: DataFrame | None = None,
) -> None:
    """Upsert rows newer than the target's, and delete keys missing from `source_keys`, if given."""
    incoming_df = _prepare_for_target(target, plan, extracts_df)
    target.evolve(incoming_df.schema)
    with target.stage():
        updates_df = _filter_newer_versions(incoming_df, target.read(), plan)
        if source_keys is None:
            upsert_rows(target, updates_df, plan.key)
        else:
            merge(target, updates_df, plan.key, source_keys)


def _filter_newer_versions(
    incoming_df: DataFrame, target_df: DataFrame, plan: TablePlan
) -> DataFrame:
    """Return full rows that are new or newer than the target's, by cursor then extraction time."""
    order_by = [plan.cursor, ETL_EXTRACTED_AT]
    version = F.struct(
        *(quoted_col(name).alias(f"by_{index}") for index, name in enumerate(order_by))
    )
    preserved_columns = quote_identifiers(
        [*plan.key, *target_df.drop(*incoming_df.columns).columns]
    )
    existing_df = semi_join_keys(
        target_df, get_distinct_keys(incoming_df, plan.key), plan.key
    )
    existing_df = existing_df.select(*preserved_columns, version.alias("_etl_held"))
    return (
        newest_versions(incoming_df, plan.key, order_by)
        .join(existing_df, list(plan.key), "left")
        .where(F.isnull("_etl_held") | (version > F.col("_etl_held")))
        .drop("_etl_held")
    )


def _prepare_for_target(
    target: Table, plan: TablePlan, extracts_df: DataFrame
) -> DataFrame:
    audited_df = add_audit_columns(extracts_df, plan.table, F.col(EXTRACTED_AT))
    return target.prepare(audited_df.withColumnRenamed(EXTRACTED_AT, ETL_EXTRACTED_AT))


def stream_into_landing(
    extracts_df: DataFrame,
    checkpoint: str,
    landing: Table,
    key: Sequence[str],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each row of each extract to a landing table exactly once."""
    landing.evolve(landing.prepare(extracts_df).schema)
    return start_foreach_batch(
        extracts_df,
        lambda batch_df: append_to_landing(landing, batch_df, key),
        checkpoint,
        trigger_interval,
    )


def append_to_landing(
    landing: Table, extracts_df: DataFrame, key: Sequence[str]
) -> int:
    """Append rows not already in the landing table, and return the number written.

    The landing table scan is limited to the batch's extraction time range, so the cost does not
    grow with the table's history.
    """
    incoming_df = landing.prepare(extracts_df)
    extracted_at = F.col(EXTRACTED_AT)
    data_type = get_column_type(incoming_df, EXTRACTED_AT)
    bounds = incoming_df.agg(
        format_watermark(F.min(extracted_at), data_type),
        format_watermark(F.max(extracted_at), data_type),
    ).first()
    if bounds[0] is None:
        return 0
    in_range = extracted_at.between(
        *(parse_watermark(F.lit(bound), data_type) for bound in bounds)
    )
    with landing.stage() as stage:
        staged = stage.write(
            get_rows_to_insert(
                incoming_df, landing.read().where(in_range), [*key, EXTRACTED_AT]
            )
        )
        landing.load(staged, replace=False)
    return staged.count
