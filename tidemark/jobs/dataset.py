"""Input dataset for the jobs: a billing system snapshot, its target tables and sync metadata."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import SyncError
from tidemark.model import LINEAGE_COLUMNS, SYNCED_AT, TableId, TablePlan
from tidemark.operators.state import RUN_LOG_SCHEMA, STATE_SCHEMA
from tidemark.session import new_shared_path
from tidemark.sources import catalog as catalogs
from tidemark.sources.catalog import Catalog
from tidemark.sources.source import SOURCES_SCHEMA, Source
from tidemark.store import ParquetStore, ParquetTable

_INVOICE_SCHEMA = """
    id bigint, invoice_no string, status string, total decimal(12,2), issued_on date, note string,
    updated_at timestamp_ntz
"""

SCHEMAS = {
    "invoices": f"{_INVOICE_SCHEMA}, channel string",
    "invoice_extracts": f"{_INVOICE_SCHEMA}, channel string, extracted_at timestamp_ntz",
    "synced_invoices": f"""
        {_INVOICE_SCHEMA}, fax_ref string, _etl_synced_at timestamp_ntz, _etl_source_alias string,
        _etl_source_schema string, _etl_source_table string
    """,
    "invoice_lines": """
        id bigint, invoice_id bigint, line_no int, item string, quantity int,
        subtotal decimal(12,2), created_at timestamp_ntz
    """,
    "sync_sources": SOURCES_SCHEMA,
    "sync_state": STATE_SCHEMA,
    "sync_runs": RUN_LOG_SCHEMA,
    "catalog_tables": catalogs.TABLES_SCHEMA,
    "catalog_columns": catalogs.COLUMNS_SCHEMA,
    "catalog_constraints": catalogs.CONSTRAINTS_SCHEMA,
    "catalog_key_usage": catalogs.KEY_USAGE_SCHEMA,
}

INVOICES = TablePlan(TableId("billing", "public", "invoices"), ["id"], "updated_at")
INVOICE_LINES = TablePlan(
    TableId("billing", "trade", "invoice_lines"), ["id"], "created_at"
)
PRODUCTS = TablePlan(TableId("depot", "stock", "products"), ["id"], "id")

# The source data is as of SNAPSHOT_TIME. The sync state was saved before LAST_DAY, when the
# invoices target table had been loaded up to COPY_WATERMARK.
SNAPSHOT_TIME = datetime(2025, 3, 2)
LAST_DAY = datetime(2025, 3, 1)
COPY_WATERMARK = "2025-02-28 22:59:41.250000"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. An explicit schema, where defined, avoids a schema inference job."""
    return spark.read.load(
        get_table_path(data_dir, name), format="parquet", schema=SCHEMAS.get(name)
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(
        *(read(spark, data_dir, f"catalog_{field}") for field in Catalog._fields)
    )


def read_configured_schemas(
    spark: SparkSession, data_dir: str, aliases: Sequence[str]
) -> dict[str, list[str]]:
    """Return the schemas to sync for each given source alias, omitting unconfigured sources."""
    sources_df = read(spark, data_dir, "sync_sources")
    return dict(sources_df.where(F.col("source_alias").isin(list(aliases))).collect())


def build_exported_source(
    data_dir: str,
    alias: str,
    schemas: Sequence[str],
    catalog: Catalog,
    exported_tables: Collection[str],
) -> Source:
    """Build a source from the catalog. Only `exported_tables` can be read from `data_dir`."""

    def read_table(plan: TablePlan) -> DataFrame:
        if plan.table.table not in exported_tables:
            raise SyncError(f"the rows of {plan.table} have not been exported")
        return read(catalog.tables.sparkSession, data_dir, plan.table.table)

    return Source(
        alias,
        schemas,
        lambda: catalog.where(F.col("source_alias") == alias),
        read_table,
    )


def create_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, new_shared_path(spark, "store"))


def create_table(spark: SparkSession) -> ParquetTable:
    return ParquetTable(spark, new_shared_path(spark, "table"))


def adopt(table: ParquetTable, data_dir: str, name: str) -> ParquetTable:
    """Initialize a target table from a dataset table without modifying the original."""
    table.adopt(get_table_path(data_dir, name), SCHEMAS.get(name))
    return table


def create_store_with_invoices(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetStore, ParquetTable]:
    """Return a new store and its invoices target table, initialized from `synced_invoices`."""
    store = create_store(spark)
    return store, adopt(store.copy_of(INVOICES.table), data_dir, "synced_invoices")


def select_data_and_load_time(target_df: DataFrame) -> DataFrame:
    """Select the data columns followed by the load timestamp, dropping constant lineage columns."""
    return target_df.select(
        *target_df.drop(SYNCED_AT, *LINEAGE_COLUMNS).columns, SYNCED_AT
    )
