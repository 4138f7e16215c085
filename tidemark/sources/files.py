"""File-based source that reads exported tables from a directory."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.folders import Folder
from tidemark.model import TableId
from tidemark.sources.catalog import Catalog, TableDescription
from tidemark.sources.source import Source

log = logging.getLogger(__name__)


def folder_source(
    spark: SparkSession,
    alias: str,
    path: str,
    schemas: Sequence[str],
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Source:
    """Create a source for tables at `<path>/<schema>/<table>/`, in any format Spark can read.

    Files have no constraints, so a table gets a full refresh unless its key is declared.
    """

    def read_table(table: TableId) -> DataFrame:
        table_path = f"{path}/{table.schema}/{table.table}"
        return spark.read.load(table_path, format=file_format, **(options or {}))

    def discover_tables() -> Iterator[TableDescription]:
        for schema_name in dict.fromkeys(schemas):
            for table_name in Folder(spark, path).names(schema_name):
                table = TableId(alias.lower(), schema_name, table_name)
                try:
                    table_schema = read_table(table).schema
                except (PySparkException, Py4JJavaError):
                    # Keep the table in the catalog so its load fails and is logged like any other.
                    log.warning("cannot read the columns of %s", table)
                    table_schema = StructType()
                yield TableDescription(table, table_schema)

    return Source(
        alias,
        schemas,
        discover=lambda: Catalog.describe(spark, discover_tables()),
        read=lambda plan: read_table(plan.table),
    )
