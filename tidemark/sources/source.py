"""Data source interface."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.model import TablePlan
from tidemark.session import create_local_dataframe
from tidemark.sources.catalog import Catalog

SOURCES_SCHEMA = "source_alias string, schema_names array<string>"


@dataclass
class Source:
    """A named set of schemas, with callables to discover and read their tables.

    A `live` source, such as an active database, can change between two reads of the same table.
    """

    alias: str
    schemas: Sequence[str]
    discover: Callable[[], Catalog]
    read: Callable[[TablePlan], DataFrame]
    live: bool = False

    def __post_init__(self) -> None:
        self.alias = self.alias.lower()


def create_sources_dataframe(
    spark: SparkSession, sources: Sequence[Source]
) -> DataFrame:
    """Return one row per source, with its alias and the schemas to sync."""
    rows = ((source.alias, list(source.schemas)) for source in sources)
    return create_local_dataframe(spark, rows, SOURCES_SCHEMA)
