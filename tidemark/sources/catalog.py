"""Source table metadata, represented as four DataFrames that mirror `information_schema`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.types import to_catalog_type
from tidemark.model import TableId
from tidemark.session import create_local_dataframe

# Standard SQL `information_schema` values.
BASE_TABLE = "BASE TABLE"
PRIMARY_KEY = "PRIMARY KEY"
UNIQUE = "UNIQUE"
FOREIGN_KEY = "FOREIGN KEY"
NOT_NULLABLE = "NO"

TABLE_ID_SCHEMA = "source_alias string, source_schema string, source_table string"
TABLES_SCHEMA = f"{TABLE_ID_SCHEMA}, table_type string"
COLUMNS_SCHEMA = f"""
    {TABLE_ID_SCHEMA}, column_name string, data_type string, is_nullable string,
    ordinal_position int, numeric_precision int, numeric_scale int
"""
CONSTRAINTS_SCHEMA = f"""
    {TABLE_ID_SCHEMA}, constraint_name string, constraint_type string,
    ref_schema string, ref_table string
"""
KEY_USAGE_SCHEMA = f"""
    {TABLE_ID_SCHEMA}, constraint_name string, column_name string, ordinal_position int
"""


@dataclass(frozen=True)
class TableDescription:
    """Schema and user-declared constraints for a table that has no database catalog."""

    table: TableId
    schema: StructType
    primary_key: Sequence[str] = ()
    unique_keys: Sequence[Sequence[str]] = ()
    not_null: Sequence[str] = ()


class Catalog(NamedTuple):
    """Table, column, constraint and key column metadata for any number of sources."""

    tables: DataFrame
    columns: DataFrame
    constraints: DataFrame
    key_usage: DataFrame

    def where(self, condition: Column) -> Catalog:
        """Filter the catalog by a condition on source, schema or table."""
        return Catalog(*(df.where(condition) for df in self))

    @classmethod
    def combine(cls, catalogs: Sequence[Catalog]) -> Catalog:
        return cls(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*catalogs)))

    @classmethod
    def describe(
        cls, spark: SparkSession, descriptions: Iterable[TableDescription]
    ) -> Catalog:
        """Build a catalog from table descriptions."""
        tables = []
        columns = []
        constraints = []
        key_usage = []
        for description in descriptions:
            tables.append((*description.table, BASE_TABLE))
            not_null_cols = {*description.primary_key, *description.not_null}
            for position, field in enumerate(description.schema, 1):
                nullable = (
                    "YES"
                    if field.nullable and field.name not in not_null_cols
                    else NOT_NULLABLE
                )
                precision_and_scale = [
                    getattr(field.dataType, attr, None)
                    for attr in ("precision", "scale")
                ]
                data_type = to_catalog_type(field.dataType)
                columns.append(
                    (
                        *description.table,
                        field.name,
                        data_type,
                        nullable,
                        position,
                        *precision_and_scale,
                    )
                )
            keys = (
                [(PRIMARY_KEY, description.primary_key)]
                if description.primary_key
                else []
            )
            keys += [(UNIQUE, key) for key in description.unique_keys]
            for key_number, (constraint_type, key) in enumerate(keys, 1):
                constraint_id = (*description.table, f"key_{key_number}")
                constraints.append((*constraint_id, constraint_type, None, None))
                key_usage += [
                    (*constraint_id, name, position)
                    for position, name in enumerate(key, 1)
                ]
        return cls(
            create_local_dataframe(spark, tables, TABLES_SCHEMA),
            create_local_dataframe(spark, columns, COLUMNS_SCHEMA),
            create_local_dataframe(spark, constraints, CONSTRAINTS_SCHEMA),
            create_local_dataframe(spark, key_usage, KEY_USAGE_SCHEMA),
        )
