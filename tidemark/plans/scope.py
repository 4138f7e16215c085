"""Select the tables to include in a sync run."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ScopeError
from tidemark.model import TABLE_ID_COLUMNS
from tidemark.operators.skew import skew_aware_join, with_row_number
from tidemark.sources.catalog import BASE_TABLE


@dataclass(frozen=True)
class Scope:
    """A selection of one source (case-insensitive) or all, optionally limited to one schema."""

    source: str | None = None
    schema: str | None = None
    all_sources: bool = False

    def __post_init__(self) -> None:
        if not self.source and not self.all_sources:
            raise ScopeError("name a source or ask for all sources")

    @property
    def alias(self) -> str | None:
        """The lowercase source alias, or None if `all_sources` is set, which takes precedence."""
        return None if self.all_sources else self.source.lower()

    def require_known(self, aliases: Collection[str]) -> None:
        if self.alias is not None and self.alias not in aliases:
            raise ScopeError(f"source {self.source!r} is not configured")

    def covers(self) -> Column:
        """Return a predicate that matches the catalog rows in this scope."""
        condition = F.lit(True)
        if self.alias is not None:
            condition &= F.col("source_alias") == self.alias
        if self.schema:
            condition &= F.col("source_schema") == self.schema
        return condition


def get_base_tables(tables_df: DataFrame) -> DataFrame:
    """Return the identifiers of the catalog's base tables, excluding views."""
    return tables_df.where(F.col("table_type") == BASE_TABLE).select(TABLE_ID_COLUMNS)


def get_configured_tables(tables_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the base tables in the schemas that each source is configured to sync."""
    schemas_df = sources_df.select(
        "source_alias", F.explode("schema_names").alias("source_schema")
    )
    return skew_aware_join(
        get_base_tables(tables_df),
        schemas_df,
        schemas_df.columns,
        TABLE_ID_COLUMNS,
        "left_semi",
    )


def with_sync_order(tables_df: DataFrame) -> DataFrame:
    """Add `table_order`, which numbers each source's tables by schema and name."""
    return with_row_number(
        tables_df, ["source_alias"], ["source_schema", "source_table"], "table_order"
    )


def drop_excluded_tables(
    tables_df: DataFrame, excluded_tables: Iterable[str]
) -> DataFrame:
    """Filter out tables listed as `schema.table` or `alias.schema.table` (case-insensitive)."""
    excluded_names = [name.lower() for name in excluded_tables]
    is_excluded_globally, is_excluded_for_source = (
        F.lower(F.concat_ws(".", *name_cols)).isin(excluded_names)
        for name_cols in (TABLE_ID_COLUMNS[1:], TABLE_ID_COLUMNS)
    )
    return tables_df.where(~is_excluded_globally & ~is_excluded_for_source)


def resolve_scope_tables(
    tables_df: DataFrame, sources_df: DataFrame, scopes: Sequence[Scope]
) -> DataFrame:
    """Resolve all scopes to their tables in one scan, with each scope's 1-based index in `request`."""
    requested_aliases = [scope.alias for scope in scopes if scope.alias is not None]
    known_sources = (
        sources_df.where(F.col("source_alias").isin(requested_aliases))
        .select("source_alias")
        .collect()
    )
    for scope in scopes:
        scope.require_known({alias for (alias,) in known_sources})
    request_ids = F.array(
        *(
            F.when(scope.covers(), request_id)
            for request_id, scope in enumerate(scopes, 1)
        )
    )
    requested_df = get_configured_tables(tables_df, sources_df).select(
        F.explode(request_ids).alias("request"), "*"
    )
    return requested_df.where(F.isnotnull("request"))
