"""Sync tables from multiple sources to a central store with Spark."""

from tidemark.model import Attempt, RowCounts, Run, TableId, TablePlan
from tidemark.plans.scope import Scope
from tidemark.sources import Source, folder_source
from tidemark.store import ParquetStore
from tidemark.sync.table import sync_table

__all__ = [
    "Attempt",
    "ParquetStore",
    "RowCounts",
    "Run",
    "Scope",
    "Source",
    "TableId",
    "TablePlan",
    "folder_source",
]
