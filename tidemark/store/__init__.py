"""Central store for target tables, sync state and the run log, backed by Parquet or a database."""

from tidemark.store.base import Store
from tidemark.store.ledger import Ledger
from tidemark.store.parquet import ParquetStore, ParquetTable
from tidemark.store.stage import Stage, Staged
from tidemark.store.table import Table

__all__ = [
    "Ledger",
    "ParquetStore",
    "ParquetTable",
    "Stage",
    "Staged",
    "Store",
    "Table",
]
