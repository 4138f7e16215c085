"""Data sources for relational databases and file directories."""

from tidemark.sources.catalog import Catalog, TableDescription
from tidemark.sources.files import folder_source
from tidemark.sources.source import Source

__all__ = ["Catalog", "Source", "TableDescription", "folder_source"]
