"""Built-in jobs over a directory of Parquet tables. Each is a function of (spark, data_dir).

See `dataset` for the table definitions. Jobs that write data create a new target store in the
session's shared directory and return the data read back from it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import loading, planning, quality, reporting, streams


def get_job_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB query over views of the same tables, if one exists."""
    sql_file = files(__name__).joinpath("sql", f"{name}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
