"""Staging area for a load's intermediate data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.folders import Folder

# Spark readers skip directories with this prefix, so staged data can live inside the table path.
STAGE_LABEL = "_stage"

# Cap the file size, since a single database connection may read a large share of a table.
ROWS_PER_FILE = 2_000_000


@dataclass
class Staged:
    """A DataFrame materialized to staging files. A table sets `kept` to prevent their cleanup.

    If `tagged` is set, the files also contain the stage's tag columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    count: int = 0
    kept: bool = False
    tagged: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class Stage:
    """Context manager that writes DataFrames to staging directories and removes them on exit.

    Staging reads a source exactly once, so the row count, watermark, key check and merge all see
    the same rows, even if the source changes or an executor is lost in between. It also gives
    Spark accurate size statistics, so small batches are broadcast and large ones are shuffled.

    `tags` are extra columns added on write to any DataFrame that lacks them, but not read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tags: Mapping[str, Column] | None = None,
        file_rows: int = ROWS_PER_FILE,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._tags = tags or {}
        self._file_rows = file_rows
        self._written: dict[str, Staged] = {}

    def write(self, df: DataFrame, partition_by: str | None = None) -> Staged:
        """Write `df` to a new staging directory, counting its rows in the same pass."""
        stage_name = self._folder.reserve(STAGE_LABEL)
        staged = Staged(
            self._spark, f"{self._folder.path}/{stage_name}/rows", df.schema
        )
        self._written[stage_name] = staged
        observation = Observation()
        tag_columns = (
            column.alias(name)
            for name, column in self._tags.items()
            if name not in df.columns
        )
        observed_df = df.select("*", *tag_columns).observe(
            observation, F.expr("count(*) AS count")
        )
        writer = observed_df.write.option("maxRecordsPerFile", self._file_rows)
        writer.parquet(staged.path, partitionBy=partition_by)
        staged.count, staged.tagged = observation.get["count"], bool(self._tags)
        return staged

    def __enter__(self) -> Stage:
        return self

    def __exit__(self, *exc_info) -> None:
        for stage_name, staged in self._written.items():
            if not staged.kept:
                self._folder.discard(stage_name)
