"""Central store backed by plain partitioned Parquet, readable with `spark.read.parquet`.

Rows loaded together, usually a key range, share a partition. A write stages the new contents of
the affected partitions, then replaces them using Spark's dynamic partition overwrite.
A new table has nothing to overwrite, so its initial load moves the staged files into the table.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.errors import SyncError
from tidemark.folders import Folder
from tidemark.functions.names import quote_identifiers
from tidemark.model import utc_now
from tidemark.operators.conform import align_columns, evolve_schema
from tidemark.operators.merge import (
    fill_missing_columns_from_target,
    flag_matching_keys,
    anti_join_keys,
)
from tidemark.session import can_broadcast, estimate_size_in_bytes, submit
from tidemark.store.base import Store
from tidemark.store.ledger import AppendOnlyLedger
from tidemark.store.stage import ROWS_PER_FILE, STAGE_LABEL, Stage, Staged
from tidemark.store.table import Table

# The partition column. A direct Parquet read lists it after the data columns.
PARTITION_COLUMN = "_etl_part"
TASKS_PER_PARTITION = 8
MIN_FILE_BYTES = 4 * 2**20
# Dynamic overwrite skips partitions that receive no rows, so each is cleared by a small job.
PARTITION_CLEAR_BATCH_SIZE = 32

# The Parquet summary file that readers take the schema from, and Spark's metadata key in it.
_SUMMARY = "_common_metadata"
_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_BEGUN = "overwrite-begun"
_ENDED = "overwrite-ended"
_MOVING, _MOVED = "move-begun", "move-ended"
_ENTIRE_LOAD_LABEL = "all"


class ParquetTable(Table):
    """A table stored in one directory. Only `append_shared` supports concurrent writers.

    A partition holds up to `part_rows` rows from each of a few consecutive tasks. Spark replaces
    partitions one at a time, so a concurrent read can fail or see a mix of old and new data.
    """

    keeps_nested_types = True
    counts_removed_rows = True

    def __init__(self, spark: SparkSession, path: str, part_rows: int = ROWS_PER_FILE):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._part_rows = part_rows
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.exists(_SUMMARY)

    def schema(self) -> StructType | None:
        if not self.exists():
            return None
        footer = pq.read_metadata(pa.BufferReader(self._folder.read(_SUMMARY)))
        return StructType.fromJson(json.loads(footer.metadata[_SPARK_SCHEMA]))

    def read(self) -> DataFrame:
        if (schema := self.schema()) is None:
            raise SyncError(f"there is no table in {self.path}")
        return self._scan(schema, self.path).drop(PARTITION_COLUMN)

    def stage(self) -> Stage:
        for stage_name in self._folder.holding(f"{STAGE_LABEL}-*", _BEGUN):
            self._overwrite_from(stage_name)
        for stage_name in self._folder.holding(f"{STAGE_LABEL}-*", _MOVING):
            self._move_from(stage_name)
        if self._is_new():
            # These files may be moved into the table, whose data files omit the partition column.
            return Stage(
                self._spark, self.path, file_rows=min(self._part_rows, ROWS_PER_FILE)
            )
        return Stage(self._spark, self.path, {PARTITION_COLUMN: self._own_part()})

    def evolve(self, incoming_schema: StructType) -> None:
        current_schema = self.schema()
        if (schema := evolve_schema(current_schema, incoming_schema)) != current_schema:
            buffer = pa.BufferOutputStream()
            arrow_schema = to_arrow_schema(schema).with_metadata(
                {_SPARK_SCHEMA: schema.json()}
            )
            pq.ParquetWriter(buffer, arrow_schema).close()
            content = buffer.getvalue().to_pybytes()
            self._folder.write(_SUMMARY, content, replace=current_schema is not None)

    def prepare(self, rows: DataFrame) -> DataFrame:
        # A direct Parquet read of another ParquetTable includes its partition column.
        return super().prepare(rows.drop(PARTITION_COLUMN))

    def adopt(self, path: str, schema: StructType | str | None = None) -> None:
        """Initialize the table by copying existing Parquet data, leaving the original unchanged."""
        if self.exists():
            raise SyncError(f"there is already a table in {self.path}")
        self.replace(self._spark.read.load(path, format="parquet", schema=schema))

    def load(self, staged: Staged, *, replace: bool) -> None:
        if not staged.tagged:
            self._take_over(staged, replace=replace)
        elif replace or not self.exists():
            self._overwrite(staged, _ENTIRE_LOAD_LABEL, None)
        else:
            self._overwrite(staged, _new_prefix(), [])

    def swap(
        self,
        key: Sequence[str],
        delete_df: DataFrame,
        insert_df: DataFrame | None = None,
        *,
        partial_rows: bool = False,
    ) -> int:
        self.evolve(StructType() if insert_df is None else insert_df.schema)
        with self.stage() as stage:
            schema = self.schema()
            target_df = self._scan(schema, self.path)
            delete_counts, underfilled_partitions = self._parts_to_rewrite(
                target_df, key, delete_df
            )
            affected_partitions = set(delete_counts)
            if insert_df is not None:
                affected_partitions |= underfilled_partitions
            existing_df = target_df.where(
                F.col(PARTITION_COLUMN).isin(affected_partitions)
            )
            output_df = anti_join_keys(existing_df, delete_df, key)
            if not can_broadcast(delete_df.select(quote_identifiers(key))):
                # The shuffle join has spread each partition's rows across all tasks.
                output_df = output_df.hint("rebalance", PARTITION_COLUMN)
            if insert_df is not None:
                if partial_rows:
                    insert_df = fill_missing_columns_from_target(
                        insert_df, existing_df.drop(PARTITION_COLUMN), key
                    )
                partition_expr = F.concat(F.lit(_new_prefix()), F.col(PARTITION_COLUMN))
                for name in underfilled_partitions:
                    partition_expr = F.when(
                        F.col(PARTITION_COLUMN) == "_0_0", name
                    ).otherwise(partition_expr)
                partitioned_df = align_columns(insert_df, schema).withColumn(
                    PARTITION_COLUMN, self._own_part()
                )
                output_df = output_df.union(
                    partitioned_df.withColumn(PARTITION_COLUMN, partition_expr)
                )
            self._overwrite(stage.write(output_df), "", sorted(affected_partitions))
        return sum(delete_counts.values())

    def append_shared(self, rows: DataFrame) -> None:
        """Append a small batch as one file in today's partition. Safe for concurrent writers."""
        rows = self.prepare(rows)
        self.evolve(rows.schema)
        with Stage(self._spark, self.path) as stage:
            staged_path = stage.write(rows.coalesce(1)).path.removeprefix(
                f"{self.path}/"
            )
            for name in self._folder.names(staged_path):
                self._folder.rename(
                    f"{staged_path}/{name}",
                    f"{PARTITION_COLUMN}=day_{utc_now():%Y%m%d}/{name}",
                )

    def compact(self) -> None:
        """Compact the files in each partition. Requires exclusive write access to the table."""
        with self.stage() as stage:
            df = self._scan(self.schema(), self.path).hint(
                "rebalance", PARTITION_COLUMN
            )
            self._overwrite(stage.write(df), "", [])

    def _write(self, rows: DataFrame, *, replace: bool) -> int:
        """Write rows. Full refreshes and initial loads skip staging, as a retry needs no old rows."""
        if self.exists() and not replace:
            return super()._write(rows, replace=False)
        rows = self.prepare(rows)
        observation = Observation()
        partitioned_df = rows.withColumn(
            PARTITION_COLUMN, F.concat(F.lit(_ENTIRE_LOAD_LABEL), self._own_part())
        )
        with self.stage():
            stale_partitions = None if self._folder.exists("") else []
            self._replace_parts(
                partitioned_df.observe(observation, F.expr("count(*) AS count")),
                stale_partitions,
            )
        self.evolve(rows.schema)
        return observation.get["count"]

    def _is_new(self) -> bool:
        """Return whether the table is missing and no interrupted write has left a partition."""
        return not self.exists() and not self._folder.holding(
            f"{PARTITION_COLUMN}=*", "*"
        )

    def _take_over(self, staged: Staged, *, replace: bool) -> None:
        """Move staged files into a new table, or compact them if there are too many small files.

        If the move is interrupted, the next write completes it before reading the table.
        """
        stage_name = posixpath.basename(posixpath.dirname(staged.path))
        files = self._folder.names(f"{stage_name}/rows")
        target_file_count = 1 + estimate_size_in_bytes(staged.rows) // MIN_FILE_BYTES
        is_unpartitioned = all(file.endswith(".parquet") for file in files)
        if not (
            self._is_new()
            and is_unpartitioned
            and len(files) < target_file_count + TASKS_PER_PARTITION
        ):
            self._write(staged.rows.coalesce(target_file_count), replace=replace)
            return
        self.evolve(staged.schema)
        staged.kept = True
        self._folder.write(f"{stage_name}/{_MOVING}", b"")
        self._move_from(stage_name)
        staged.kept = False

    def _move_from(self, stage_name: str) -> None:
        # Move in reverse order so the remaining files keep their indexes if this is interrupted.
        for index, file in reversed(
            list(enumerate(self._folder.names(f"{stage_name}/rows")))
        ):
            partition = f"{_ENTIRE_LOAD_LABEL}_{index // TASKS_PER_PARTITION}_0"
            self._folder.rename(
                f"{stage_name}/rows/{file}", f"{PARTITION_COLUMN}={partition}/{file}"
            )
        self._folder.rename(f"{stage_name}/{_MOVING}", f"{stage_name}/{_MOVED}")

    def _scan(self, schema: StructType, path: str) -> DataFrame:
        read_schema = evolve_schema(
            schema, StructType([StructField(PARTITION_COLUMN, StringType())])
        )
        return self._spark.read.schema(read_schema).parquet(path)

    def _own_part(self) -> Column:
        """Return each row's partition suffix within the current write, starting at `_0_0`."""
        row_in_task = f"monotonically_increasing_id() % {1 << 33}"
        index_exprs = f"spark_partition_id() div {TASKS_PER_PARTITION}, {row_in_task} div {self._part_rows}"
        return F.expr(f"concat_ws('_', '', {index_exprs})")

    def _parts_to_rewrite(
        self, target_df: DataFrame, key: Sequence[str], delete_df: DataFrame
    ) -> tuple[dict[str, int], set[str]]:
        """Return delete counts per affected partition, and the smallest partition if underfilled.

        Filling that partition first stops each hourly load from creating a tiny new one. Both
        results come from a single scan of the target keys.
        """
        flagged_df = flag_matching_keys(
            target_df.select(*quote_identifiers(key), PARTITION_COLUMN),
            delete_df,
            key,
            "_etl_leaves",
        )
        stats_df = flagged_df.groupBy(PARTITION_COLUMN).agg(
            F.count("*").alias("size"), F.count_if("_etl_leaves").alias("lost")
        )
        sort_key = F.when(
            F.col("size") < self._part_rows, F.struct("size", PARTITION_COLUMN)
        )
        observation = Observation()
        stats_df = stats_df.observe(
            observation, F.min_by(PARTITION_COLUMN, sort_key).alias("smallest")
        )
        delete_counts = dict(
            stats_df.where("lost > 0").select(PARTITION_COLUMN, "lost").collect()
        )
        return delete_counts, {observation.get["smallest"]} - {None}

    def _overwrite(
        self, staged: Staged, prefix: str, stale_partitions: list[str] | None
    ) -> None:
        """Write staged rows to their partitions, prepending `prefix` to each partition value.

        The staged files are retained until the overwrite succeeds. If it is interrupted, the next
        write retries it before reading the table.
        """
        self.evolve(
            StructType(
                [field for field in staged.schema if field.name != PARTITION_COLUMN]
            )
        )
        stage_name = posixpath.basename(posixpath.dirname(staged.path))
        staged.kept = True
        self._folder.write(
            f"{stage_name}/{_BEGUN}", json.dumps([prefix, stale_partitions]).encode()
        )
        self._overwrite_from(stage_name)
        staged.kept = False

    def _overwrite_from(self, stage_name: str) -> None:
        prefix, stale_partitions = json.loads(
            self._folder.read(f"{stage_name}/{_BEGUN}")
        )
        df = self._scan(self.schema(), f"{self.path}/{stage_name}/rows")
        df = df.coalesce(1 + estimate_size_in_bytes(df) // MIN_FILE_BYTES)
        self._replace_parts(
            df.withColumn(PARTITION_COLUMN, F.concat(F.lit(prefix), PARTITION_COLUMN)),
            stale_partitions,
        )
        self._folder.rename(f"{stage_name}/{_BEGUN}", f"{stage_name}/{_ENDED}")

    def _replace_parts(self, df: DataFrame, stale_partitions: list[str] | None) -> None:
        """Overwrite the partitions in `df` and clear the other `stale_partitions` (all if None)."""
        observation = Observation()
        writer = df.observe(
            observation, F.to_json(F.collect_set(PARTITION_COLUMN)).alias("parts")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", PARTITION_COLUMN
        )
        written_partitions = json.loads(observation.get["parts"])
        if stale_partitions is None:
            is_stale = ~F.col(PARTITION_COLUMN).isin(written_partitions)
        elif remaining_partitions := set(stale_partitions).difference(
            written_partitions
        ):
            is_stale = F.col(PARTITION_COLUMN).isin(remaining_partitions)
        else:
            return
        stale_df = self._scan(df.schema, self.path).where(is_stale)
        partitions = stale_df.select(PARTITION_COLUMN).distinct().collect()
        empty_df = stale_df.drop(PARTITION_COLUMN).limit(0)
        paths = (f"{self.path}/{PARTITION_COLUMN}={name}" for (name,) in partitions)
        with ThreadPoolExecutor(PARTITION_CLEAR_BATCH_SIZE) as pool:
            futures = [
                submit(pool, self._spark, empty_df.write.parquet, path, "overwrite")
                for path in paths
            ]
        for future in futures:
            future.result()


def _new_prefix() -> str:
    return f"add{uuid.uuid4().hex[:16]}"


class ParquetStore(Store):
    """A central store under one root directory, with a subdirectory per schema and table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = path.rstrip("/")
        self.ledger = AppendOnlyLedger(spark, *self.control_tables())

    def table(self, schema: str, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{schema}/{name}")
