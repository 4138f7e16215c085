"""Spark session helpers for shared scratch storage, small DataFrames and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Executor, Future

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tidemark.errors import ConfigError

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory shared by all executors."""
    checkpoint_dir = spark.conf.get(
        CHECKPOINT_DIR_CONF, None
    ) or _get_context_checkpoint_dir(spark)
    app_id = spark.sparkContext.applicationId
    return f"{checkpoint_dir.rstrip('/')}/tidemark-{app_id}/{label}-{uuid.uuid4().hex}"


def _get_context_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back.

    This truncates lineage and protects the result from executor loss. It also gives Spark actual
    size statistics for deciding whether to broadcast the result.
    """
    path = new_shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_and_cleanup_shuffle(df: DataFrame) -> list[Row]:
    """Collect a small result and have Spark remove the query's shuffle files immediately.

    Shuffle files otherwise remain until garbage collection and accumulate across queries.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    return cleanup_enabled_df.collect()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which uses actual file sizes for file scans."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as settings or per-table results.

    Using Arrow produces a local relation, which has a known size and needs no Python worker.
    """
    schema = StructType.fromDDL(ddl)
    rows = list(rows)
    values_by_column = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values_by_column), schema)


def submit[T](
    pool: Executor, spark: SparkSession, task: Callable[..., T], *args
) -> Future[T]:
    """Submit `task` to a thread pool, inheriting the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(task), *args)
