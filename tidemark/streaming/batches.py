"""Helpers for processing micro-batches and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.folders import Folder
from tidemark.functions.names import quote_identifier
from tidemark.session import new_shared_path

BATCH_BYTES = 64 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `path`, splitting a backlog into micro-batches of `batch_bytes`."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. With no `trigger_interval`, process available data and stop."""
    writer = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    return writer.start()


@contextmanager
def state_partitions(spark: SparkSession, max_partitions: int) -> Iterator[None]:
    """Cap the number of state store partitions for queries started in this context.

    A query takes that number from `spark.sql.shuffle.partitions` on its first start, then writes
    files for every partition in every micro-batch. A value tuned for large merges is far too high.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key, None)
    effective_value = int(spark.conf.get(conf_key))
    spark.conf.set(conf_key, min(effective_value, max_partitions))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original_value)


def replay_as_stream(
    df: DataFrame,
    bucket_column: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    num_buckets: int = 3,
) -> None:
    """Replay a stored table through a streaming job, e.g. to rebuild its output from an archive.

    Rows are hashed into buckets by `bucket_column` and delivered unchanged as files, one bucket at
    a time and in no particular order. After each bucket, `start_query` is called with the stream
    and its checkpoint path, and the query runs until it has processed all available data.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_shared_path(spark, "replay"))
    bucket_id = F.pmod(F.xxhash64(quote_identifier(bucket_column)), F.lit(num_buckets))
    df.withColumn("delivery", bucket_id).write.partitionBy("delivery").parquet(
        folder.path
    )
    stream_df = read_file_stream(spark, f"{folder.path}/arrived-*", df.schema)
    # Run the query even if the input is empty, so that it still creates its output.
    for index, name in enumerate(folder.names() or [None]):
        if name:
            folder.rename(name, f"arrived-{index}")
        start_query(stream_df, f"{folder.path}/checkpoint").awaitTermination()
