"""Join and materialization helpers for skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.folders import Folder
from tidemark.session import materialize, new_shared_path, estimate_size_in_bytes

_NUM_SALTS = 64
# Row hashes do not compress, so a table of this size covers at most a million documents.
MAX_BROADCAST_BYTES = 8 << 20


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-`key` aggregates to `rows`, dropping the groups that fail `having`.

    A window function would send each group to a single task. To avoid that skew, this uses
    partial aggregation and joins the results back to the rows, salting the join by `salt_by`.
    """
    groups = rows.groupBy(key).agg(
        salt_bitmask(salt_by), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_salted(
        rows, groups if having is None else groups.where(having), key, salt_by
    )


def salt_bitmask(salt_by: str) -> Column:
    """Return the aggregate column `salts`, a bitmask of the salt values present in a group."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_by))
    return F.bit_or(bit).alias("salts")


def join_salted(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `groups`, replicating each group only for the salts in its `salt_bitmask`."""
    replicated = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    replicated = replicated.where(F.getbit("salts", "salt") == 1).drop("salts")
    return (
        rows.withColumn("salt", _salt(salt_by))
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))


def materialize_and_free_shuffles(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in the shared folder and free the upstream shuffle files."""
    materialized = materialize(rows, label)
    _free_shuffles(rows)
    return materialized


@contextmanager
def temporary(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize_and_free_shuffles`, but delete the data on exit. Use for large tables."""
    spark = rows.sparkSession
    folder = Folder(spark, new_shared_path(spark, label))
    name = folder.reserve("rows")
    try:
        rows.write.parquet(f"{folder.path}/{name}")
        _free_shuffles(rows)
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    finally:
        folder.discard(name)


def _free_shuffles(rows: DataFrame) -> None:
    """Trigger a JVM GC, since Spark deletes shuffle files only after their plan is collected."""
    rows.sparkSession._jvm.System.gc()


def row_hash() -> Column:
    """Hash `doc_id` and `text` to identify documents even when ids are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Project the documents to `doc_id`, `row_hash` and `text`."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), row_hash().alias("row_hash"), text)


def doc_join_key(hash_col: Column) -> Column:
    """Build a null-safe join key from `doc_id` and the row hash.

    The key is cast to the type it has when read back, since a cast in the join adds a shuffle.
    """
    return F.struct("doc_id", hash_col).cast("struct<doc_id:long,row_hash:long>")


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize document metadata for a join, broadcasting it if small to avoid shuffling texts."""
    materialized = materialize_and_free_shuffles(rows, label)
    return (
        F.broadcast(materialized)
        if estimate_size_in_bytes(materialized) <= MAX_BROADCAST_BYTES
        else materialized
    )


def filter_by_row_hash(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the texts whose `row_hash` appears in `hashes`."""
    distinct_hashes = materialize_for_join(
        hashes.select("row_hash").distinct(), "wanted"
    )
    return texts.join(distinct_hashes, "row_hash", "left_semi")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
