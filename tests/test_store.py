from __future__ import annotations
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import values
from tidemark import RowCounts, TableId
from tidemark.errors import SyncError, InvalidMergeKeyError
from tidemark.folders import Folder
from tidemark.store import ParquetTable
from tidemark.store.parquet import PARTITION_COLUMN
from tidemark.sync.changes import (
    backfill_columns,
    merge,
    upsert_rows,
    repair_target,
)

NOON = datetime(2025, 3, 1, 12)


def test_write_operations_reject_invalid_merge_keys(parquet_store, frame):
    table = parquet_store.table("synced", "things")
    ddl = "id int, value int"
    table.replace(frame(ddl, (1, 0)))
    duplicates_df = frame(ddl, (1, 1), (1, 2))
    for operation in (
        lambda: backfill_columns(table, duplicates_df, ["id"], ["value"]),
        lambda: repair_target(
            table, duplicates_df, ["id"], TableId("a", "s", "t"), NOON
        ),
        lambda: upsert_rows(table, frame(ddl, (None, 1)), ["id"]),
    ):
        with pytest.raises(InvalidMergeKeyError):
            operation()
    assert values(table.read()) == [(1, 0)]


def test_swap_counts_each_deleted_row_once(parquet_store, frame):
    table = parquet_store.table("synced", "things")
    delete_keys = frame("size int", *zip([1, 1, 1, None, 7]))
    table.evolve(delete_keys.schema)
    assert table.swap(["size"], delete_keys) == 0
    table.replace(frame("size int", *zip([1, 1, 2, None])))
    assert [
        table.swap(["size"], keys) for keys in (delete_keys.limit(0), delete_keys)
    ] == [0, 2]
    assert values(table.read()) == [(None,), (2,)]


def test_direct_parquet_read_returns_current_rows_and_columns(spark, tmp_path, frame):
    table = ParquetTable(spark, str(tmp_path), part_rows=2)

    def read_parquet() -> tuple[list[str], list[tuple]]:
        df = spark.read.parquet(str(tmp_path)).drop(PARTITION_COLUMN)
        return df.columns, values(df)

    table.evolve(frame("id int").schema)
    assert read_parquet() == (["id"], [])
    table.append(frame("id int", *zip(range(6))).coalesce(1))
    merge(
        table, frame("id int, a int", (5, 1)), ["id"], frame("id int", (2,), (3,), (5,))
    )
    assert read_parquet() == (["id", "a"], [(2, None), (3, None), (5, 1)])
    table.evolve(frame("b array<timestamp_ntz>").schema)
    assert read_parquet() == (
        ["id", "a", "b"],
        [(2, None, None), (3, None, None), (5, 1, None)],
    )
    (tmp_path / "_notes").touch()
    for rows in ([(7,)], [(8,), (8,)], []):
        table.replace(frame("id int", *rows))
        assert read_parquet() == (
            ["id", "a", "b"],
            [(*row, None, None) for row in rows],
        )
    assert (tmp_path / "_notes").exists()


def test_next_write_completes_interrupted_overwrite(spark, tmp_path, frame):
    class CrashingTable(ParquetTable):
        """Simulates a crash after deleting the old partition but before writing the new one."""

        def _replace_parts(self, rows, outdated):
            for path in tmp_path.glob(f"{PARTITION_COLUMN}=*/*.parquet"):
                path.unlink()
            raise OSError("crash")

    table = ParquetTable(spark, str(tmp_path))
    ddl = "id int, value int"
    table.replace(frame(ddl, (1, 0), (2, 0)))
    with pytest.raises(OSError, match="crash"):
        merge(CrashingTable(spark, str(tmp_path)), frame(ddl, (2, 5)), ["id"])
    assert merge(table, frame(ddl, (2, 5), (3, 5)), ["id"]) == RowCounts(
        inserted=1, updated=1
    )
    assert merge(table, frame(ddl), ["id"]) == RowCounts()
    assert values(table.read()) == [(1, 0), (2, 5), (3, 5)]


def test_next_write_completes_interrupted_file_move(spark, tmp_path, monkeypatch):
    table = ParquetTable(spark, str(tmp_path))
    original_rename = Folder.rename

    def fail_after_first_file(folder, old, new):
        original_rename(folder, old, new)
        if new.startswith(PARTITION_COLUMN):
            raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "rename", fail_after_first_file)
        merge(table, spark.range(0, 6, numPartitions=3), ["id"])
    assert merge(table, spark.range(7), ["id"]) == RowCounts(inserted=1, updated=6)
    assert values(table.read()) == list(zip(range(7)))


def test_initial_load_discards_data_from_interrupted_write(spark, tmp_path):
    spark.range(5, 9).write.parquet(str(tmp_path / f"{PARTITION_COLUMN}=all_0_0"))
    table = ParquetTable(spark, str(tmp_path))
    merge(table, spark.range(2), ["id"])
    assert values(table.read()) == [(0,), (1,)]


def test_merge_does_not_modify_adopted_files(spark, tmp_path, frame):
    existing_dir = tmp_path / "existing"
    existing_dir.mkdir()
    for key, name in enumerate(["old copy+1%.parquet", "ñ.parquet"]):
        pq.write_table(pa.table({"ID": [key], "Value": [0]}), existing_dir / name)
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.adopt(str(existing_dir))
    merge(table, frame("id bigint, value bigint", (0, 9)), ["id"])

    assert values(table.read(), "id", "value") == [(0, 9), (1, 0)]
    assert values(spark.read.parquet(str(existing_dir))) == [(0, 0), (1, 0)]
    with pytest.raises(SyncError, match="already a table"):
        table.adopt(str(existing_dir))


def test_adopt_preserves_partition_columns(spark, tmp_path, frame):
    df = frame("id int, part int", (1, 10), (2, 20))
    df.write.partitionBy("part").parquet(str(tmp_path / "old"))
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.adopt(str(tmp_path / "old"))
    assert values(table.read()) == [(1, 10), (2, 20)]


def test_adopt_excludes_internal_partition_column(spark, tmp_path, frame):
    source, target = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    source.replace(frame("id int", (1,)))
    target.adopt(source.path)
    assert (target.schema().names, values(target.read())) == (["id"], [(1,)])


def test_folder_discard_rejects_unreserved_paths(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).discard("precious")
    assert (tmp_path / "precious").exists()
