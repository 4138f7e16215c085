from __future__ import annotations

import math
import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA
from tests.support import values
from tidemark.llm.sharding import hypergeometric, shuffle_into_shards, write_shards


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


def sample_hypergeometric(spark, successes, failures, draws, num_samples):
    counts = (F.lit(count).cast("long") for count in (successes, failures, draws))
    return [
        n
        for (n,) in spark.range(num_samples)
        .select(hypergeometric(*counts, F.col("id")))
        .collect()
    ]


@pytest.mark.parametrize(
    ("rows", "shards", "partitions"), [(1001, 24, 37), (5, 24, 9), (40, 1, 1)]
)
def test_shards_have_exact_sizes_and_contiguous_slots(spark, rows, shards, partitions):
    sharded_rows = shuffle_into_shards(
        make_doc_ids(spark, rows), shards, partitions=partitions
    ).collect()
    assert sorted(row.doc_id for row in sharded_rows) == list(range(rows))
    expected = sorted((i % shards, i // shards) for i in range(rows))
    assert sorted((row.shard, row.slot) for row in sharded_rows) == expected


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = Counter(sample_hypergeometric(spark, 7, 9, 11, 20_000))
    assert set(frequencies) == set(range(2, 8))
    for k, observed in frequencies.items():
        expected = 20_000 * math.comb(7, k) * math.comb(9, 11 - k) / math.comb(16, 11)
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_hypergeometric_supports_counts_beyond_32_bits(spark):
    samples = sample_hypergeometric(spark, 10**10, 3 * 10**10, 40_000, 1000)
    assert statistics.mean(samples) == pytest.approx(10_000, abs=12)
    assert statistics.variance(samples) == pytest.approx(7500, rel=0.2)


def test_source_partitions_are_randomly_distributed_across_shards(spark):
    sharded_df = shuffle_into_shards(make_doc_ids(spark, 40_000), 20, partitions=40)
    source_partition = F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(40))
    counts = [
        row["count"]
        for row in sharded_df.groupBy("shard", source_partition).count().collect()
    ]
    assert statistics.variance(counts) == pytest.approx(50 * 0.95, rel=0.2)
    assert (
        abs(sharded_df.withColumn("source", source_partition).corr("source", "slot"))
        < 0.02
    )


def test_shuffle_depends_on_seed_but_not_input_partitioning(spark):
    df = make_doc_ids(spark, 300)
    baseline = values(shuffle_into_shards(df, 4))
    assert values(shuffle_into_shards(df.repartition(7), 4)) == baseline
    assert values(shuffle_into_shards(df, 4, seed=1)) != baseline


def test_assigns_slots_to_edge_case_rows(frame):
    rows = [(None, None, 9, "a", 1), (1, "", 9, None, 1), (2, "x" * 10**6, 9, "b", 1)]
    rows += [(3, "same", 9, "c", 1)] * 3
    docs_df = frame(f"{DOCS_SCHEMA}, Shard int, row string, `lot.a` int", *rows)
    sharded_df = shuffle_into_shards(docs_df, 2, partitions=3)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "row",
        "lot.a",
        "shard",
        "segment",
        "slot",
    ]
    assert values(sharded_df, "doc_id", "text", "row") == values(
        docs_df, "doc_id", "text", "row"
    )
    assert values(sharded_df, "shard", "slot") == [
        (s, slot) for s in range(2) for slot in range(3)
    ]
    assert shuffle_into_shards(frame(DOCS_SCHEMA), 3).count() == 0


def test_segment_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(make_doc_ids(spark, 120), 2, partitions=6),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*/*.parquet"))
    assert len(files) == 3
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(60))
