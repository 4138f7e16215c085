from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tidemark.errors import ConfigError
from tidemark.session import can_broadcast, materialize, new_shared_path, submit
from tidemark.streaming.batches import state_partitions


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_shared_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_local_session_falls_back_to_temp_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    path = new_shared_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")
    assert path.startswith(f"{checkpoint_dirs[-1]}/tidemark-app/scratch-")


def test_only_small_dataframes_can_be_broadcast(spark):
    large_df = spark.range(10**15)
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(large_df)
    assert not can_broadcast(large_df.join(large_df, "id"))


def test_concurrent_jobs_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "hourly")
    try:
        with ThreadPoolExecutor(1) as pool:
            future = submit(pool, spark, context.getLocalProperty, "spark.jobGroup.id")
        assert future.result() == "hourly"
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_state_partitions_restores_session_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with state_partitions(spark, 1):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.getAll == original_conf
