"""Tests that intermediate results use shared storage and session settings are restored."""

from types import SimpleNamespace

import pytest

from gaugeflow.runtime import (
    MAX_ROWS_PER_TASK,
    broadcast_if_small,
    materialize,
    new_scratch_path,
    session_settings,
    repartition_small_scan,
)
from tests.comparing import physical_plan


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"})
    first = new_scratch_path(session, "a")
    second = new_scratch_path(session, "a")
    assert first != second and first.startswith("hdfs://shared/gaugeflow/a-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "a")


def test_materialize_truncates_lineage(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5 and "Range" not in physical_plan(
        materialized_df
    )


def test_broadcasts_only_tables_within_row_limit(spark):
    small_df = spark.range(3)
    large_df = spark.range(4)
    with session_settings(spark, {MAX_ROWS_PER_TASK.key: "3"}):
        assert broadcast_if_small(small_df) is not small_df
        assert broadcast_if_small(large_df) is large_df
    assert MAX_ROWS_PER_TASK.of(spark) == MAX_ROWS_PER_TASK.default


def test_repartitions_only_inputs_with_few_partitions(spark):
    df = spark.range(100, numPartitions=50)
    assert repartition_small_scan(df, "id") is df
    assert (
        repartition_small_scan(df.coalesce(1), "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
