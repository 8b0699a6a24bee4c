"""Tests that streaming jobs match their single-batch results after a restart and batch replay."""

import itertools

import pytest

from gaugeflow.functions.instants import MINUTE
from gaugeflow.plans import cluster_sql
from gaugeflow.plans.alerts import alert_incidents
from gaugeflow.plans.sensors import rolling_spikes
from gaugeflow.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from gaugeflow.sources.batch_log import HourlyLog
from gaugeflow.sources.dataset import Dataset
from gaugeflow.streaming.drill import crash_after_writing
from gaugeflow.streaming.snapshots import SnapshotIngestJob
from tests.building import at, create_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows


def test_log_lookup_prunes_to_batch_hours(spark, tmp_path):
    log = HourlyLog(str(tmp_path / "log"), "key STRING, time TIMESTAMP", "time")
    rows = [
        (key, at("2025-03-09T00:00") + n * 30 * MINUTE)
        for key in "ab"
        for n in range(48)
    ]
    log.append(create_dataframe(spark, rows, log.schema), 0)
    batch_df = create_dataframe(spark, [("a", at("2025-03-09T22:10"))], log.schema)
    log.append(batch_df, 1)
    history_df = log.earlier(batch_df, 1, ["key"])
    assert_same_rows(history_df, rows[44:46])
    assert len(history_df.inputFiles()) <= 2
    assert_same_rows(log.earlier(batch_df, 1, ["key"], reach=MINUTE), rows[42:48])


def test_snapshot_ingest_recovers_from_crash(spark, awkward, tmp_path):
    input_path = str(tmp_path / "inbox")
    snapshots_df = Dataset(spark, awkward).snapshots()
    job = SnapshotIngestJob(
        path=input_path,
        output=str(tmp_path / "tables"),
        checkpoint=str(tmp_path / "progress"),
    )
    snapshots_df.filter("snapshot_id < 70").write.parquet(input_path)
    assert crash_after_writing(spark, job)
    snapshots_df.filter("snapshot_id >= 70").write.mode("append").parquet(input_path)
    job.run(spark)
    assert_matches_sql(job.summary(spark), cluster_sql.CLUSTER_SNAPSHOT_INGEST, awkward)


@pytest.mark.parametrize("query", [rolling_spikes, alert_incidents])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward, tight_limits, query
):
    result_df = query(spark, awkward)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)
