"""Queries that run the streaming alert jobs."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit

from gaugeflow.functions.instants import SECOND
from gaugeflow.operators.alerts import DOCUMENT_FIELDS, counts_by_direction
from gaugeflow.plans.replay import Replay, drain_recorded
from gaugeflow.runtime import materialize, new_scratch_path
from gaugeflow.schemas import MESSAGE_ID_COLUMNS
from gaugeflow.sources.alert_files import AlertFiles
from gaugeflow.sources.dataset import Dataset
from gaugeflow.sources.rules import add_rules
from gaugeflow.sources.stats_table import StatsTable
from gaugeflow.sources.topics import Topic
from gaugeflow.streaming.alerts import AlertJob, alert_log, quarantine_log
from gaugeflow.streaming.base import run_concurrently
from gaugeflow.streaming.coincidence import CoincidenceJob
from gaugeflow.streaming.cooldown import CooldownJob
from gaugeflow.streaming.groups import ConsumerGroup, compute_consumer_lag
from gaugeflow.streaming.rolling import RollingAlertJob
from gaugeflow.streaming.sessions import AlertSessionJob
from gaugeflow.streaming.stats import AccumulatingStatsJob

TAIL_FROM = datetime(2025, 3, 12, 10, 30, tzinfo=UTC)
TAIL_STOPPED_FROM = datetime(2025, 3, 14, tzinfo=UTC)
GROUPS_STARTED_AT = datetime(2025, 3, 11, 12, tzinfo=UTC)
RULE_ADDED_AT = datetime(2025, 3, 13, tzinfo=UTC)


def anomaly_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic through the alert job, and read the alerts back from its JSON files."""
    data = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "alert-job")
    files = AlertFiles(f"{work_dir}/alerts")
    AlertJob(
        alerts=files, **_common_job_args(data.topic(), data.rules_path, work_dir)
    ).run(spark)
    return files.read(spark).select(*DOCUMENT_FIELDS.values())


def alert_file_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic through the rolling alert job, and list the files visible to readers."""
    data = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "rolling-job")
    files = AlertFiles(f"{work_dir}/alerts")
    job_args = _common_job_args(data.topic(), data.rules_path, work_dir)
    RollingAlertJob(alerts=alert_log(f"{work_dir}/open"), files=files, **job_args).run(
        spark
    )
    return (
        files.read(spark)
        .groupBy("day", col("batch_id").alias("first_batch"), "file_name", "file_size")
        .agg(count("*").alias("alerts"), *counts_by_direction())
    )


def anomaly_alerts_tail(
    spark: SparkSession,
    folder: str,
    started_at: datetime = TAIL_FROM,
    stopped_at: datetime = TAIL_STOPPED_FROM,
) -> DataFrame:
    """Return alerts from a job that starts at the latest offsets, stops, and later catches up."""
    data = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "tail-job")
    replay = Replay(data.envelopes(), f"{work_dir}/topic")
    sink = alert_log(f"{work_dir}/alerts")
    job = AlertJob(
        alerts=sink,
        from_latest=True,
        **_common_job_args(replay.topic, data.rules_path, work_dir),
    )
    replay.deliver_before(started_at)
    query = job.start(spark, every=SECOND / 5)
    try:
        replay.deliver_before(stopped_at)
        # Wait twice: the first call may return after a poll that began before the delivery.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    replay.deliver_rest()
    job.run(spark)
    return sink.read(spark).select(
        *MESSAGE_ID_COLUMNS,
        "sensor_id",
        "value",
        "timestamp",
        "alert_type",
        "threshold",
    )


def stream_rule_update(
    spark: SparkSession,
    folder: str,
    sensor_type: str = "vibration",
    added_at: datetime = RULE_ADDED_AT,
) -> DataFrame:
    """Return the alerts raised when the rule for ``sensor_type`` is added at ``added_at``."""
    data = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "rule-update")
    replay = Replay(data.envelopes(), f"{work_dir}/topic")
    sink = alert_log(f"{work_dir}/alerts")
    job = AlertJob(
        alerts=sink, **_common_job_args(replay.topic, f"{work_dir}/rules", work_dir)
    )
    is_new_rule = col("sensor_type") == sensor_type

    add_rules(data.rules().filter(~is_new_rule), job.rules_path)
    replay.deliver_before(added_at)
    job.run(spark)

    add_rules(data.rules().filter(is_new_rule), job.rules_path)
    replay.deliver_rest()
    job.run(spark)
    return sink.read(spark).select(
        *MESSAGE_ID_COLUMNS,
        "sensor_id",
        "sensor_type",
        "value",
        "alert_type",
        "threshold",
    )


def sensor_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out the topic to the statistics and alert jobs, and compare outputs by sensor type."""
    data = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "fanout")
    table = StatsTable.scratch(spark)
    files = AlertFiles(f"{work_dir}/alerts")
    consumers = [
        AccumulatingStatsJob(
            topic=data.topic(), table=table, checkpoint=f"{work_dir}/stats-progress"
        ),
        AlertJob(
            alerts=files, **_common_job_args(data.topic(), data.rules_path, work_dir)
        ),
    ]
    run_concurrently(spark, consumers)
    return (
        table.read(spark)
        .select("sensor_type", "reading_count")
        .unionByName(
            files.read(spark).select("sensor_type", "alert_type"),
            allowMissingColumns=True,
        )
        .groupBy("sensor_type")
        .agg(
            count("reading_count").alias("stats_rows"),
            coalesce(F.sum("reading_count"), lit(0)).alias("readings"),
            *counts_by_direction(),
        )
    )


def consumer_group_lag_job(
    spark: SparkSession,
    folder: str,
    started_at: datetime = GROUPS_STARTED_AT,
    reset_at: datetime = TAIL_STOPPED_FROM,
) -> DataFrame:
    """Report offsets and lag for the ``stats`` and ``alerts`` consumer groups after each stage.

    In stage 1 both groups start, with ``alerts`` at the latest offsets. In stage 2 only ``alerts``
    runs. In stage 3 ``stats`` is reset and reprocesses the whole topic. ``consumed`` counts the
    messages read during the stage.
    """
    data = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "consumer-groups")
    replay = Replay(data.envelopes(), f"{work_dir}/topic")
    table = StatsTable.scratch(spark)
    stats_group, alerts_group = (
        ConsumerGroup(spark, f"{work_dir}/groups", name) for name in ("stats", "alerts")
    )
    job_args = (
        _common_job_args(replay.topic, data.rules_path, work_dir)
        | alerts_group.job_options()
    )
    alert_job = AlertJob(
        alerts=AlertFiles(f"{work_dir}/alerts"), from_latest=True, **job_args
    )
    reports = []

    def build_stats_job() -> AccumulatingStatsJob:
        options = {
            "replays": stats_group.previous_checkpoint(),
            **stats_group.job_options(),
        }
        return AccumulatingStatsJob(topic=replay.topic, table=table, **options)

    def record_lag() -> None:
        lags = compute_consumer_lag(spark, stats_group.root, replay.topic)
        stage = lit(len(reports) + 1).alias("stage")
        reports.append(materialize(lags.select(stage, "*"), "lags"))

    replay.deliver_in_order_before(started_at)
    run_concurrently(spark, [build_stats_job(), alert_job])
    record_lag()

    replay.deliver_in_order_before(reset_at)
    alert_job.run(spark)
    record_lag()

    replay.deliver_rest()
    stats_group.reset()
    build_stats_job().run(spark)
    record_lag()

    is_reset = (col("consumer_group") == stats_group.name) & (
        col("stage") == len(reports)
    )
    stage_window = Window.partitionBy(
        "consumer_group", "msg_partition", is_reset
    ).orderBy("stage")
    consumed_in_stage = col("consumed") - lag("consumed", default=0).over(stage_window)
    return reduce(DataFrame.union, reports).withColumn("consumed", consumed_in_stage)


def stream_alert_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each sensor's alerts with a 30-minute inactivity gap."""
    data = Dataset(spark, folder)
    return drain_recorded(data, AlertSessionJob, rules_path=data.rules_path)


def stream_alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alert notifications to at most one per hour for each sensor and direction."""
    data = Dataset(spark, folder)
    return drain_recorded(data, CooldownJob, rules_path=data.rules_path)


def stream_coincident_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Join temperature and humidity alerts at the same location at most ten minutes apart."""
    data = Dataset(spark, folder)
    return drain_recorded(data, CoincidenceJob, rules_path=data.rules_path)


def _common_job_args(topic: Topic, rules_path: str, work_dir: str) -> dict:
    """Build the shared alert job arguments, with quarantine and checkpoint under ``work_dir``."""
    return {
        "topic": topic,
        "rules_path": rules_path,
        "quarantine": quarantine_log(f"{work_dir}/quarantine"),
        "checkpoint": f"{work_dir}/alert-progress",
    }
