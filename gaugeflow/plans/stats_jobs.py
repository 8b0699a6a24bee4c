"""Windowed statistics over the topic and logged readings."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.instants import HOUR, MINUTE, format_to_minute
from gaugeflow.functions.keys import join_null_safe
from gaugeflow.operators.history import find_overwrite_losses
from gaugeflow.operators.merge import flag_matches
from gaugeflow.operators.messages import decode_readings, usable_readings
from gaugeflow.operators.stats import HOURLY, Grain, history_stats, window_stats
from gaugeflow.plans.replay import Replay, drain_recorded
from gaugeflow.runtime import materialize, new_scratch_path
from gaugeflow.schemas import STATS_METRIC_COLUMNS, STATS_KEY
from gaugeflow.sources.dataset import Dataset
from gaugeflow.sources.stats_table import StatsTable
from gaugeflow.streaming.drill import RunLedger, crash_after_writing
from gaugeflow.streaming.late_split import LateSplitJob
from gaugeflow.streaming.stats import AccumulatingStatsJob, ReplacingStatsJob

# Split mid-hour so that some windows span both runs.
SECOND_RUN_FROM = datetime(2025, 3, 12, 10, 30, tzinfo=UTC)
THIRD_RUN_FROM = datetime(2025, 3, 14, tzinfo=UTC)

PER_MINUTE_AND_PLACE = Grain(MINUTE, ("sensor_type", "location"))
MOVING_HOUR_PER_PLACE = Grain(HOUR, ("sensor_type", "location"), slide=15 * MINUTE)


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly statistics per sensor over the whole topic in a single batch query."""
    return window_stats(decode_readings(Dataset(spark, folder).messages()))


def hourly_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a new table of hourly statistics per sensor."""
    return _stream_to_new_table(Dataset(spark, folder), HOURLY)


def minutely_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a new table of statistics per minute, sensor type and location."""
    stats_df = _stream_to_new_table(Dataset(spark, folder), PER_MINUTE_AND_PLACE)
    minute = format_to_minute("window_start").alias("minute")
    return stats_df.select(minute, *PER_MINUTE_AND_PLACE.keys, *STATS_METRIC_COLUMNS)


def stream_sliding_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate valid messages over one-hour windows that slide every 15 minutes."""
    stats_df = _stream_to_new_table(
        Dataset(spark, folder), MOVING_HOUR_PER_PLACE, decode=usable_readings
    )
    metrics = ("reading_count", "avg_value", "min_value", "max_value")
    return stats_df.select(
        "window_start", "window_end", *MOVING_HOUR_PER_PLACE.keys, *metrics
    )


def stream_late_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly statistics for on-time messages and count late arrivals."""
    return drain_recorded(Dataset(spark, folder), LateSplitJob)


def hourly_stats_resume(
    spark: SparkSession, folder: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Test recovery with three runs on one checkpoint, and report what each read and changed.

    The second run crashes after writing but before committing to the checkpoint, and is restarted.
    The third has no new input.
    """
    work_dir = new_scratch_path(spark, "recovery-drill")
    replay = Replay(Dataset(spark, folder).envelopes(), f"{work_dir}/topic")
    table = StatsTable.scratch(spark)
    job = AccumulatingStatsJob(
        topic=replay.topic, table=table, checkpoint=f"{work_dir}/progress"
    )
    ledger = RunLedger(spark, job)

    replay.deliver_before(second_run_from)
    ledger.run()

    replay.deliver_rest()
    crash_after_writing(spark, job)
    ledger.run()

    ledger.run()
    return ledger.runs()


def hourly_stats_replace_job(
    spark: SparkSession, folder: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Run ``ReplacingStatsJob`` twice on a copy of the stored statistics and return the table.

    Each run overwrites matching rows with the aggregates of its own input.
    """
    dataset = Dataset(spark, folder)
    work_dir = new_scratch_path(spark, "replacing-job")
    table = StatsTable.scratch(spark)
    table.append(dataset.stored_stats())
    replay = Replay(dataset.envelopes(), f"{work_dir}/topic")
    job = ReplacingStatsJob(
        topic=replay.topic, table=table, checkpoint=f"{work_dir}/progress"
    )
    replay.deliver_before(second_run_from)
    job.run(spark)
    replay.deliver_rest()
    job.run(spark)
    return table.read(spark)


def hourly_stats_takeover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic's aggregates into a copy of the stored statistics and return the table.

    The source readings for the stored statistics are no longer available.
    """
    dataset = Dataset(spark, folder)
    table = StatsTable.scratch(spark)
    table.append(dataset.stored_stats())
    checkpoint = new_scratch_path(spark, "takeover-progress")
    AccumulatingStatsJob(topic=dataset.topic(), table=table, checkpoint=checkpoint).run(
        spark
    )
    return table.read(spark).select(*STATS_KEY, *STATS_METRIC_COLUMNS)


def hourly_stats_time_travel(
    spark: SparkSession,
    folder: str,
    second_run_from: datetime = SECOND_RUN_FROM,
    third_run_from: datetime = THIRD_RUN_FROM,
) -> DataFrame:
    """Return the table as of the second of three runs, with each row's current reading count."""
    work_dir = new_scratch_path(spark, "time-travel")
    replay = Replay(Dataset(spark, folder).envelopes(), f"{work_dir}/topic")
    table = StatsTable.scratch(spark)
    job = AccumulatingStatsJob(
        topic=replay.topic, table=table, checkpoint=f"{work_dir}/progress"
    )
    for cutoff in (second_run_from, third_run_from):
        replay.deliver_before(cutoff)
        job.run(spark)
    version = job.history.latest_version(spark)
    replay.deliver_rest()
    job.run(spark)

    snapshot_df = job.history.as_of(spark, version).select(
        *STATS_KEY, *STATS_METRIC_COLUMNS, "written_in"
    )
    current_df = table.read(spark).select(
        *STATS_KEY, col("reading_count").alias("current_count")
    )
    return join_null_safe(snapshot_df, current_df, STATS_KEY, "left")


def hourly_stats_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert hourly aggregates of the logged readings into a copy of the stored statistics.

    Returns the upserted rows as stored; ``replaced`` indicates whether the key already existed.
    """
    dataset = Dataset(spark, folder)
    table = StatsTable.scratch(spark)
    table.append(dataset.stored_stats())
    backfill_df = flag_matches(
        history_stats(dataset.readings()), table.read(spark), STATS_KEY, "replaced"
    )
    backfill_df = materialize(backfill_df, "backfill")
    table.upsert(backfill_df, check_keys=False)
    upserted_keys_df = backfill_df.select(*STATS_KEY, "replaced")
    return join_null_safe(table.read(spark), upserted_keys_df, STATS_KEY, "inner")


def replace_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find windows whose statistics would be wrong if an hourly merge overwrote matching rows."""
    return find_overwrite_losses(decode_readings(Dataset(spark, folder).messages()))


def _stream_to_new_table(
    data: Dataset,
    grain: Grain,
    decode: Callable[[DataFrame], DataFrame] = decode_readings,
) -> DataFrame:
    table = StatsTable.scratch(data.spark, grain.schema, grain.row_key)
    checkpoint = new_scratch_path(data.spark, "stats-progress")
    job = AccumulatingStatsJob(
        topic=data.topic(),
        table=table,
        checkpoint=checkpoint,
        grain=grain,
        decode=decode,
    )
    job.run(data.spark)
    return table.read(data.spark)
