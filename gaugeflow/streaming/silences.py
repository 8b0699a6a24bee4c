"""Inactivity detection: tracks when a sensor stops sending and when it resumes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lead, lit, unix_micros

from gaugeflow.functions.instants import HOUR, to_micros
from gaugeflow.runtime import cached
from gaugeflow.skewsafe.bursts import merge_spans, aggregate_slot_spans
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.batch_state import BatchState
from gaugeflow.streaming.base import BatchOutput, FolderJob

_PERIOD_SCHEMA = "sensor_id STRING, first_at TIMESTAMP, last_at TIMESTAMP"


@dataclass(frozen=True, kw_only=True)
class SilenceJob(FolderJob):
    """Tracks gaps longer than the ``patience`` timeout between a key's messages, under ``output``.

    The current time is the latest broker time across all sensors, so ongoing gaps are reported too.
    Messages may arrive out of order: one that falls inside a past gap shortens or closes it.
    """

    patience: timedelta = 2 * HOUR

    identity = ()

    @property
    def past_periods(self) -> BatchLog:
        """The activity periods that precede each sensor's latest one."""
        return BatchLog(f"{self.output}/past_periods", _PERIOD_SCHEMA)

    @property
    def last_seen(self) -> BatchState:
        """Each sensor's latest activity period, and whether the sensor is currently inactive."""
        return BatchState(
            f"{self.output}/last_seen", f"{_PERIOD_SCHEMA}, is_silent BOOLEAN"
        )

    def outputs(self) -> Sequence[BatchOutput]:
        return self.past_periods, self.last_seen

    def source(self, spark: SparkSession) -> DataFrame:
        return self.topic.stream(spark).select(
            col("msg_key").cast("string").alias("sensor_id"), "broker_time"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Messages without a key are tracked under a null id and only advance the current time.
        has_sensor_id = isnotnull("sensor_id")
        existing_df = self.last_seen.after(batch_df.sparkSession, batch_id - 1)
        incoming_df = aggregate_slot_spans(
            batch_df, ["sensor_id"], "broker_time", self.patience
        )
        with cached(self._periods(existing_df, incoming_df)) as periods_df:
            self.past_periods.append(
                periods_df.filter(has_sensor_id & isnotnull("resumed_at")), batch_id
            )
            now_micros = periods_df.agg(F.max(unix_micros("last_at"))).first()[0]
            is_silent = has_sensor_id & (
                unix_micros("last_at") + to_micros(self.patience) < lit(now_micros)
            )
            latest_df = periods_df.filter(isnull("resumed_at"))
            self.last_seen.write(latest_df.withColumn("is_silent", is_silent), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return all inactivity gaps. ``resumed_at`` is null for ongoing gaps."""
        latest_df = self.last_seen.read(spark)
        closed_df = self._periods(self.past_periods.read(spark), latest_df).dropna(
            subset="resumed_at"
        )
        gaps_df = closed_df.unionByName(
            latest_df.filter("is_silent"), allowMissingColumns=True
        )
        return gaps_df.select(
            "sensor_id", col("last_at").alias("silent_since"), "resumed_at"
        )

    def _periods(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Merge two sets of spans into activity periods; ``resumed_at`` is the next one's start."""
        spans_df = left_df.unionByName(right_df, allowMissingColumns=True)
        sensor_window = Window.partitionBy("sensor_id").orderBy("first_at")
        periods_df = merge_spans(spans_df, ["sensor_id"], self.patience)
        return periods_df.withColumn("resumed_at", lead("first_at").over(sensor_window))
