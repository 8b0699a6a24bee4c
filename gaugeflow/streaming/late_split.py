"""Hourly aggregates that close after a grace period, with late messages in a side table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from gaugeflow import schemas
from gaugeflow.functions.instants import HOUR, MINUTE, shift_time
from gaugeflow.operators.messages import usable_readings
from gaugeflow.operators.readings import with_hour
from gaugeflow.runtime import cached
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.streaming.base import BatchOutput, FolderJob

_KEY_COLUMNS = ("window_start", "sensor_id")
_PARTIAL_AGGREGATE_SCHEMA = (
    "window_start TIMESTAMP, sensor_id STRING, on_time_count BIGINT, late_count BIGINT, "
    "total DOUBLE, min_value DOUBLE, max_value DOUBLE"
)
_LATE_MESSAGE_SCHEMA = f"msg_partition BIGINT, msg_offset BIGINT, broker_time TIMESTAMP, {schemas.MEASUREMENT_SCHEMA}"


@dataclass(frozen=True, kw_only=True)
class LateSplitJob(FolderJob):
    """Aggregates messages that reach the broker before their hourly window's end plus ``grace``.

    Lateness is based on broker time rather than a watermark, so it is independent of batch
    boundaries. Each batch appends only its own partial aggregates, which ``result`` merges.
    """

    grace: timedelta = 15 * MINUTE

    @property
    def figures(self) -> BatchLog:
        return BatchLog(f"{self.output}/figures", _PARTIAL_AGGREGATE_SCHEMA)

    @property
    def late_messages(self) -> BatchLog:
        """The side table that stores each late message exactly once."""
        return BatchLog(f"{self.output}/late", _LATE_MESSAGE_SCHEMA)

    def outputs(self) -> Sequence[BatchOutput]:
        return self.figures, self.late_messages

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings_df = with_hour(
            usable_readings(batch_df).select(
                *schemas.column_names(_LATE_MESSAGE_SCHEMA)
            )
        )
        is_late = col("broker_time") >= shift_time("window_start", HOUR + self.grace)
        with cached(readings_df.withColumn("is_late", is_late)) as flagged_df:
            self.late_messages.append(flagged_df.filter("is_late"), batch_id)
            self.figures.append(_compute_partial_aggregates(flagged_df), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return _merge_partial_aggregates(self.figures.read(spark))


def _compute_partial_aggregates(flagged_df: DataFrame) -> DataFrame:
    on_time_value = when(~col("is_late"), col("value"))
    return flagged_df.groupBy(*_KEY_COLUMNS).agg(
        count(on_time_value).alias("on_time_count"),
        count_if("is_late").alias("late_count"),
        F.sum(on_time_value).alias("total"),
        F.min(on_time_value).alias("min_value"),
        F.max(on_time_value).alias("max_value"),
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("on_time_count").alias("on_time_count"),
        F.sum("late_count").alias("late_count"),
        try_divide(F.sum("total"), F.sum("on_time_count")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
