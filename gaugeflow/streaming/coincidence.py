"""Interval join of temperature and humidity alerts raised at the same location."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.instants import MINUTE
from gaugeflow.operators.alerts import detect_alerts
from gaugeflow.operators.messages import usable_readings
from gaugeflow.runtime import cached
from gaugeflow.schemas import column_names
from gaugeflow.skewsafe.band_join import join_within_interval
from gaugeflow.sources.batch_log import BatchLog, HourlyLog
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming.base import BatchOutput, FolderJob

# Output column prefix for the sensor type on each side of the join.
_JOIN_SIDE_PREFIXES = {"temperature": "temp", "humidity": "humidity"}
_ALERT_SCHEMA = (
    "location STRING, sensor_type STRING, msg_partition BIGINT, msg_offset BIGINT, "
    "event_time TIMESTAMP, value DOUBLE"
)
_PAIR_SCHEMA = (
    "location STRING, temp_partition BIGINT, temp_offset BIGINT, temp_time TIMESTAMP, "
    "temperature DOUBLE, humidity_partition BIGINT, humidity_offset BIGINT, "
    "humidity_time TIMESTAMP, humidity DOUBLE"
)


@dataclass(frozen=True, kw_only=True)
class CoincidenceJob(FolderJob):
    """Writes temperature and humidity alert pairs at most ``reach`` apart to ``output``.

    Each pair is written exactly once, by the batch in which its second message arrives.
    """

    rules_path: str | None = None
    reach: timedelta = 10 * MINUTE

    @property
    def pairs(self) -> BatchLog:
        return BatchLog(self.output, _PAIR_SCHEMA)

    def outputs(self) -> Sequence[BatchOutput]:
        return (self.pairs,)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = usable_readings(batch).filter(
            col("sensor_type").isin(*_JOIN_SIDE_PREFIXES)
        )
        alerts = detect_alerts(readings, read_rules(spark, self.rules_path))
        alert_log = HourlyLog(f"{self.checkpoint}/alerts", _ALERT_SCHEMA, "event_time")
        with (
            cached(alerts.select(*column_names(_ALERT_SCHEMA))) as new_alerts,
            cached(
                alert_log.earlier(new_alerts, batch_id, ["location"], self.reach)
            ) as prior_alerts,
        ):
            pairs = self._match(new_alerts, new_alerts.unionByName(prior_alerts))
            if batch_id > 0:
                pairs = pairs.unionByName(self._match(prior_alerts, new_alerts))
            self.pairs.append(pairs, batch_id)
            alert_log.append(new_alerts, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.pairs.read(spark).drop("batch_id")

    def _match(self, left_alerts: DataFrame, right_alerts: DataFrame) -> DataFrame:
        left = _select_join_side(left_alerts, "temperature")
        right = _select_join_side(right_alerts, "humidity")
        return join_within_interval(
            left, right, ["location"], ("temp_time", "humidity_time"), self.reach
        )


def _select_join_side(alerts: DataFrame, sensor_type: str) -> DataFrame:
    prefix = _JOIN_SIDE_PREFIXES[sensor_type]
    return alerts.filter(col("sensor_type") == sensor_type).select(
        "location",
        col("msg_partition").alias(f"{prefix}_partition"),
        col("msg_offset").alias(f"{prefix}_offset"),
        col("event_time").alias(f"{prefix}_time"),
        col("value").alias(sensor_type),
    )
