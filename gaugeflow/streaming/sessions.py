"""Per-sensor alert sessionization. Late alerts can extend or merge sessions at any time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.instants import MINUTE
from gaugeflow.operators.alerts import counts_by_direction, detect_alerts
from gaugeflow.operators.messages import usable_readings
from gaugeflow.skewsafe.bursts import merge_spans, aggregate_slot_spans
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming.base import BatchOutput, FolderJob

_SPAN_SCHEMA = "sensor_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, low_alerts BIGINT, high_alerts BIGINT"
_COUNT_COLUMNS = ("low_alerts", "high_alerts")


@dataclass(frozen=True, kw_only=True)
class AlertSessionJob(FolderJob):
    """Maintains alert sessions at ``output``, split by inactivity longer than ``gap``.

    Each batch appends its own partial sessions without reading prior state, even for a session
    that spans weeks. ``result`` merges the partial sessions.
    """

    rules_path: str | None = None
    gap: timedelta = 30 * MINUTE

    @property
    def pieces(self) -> BatchLog:
        return BatchLog(self.output, _SPAN_SCHEMA)

    def outputs(self) -> Sequence[BatchOutput]:
        return (self.pieces,)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        alerts_df = detect_alerts(
            usable_readings(batch_df), read_rules(spark, self.rules_path)
        )
        spans_df = aggregate_slot_spans(
            alerts_df, ["sensor_id"], "event_time", self.gap, *counts_by_direction()
        )
        self.pieces.append(
            merge_spans(spans_df, ["sensor_id"], self.gap, _COUNT_COLUMNS), batch_id
        )

    def result(self, spark: SparkSession) -> DataFrame:
        sessions_df = merge_spans(
            self.pieces.read(spark), ["sensor_id"], self.gap, _COUNT_COLUMNS
        )
        return sessions_df.withColumnsRenamed(
            {"first_at": "first_alert_at", "last_at": "last_alert_at"}
        )
