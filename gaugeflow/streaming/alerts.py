"""Streaming job that raises alerts for readings outside their normal range."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gaugeflow import schemas
from gaugeflow.operators.alerts import (
    format_alerts,
    classify_readings,
    with_alert_metadata,
)
from gaugeflow.operators.messages import (
    select_rejected_messages,
    validate_readings,
    clear_valid_payloads,
)
from gaugeflow.runtime import cached
from gaugeflow.sources import console
from gaugeflow.sources.alert_files import AlertFiles
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming.base import BatchOutput, ConsumerJob, with_batch_time

_ALERT_LOG_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, alert_id STRING, sensor_id STRING, "
    "sensor_type STRING, location STRING, value DOUBLE, unit STRING, alert_type STRING, "
    "threshold DOUBLE, timestamp STRING, detected_at TIMESTAMP"
)


def alert_log(path: str) -> BatchLog:
    """Return an alert table that, unlike the JSON files, includes topic partition and offset."""
    return BatchLog(path, _ALERT_LOG_SCHEMA)


def quarantine_log(path: str) -> BatchLog:
    """Return a table of raw invalid messages, each with its ``reject_reason``."""
    return BatchLog(path, schemas.REJECTED_MESSAGE_SCHEMA)


@dataclass(frozen=True, kw_only=True)
class AlertJob(ConsumerJob):
    """Writes one alert per out-of-range message and quarantines invalid messages.

    Rules are reloaded for every batch, so they can change while the job runs.
    """

    alerts: AlertFiles | BatchLog
    quarantine: BatchLog
    rules_path: str | None = None
    echo: bool = False

    def outputs(self) -> Sequence[BatchOutput]:
        return self.alerts, self.quarantine

    def source(self, spark: SparkSession) -> DataFrame:
        return with_batch_time(super().source(spark))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rules = read_rules(batch.sparkSession, self.rules_path)
        classified = classify_readings(
            clear_valid_payloads(validate_readings(batch)), rules, how="left"
        )
        flagged = classified.filter(
            isnotnull("alert_type") | isnotnull("reject_reason")
        )
        with cached(flagged):
            alerts = with_alert_metadata(
                flagged.filter(isnotnull("alert_type")), col("batch_time")
            )
            self.alerts.append(alerts, batch_id)
            self.quarantine.append(select_rejected_messages(flagged), batch_id)
            if self.echo:
                console.echo(format_alerts(alerts).select("message"))
