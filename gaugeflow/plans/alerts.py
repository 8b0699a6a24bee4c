"""Batch queries for alerts and alert reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeflow.functions.instants import parse_iso_timestamp, utc_date
from gaugeflow.operators import alert_reports, alerts
from gaugeflow.operators.incidents import group_into_incidents
from gaugeflow.operators.messages import filter_valid, validate_readings
from gaugeflow.operators.readings import (
    filter_valid_readings,
    deduplicate_by_reading_id,
)
from gaugeflow.runtime import cached, new_scratch_path
from gaugeflow.schemas import MESSAGE_ID_COLUMNS
from gaugeflow.sources.alert_files import AlertFiles
from gaugeflow.sources.dataset import Dataset

REPLAY_CLOCK = datetime(2025, 3, 17, tzinfo=UTC)

_ARCHIVE_FILE_BYTES = 32 << 20


def readings_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical readings whose sensor type has a rule, with normal range and state."""
    data = Dataset(spark, folder)
    readings = deduplicate_by_reading_id(
        data.readings(), "sensor_id", "sensor_type", "value"
    )
    return alerts.with_rules(readings, data.rules()).withColumn(
        "state", alerts.range_state()
    )


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical readings that are outside their normal range."""
    data = Dataset(spark, folder)
    return alerts.detect_historical_alerts(data.readings(), data.rules())


def alerts_json(
    spark: SparkSession, folder: str, clock: datetime = REPLAY_CLOCK
) -> DataFrame:
    """Serialize the topic's alerts to JSON deterministically, using ``clock`` as detection time."""
    data = Dataset(spark, folder)
    alerts_df = alerts.detect_alerts(
        filter_valid(validate_readings(data.messages())), data.rules()
    )
    return alerts.with_alert_metadata(alerts_df, lit(clock)).select(
        *MESSAGE_ID_COLUMNS, "alert_id", "alert_type", alerts.alert_json().alias("json")
    )


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Format each historical alert as a single-line message."""
    alerts_df = _build_historical_alerts(Dataset(spark, folder))
    return alerts.format_alerts(alerts_df).select("reading_id", "message")


def alert_daily_report(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Archive historical alerts as JSON by event date, then summarize the archive by day."""
    archive = archive or new_scratch_path(spark, "alert-archive")
    files = AlertFiles(archive, "event_time", _ARCHIVE_FILE_BYTES)
    alerts_df = _build_historical_alerts(Dataset(spark, folder), "event_time")
    with cached(
        alerts_df.withColumn("day", utc_date("event_time")).hint("rebalance", "day")
    ) as by_day:
        files.append(
            alerts.with_historical_alert_metadata(by_day, lit(datetime.now(UTC))),
            batch_id=0,
        )
    archived = files.read(spark).withColumn(
        "event_time", parse_iso_timestamp(col("timestamp"))
    )
    return alert_reports.daily_summary(archived)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive out-of-range readings, with their start, end and worst value."""
    data = Dataset(spark, folder)
    return alert_reports.find_alert_episodes(data.readings(), data.rules())


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group alerts that share a sensor or location and are close in time into incidents."""
    return group_into_incidents(
        _build_historical_alerts(Dataset(spark, folder), "event_time")
    )


def top_alerting_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three sensors by alert count at each location."""
    data = Dataset(spark, folder)
    return alert_reports.rank_sensors_by_alerts(data.readings(), data.rules())


def time_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time each sensor spent below, within and above its normal range per day."""
    data = Dataset(spark, folder)
    return alert_reports.daily_time_in_range(data.readings(), data.rules())


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts that narrower or wider normal ranges would have raised."""
    data = Dataset(spark, folder)
    return alert_reports.backtest(data.readings(), data.rules())


def _build_historical_alerts(data: Dataset, *required: str) -> DataFrame:
    return alerts.detect_historical_alerts(
        filter_valid_readings(data.readings(), *required), data.rules()
    )
