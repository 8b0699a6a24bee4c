"""Per-sensor state, health and signal processing queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import sensor_health, signals
from gaugeflow.plans.replay import drain_recorded
from gaugeflow.sources.dataset import Dataset
from gaugeflow.streaming.readings import DeduplicationJob, LatestReadingJob
from gaugeflow.streaming.silences import SilenceJob


def sensor_registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag sensors that are unregistered, have no readings or do not match the registry."""
    dataset = Dataset(spark, folder)
    return sensor_health.audit_registry(dataset.readings(), dataset.registry())


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a sensor missed its reporting interval."""
    dataset = Dataset(spark, folder)
    return sensor_health.detect_outages(dataset.readings(), dataset.registry())


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs of consecutive identical values for each sensor."""
    return sensor_health.detect_stuck_runs(Dataset(spark, folder).readings())


def sensor_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend for each sensor and project it one week ahead."""
    return sensor_health.fit_linear_trends(Dataset(spark, folder).readings())


def rolling_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each sensor's readings using a rolling z-score."""
    return signals.detect_spikes(Dataset(spark, folder).readings())


def smoothed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exponential smoothing to each sensor's time series."""
    return signals.smooth(Dataset(spark, folder).readings())


def resample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor's time series to 15-minute intervals."""
    return signals.resample(Dataset(spark, folder).readings())


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample for charts, keeping each sensor's first, last, min and max per six-hour bucket."""
    return signals.downsample(Dataset(spark, folder).readings())


def cusum_drift_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Detect small, sustained shifts in each sensor's mean using CUSUM."""
    return signals.detect_cusum_alarms(Dataset(spark, folder).readings())


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a table of deduplicated readings."""
    return drain_recorded(Dataset(spark, folder), DeduplicationJob)


def stream_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a table of each sensor's latest reading and its threshold state."""
    dataset = Dataset(spark, folder)
    return drain_recorded(dataset, LatestReadingJob, rules_path=dataset.rules_path)


def stream_silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a table of past and ongoing periods of sensor inactivity."""
    return drain_recorded(Dataset(spark, folder), SilenceJob)
