"""Filter, deduplicate, order and aggregate historical readings for analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, format_string, isnotnull

from gaugeflow.functions.instants import HOUR, floor_time, utc_date
from gaugeflow.functions.numbers import is_finite
from gaugeflow.functions.strings import format_two_decimals
from gaugeflow.skewsafe.quantiles import contains_percentile
from gaugeflow.skewsafe.series import Series

TIME_ORDER = ("event_time", "reading_id")

# Log message format for a reading.
_READING_FORMAT = "SensorReading{sensorId='%s', type='%s', value=%s, location='%s'}"


def filter_valid_readings(readings: DataFrame, *required_columns: str) -> DataFrame:
    """Return the readings with a finite value and no nulls in ``required_columns``."""
    valid_readings = readings.filter(is_finite("value"))
    for name in required_columns:
        valid_readings = valid_readings.filter(isnotnull(name))
    return valid_readings


def deduplicate_by_reading_id(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``reading_id`` with the given ``columns``.

    Rows with the same ID are exact duplicates, so a distinct on the projected columns is enough.
    It aggregates map-side, which avoids shuffling every copy of a heavily duplicated reading.
    """
    return readings.select(*dict.fromkeys(("reading_id", *columns))).distinct()


def build_sensor_series(readings: DataFrame, *columns: str) -> Series:
    """Build a time series of valid readings per sensor, with ``value`` and ``columns``."""
    valid_readings = filter_valid_readings(readings, "sensor_id", "event_time")
    points = valid_readings.select("sensor_id", *TIME_ORDER, "value", *columns)
    return Series.of_distinct(points, ["sensor_id"], TIME_ORDER)


def with_hour(readings: DataFrame) -> DataFrame:
    """Add ``window_start``, the UTC hour of each reading."""
    return readings.withColumn("window_start", floor_time("event_time", HOUR))


def with_day(readings: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of each reading."""
    return readings.withColumn("day", utc_date("event_time"))


def hourly_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean ``value`` per ``keys`` and hour over valid readings with non-null keys."""
    valid_readings = with_hour(filter_valid_readings(readings, *keys, "event_time"))
    deduplicated = deduplicate_by_reading_id(
        valid_readings, *keys, "window_start", "value"
    )
    return deduplicated.groupBy(*keys, "window_start").agg(avg("value").alias("value"))


def compute_medians(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact lower median ``value`` and the ``readings`` count per ``keys``.

    Readings with a non-finite value or a null key are excluded.
    """
    valid_readings = filter_valid_readings(readings, *keys).select(
        *keys, "value", "reading_id"
    )
    ranked = (
        Series.of_distinct(valid_readings, keys, ["value", "reading_id"])
        .with_rank()
        .rows
    )
    return ranked.filter(contains_percentile(50)).select(
        *keys, "value", col("total").alias("readings")
    )


def hourly_medians(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the median ``value`` per ``keys`` and hour."""
    return compute_medians(with_hour(readings), [*keys, "window_start"]).drop(
        "readings"
    )


def format_readings(readings: DataFrame) -> DataFrame:
    """Add ``message``, the reading as one line of text; nulls print as ``null``."""
    message = format_string(
        _READING_FORMAT,
        "sensor_id",
        "sensor_type",
        format_two_decimals(col("value")),
        "location",
    )
    return readings.withColumn("message", message)
