"""Detect sensor metadata mismatches, outages, stuck values and drift."""

import functools
import operator
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_multiply,
    unix_micros,
    var_pop,
    when,
)

from gaugeflow.functions.instants import DAY, HOUR, SECOND, to_micros, micros_between
from gaugeflow.functions.numbers import floor_divide
from gaugeflow.operators.readings import (
    filter_valid_readings,
    deduplicate_by_reading_id,
    build_sensor_series,
)
from gaugeflow.skewsafe.series import Series, at_end, at_start

# Earlier timestamps come from sensor clocks that were reset.
MIN_PLAUSIBLE_TIME = datetime(2000, 1, 1, tzinfo=UTC)

_REPORTED_COLUMNS = {
    "sensor_type": "reported_type",
    "location": "reported_location",
    "unit": "reported_unit",
}


def audit_registry(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Reconcile each sensor's most frequently reported metadata with the registry.

    ``status`` is the first of ``unregistered``, ``silent``, ``mismatch`` and ``ok`` that applies.
    """
    mismatch_checks = [
        col(expected) != col(reported)
        for expected, reported in _REPORTED_COLUMNS.items()
    ]
    status = (
        when(isnull("is_listed"), "unregistered")
        .when(isnull("readings"), "silent")
        .when(functools.reduce(operator.or_, mismatch_checks), "mismatch")
        .otherwise("ok")
    )
    registered_sensors = registry.withColumn("is_listed", lit(True))
    return (
        _summarize_reported_metadata(readings)
        .join(registered_sensors, "sensor_id", "full")
        .select(
            "sensor_id",
            coalesce("readings", lit(0)).alias("readings"),
            *_REPORTED_COLUMNS.values(),
            status.alias("status"),
        )
    )


def detect_outages(
    readings: DataFrame,
    registry: DataFrame,
    max_gap_intervals: int = 3,
    default_interval: timedelta = HOUR,
) -> DataFrame:
    """Find gaps in a sensor's readings longer than ``max_gap_intervals`` reporting intervals."""
    plausible_readings = readings.filter(
        isnotnull("sensor_id") & (col("event_time") >= MIN_PLAUSIBLE_TIME)
    )
    timestamps = plausible_readings.select(
        "sensor_id", col("event_time").alias("outage_end")
    )
    gap_micros = micros_between("outage_start", "outage_end")
    gaps = (
        Series.of_distinct(timestamps, ["sensor_id"], ["outage_end"]).with_previous(
            outage_start="outage_end"
        )
        # Intervals are at least one second, so most rows of a hot key can be dropped before the join.
        .rows.filter(gap_micros > max_gap_intervals * to_micros(SECOND))
    )
    expected_intervals = registry.filter(col("interval_s") > 0).select(
        "sensor_id", "interval_s"
    )
    interval_micros = try_multiply("interval_s", lit(to_micros(SECOND)))
    return (
        gaps.join(expected_intervals, "sensor_id", "left")
        .fillna({"interval_s": default_interval // SECOND})
        .filter(gap_micros > try_multiply(interval_micros, lit(max_gap_intervals)))
        .select("sensor_id", "outage_start", "outage_end", "interval_s")
        .withColumn("missed_readings", floor_divide(gap_micros, interval_micros) - 1)
    )


def detect_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values for each sensor."""
    run_bounds = {
        "first_reading_id": (at_start, "reading_id"),
        "stuck_from": (at_start, "event_time"),
        "stuck_to": (at_end, "event_time"),
    }
    runs = build_sensor_series(readings).runs(
        col("value"), run_bounds, min_length=min_readings
    )
    return runs.select(
        "sensor_id",
        *run_bounds,
        col("label").alias("value"),
        col("length").alias("readings"),
    )


def fit_linear_trends(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares trend per sensor and extrapolate it one week past the last reading."""
    valid_readings = filter_valid_readings(readings, "sensor_id").filter(
        col("event_time") >= MIN_PLAUSIBLE_TIME
    )
    time_micros = unix_micros("event_time").cast("double")
    is_constant = F.min("value") == F.max("value")
    moments = (
        deduplicate_by_reading_id(valid_readings, "sensor_id", "event_time", "value")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            (F.max("event_time") > F.min("event_time")).alias("has_extent"),
            (F.max(time_micros) - avg(time_micros)).alias("to_last"),
            var_pop(time_micros).alias("time_variance"),
            avg("value").alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
            when(is_constant, 0.0)
            .otherwise(covar_pop("value", time_micros))
            .alias("covariance"),
        )
        .filter((col("readings") >= min_readings) & col("has_extent"))
    )
    count = col("readings")
    slope = col("covariance") / col("time_variance")
    fitted_last = col("mean") + slope * col("to_last")
    residual_variance = greatest(col("variance") - slope * col("covariance"), lit(0.0))
    return moments.select(
        "sensor_id",
        "readings",
        (slope * to_micros(DAY)).alias("slope_per_day"),
        fitted_last.alias("fitted_last"),
        (fitted_last + slope * to_micros(7 * DAY)).alias("projected_week"),
        sqrt(residual_variance * count / (count - 2)).alias("residual_stddev"),
    )


def _summarize_reported_metadata(readings: DataFrame) -> DataFrame:
    """Return each sensor's reading count and its most frequent type, location and unit."""

    def get_mode(field: str) -> Column:
        is_candidate = (col("field") == field) & isnotnull("text")
        return F.min(when(is_candidate, struct(-col("count"), "text")))["text"]

    return (
        deduplicate_by_reading_id(
            readings.filter(isnotnull("sensor_id")), "sensor_id", *_REPORTED_COLUMNS
        )
        .groupBy("sensor_id", *_REPORTED_COLUMNS)
        .count()
        .unpivot(["sensor_id", "count"], list(_REPORTED_COLUMNS), "field", "text")
        .groupBy("sensor_id", "field", "text")
        .agg(F.sum("count").alias("count"))
        .groupBy("sensor_id")
        .agg(
            floor_divide(F.sum("count"), len(_REPORTED_COLUMNS)).alias("readings"),
            *(get_mode(field).alias(name) for field, name in _REPORTED_COLUMNS.items()),
        )
    )
