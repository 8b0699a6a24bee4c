"""Cross-sensor aggregations and comparisons by type, location and peer group."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    nvl2,
    struct,
    when,
)

from gaugeflow.functions.instants import MINUTE, to_micros, micros_between
from gaugeflow.functions.keys import join_null_safe
from gaugeflow.operators.alerts import classify_readings
from gaugeflow.operators.readings import (
    hourly_means,
    filter_valid_readings,
    compute_medians,
    deduplicate_by_reading_id,
    with_day,
)
from gaugeflow.runtime import materialize
from gaugeflow.schemas import SENSOR_COLUMNS
from gaugeflow.skewsafe.lookup import skew_safe_join
from gaugeflow.skewsafe.quantiles import contains_percentile
from gaugeflow.skewsafe.series import Series

CLIMATE_TYPES = ("temperature", "humidity", "pressure")

_ROLLUP_KEYS = ("sensor_type", "location", "day")


def rollup(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Roll up reading, sensor and alert counts, mean and exact median by type, location and day.

    ``level`` is ``location_day``, ``location``, ``day`` or ``total``. All levels are derived from
    one frequency table, in which each group has a row per distinct value and a row per sensor.
    """
    valid_readings = with_day(
        filter_valid_readings(readings, *SENSOR_COLUMNS, "event_time")
    )
    detail_columns = ("value", "sensor_id")
    grouping_sets = [[*_ROLLUP_KEYS, name] for name in detail_columns]
    base_counts = (
        deduplicate_by_reading_id(valid_readings, *_ROLLUP_KEYS, *detail_columns)
        .groupingSets(grouping_sets, *_ROLLUP_KEYS, *detail_columns)
        .count()
    )
    level_counts = materialize(
        _group_by_levels(base_counts, *detail_columns).agg(
            F.sum("count").alias("count")
        ),
        "tallies",
    )
    histogram = level_counts.filter(isnotnull("value")).drop("sensor_id")
    ranked = Series.of(histogram, _ROLLUP_KEYS, ["value"]).with_rank("count").rows
    count, value = col("count"), col("value")
    metrics = (
        classify_readings(ranked, rules, how="left")
        .groupBy(*_ROLLUP_KEYS)
        .agg(
            F.sum(count).alias("readings"),
            F.sum(nvl2("alert_type", count, lit(0))).alias("alerts"),
            (F.sum(count * value) / F.sum(count)).alias("avg_value"),
            F.max(when(contains_percentile(50, "count"), value)).alias("median_value"),
        )
    )
    sensor_counts = level_counts.groupBy(*_ROLLUP_KEYS).agg(
        F.count("sensor_id").alias("sensors")
    )
    return join_null_safe(metrics, sensor_counts, _ROLLUP_KEYS, "inner").select(
        _level_name(),
        *_ROLLUP_KEYS,
        "readings",
        "sensors",
        "alerts",
        "avg_value",
        "median_value",
    )


def hourly_conditions(readings: DataFrame) -> DataFrame:
    """Average temperature, humidity and pressure by location and hour, weighting sensors equally."""
    climate_readings = readings.filter(col("sensor_type").isin(*CLIMATE_TYPES))
    type_means = [avg(value_of_type(name)).alias(name) for name in CLIMATE_TYPES]
    return (
        hourly_means(climate_readings, SENSOR_COLUMNS)
        .groupBy("location", "window_start")
        .agg(*type_means, count_distinct("sensor_id").alias("sensors"))
    )


def join_asof_by_location(
    readings: DataFrame,
    left_type: str = "temperature",
    right_type: str = "humidity",
    max_age: timedelta = 30 * MINUTE,
) -> DataFrame:
    """As-of join each ``left_type`` reading to the latest ``right_type`` reading at its location.

    Both types are sorted into one time series per location, which avoids a pairwise join.
    """
    valid_readings = filter_valid_readings(readings, "location", "event_time").filter(
        col("sensor_type").isin(left_type, right_type)
    )
    tagged = valid_readings.withColumn("is_subject", col("sensor_type") == left_type)
    order_by = ("event_time", "is_subject", "reading_id")
    series = Series.of_distinct(
        tagged.select("location", *order_by, "value"), ["location"], order_by
    )
    candidate = when(~col("is_subject"), struct("event_time", "reading_id", "value"))
    is_fresh = micros_between("latest.event_time", "event_time") <= to_micros(max_age)
    match = when(is_fresh, col("latest"))
    return (
        series.with_running_max("latest", candidate)
        .rows.filter("is_subject")
        .select(
            "reading_id",
            "location",
            "event_time",
            col("value").alias(left_type),
            match["reading_id"].alias(f"{right_type}_reading_id"),
            match["event_time"].alias(f"{right_type}_time"),
            match["value"].alias(right_type),
        )
    )


def deviation_from_peers(readings: DataFrame, min_peers: int = 3) -> DataFrame:
    """Compare each sensor's daily median to the median of medians for its type and location."""
    peer_keys = ["day", "location", "sensor_type"]
    sensor_medians = compute_medians(
        with_day(readings), [*peer_keys, "sensor_id"]
    ).select(*peer_keys, "sensor_id", col("value").alias("sensor_median"))
    sensor_medians = materialize(sensor_medians, "sensor-medians")
    peer_medians = (
        Series.of(sensor_medians, peer_keys, ["sensor_median", "sensor_id"])
        .with_rank()
        .rows.filter(contains_percentile(50) & (col("total") >= min_peers))
        .select(
            *peer_keys,
            col("total").alias("peers"),
            col("sensor_median").alias("peer_median"),
        )
    )
    return (
        skew_safe_join(sensor_medians, peer_medians, peer_keys)
        .select(*peer_keys, "sensor_id", "peers", "sensor_median", "peer_median")
        .withColumn("deviation", col("sensor_median") - col("peer_median"))
    )


def value_of_type(sensor_type: str) -> Column:
    """Return ``value`` for rows of the given ``sensor_type`` and null otherwise."""
    return when(col("sensor_type") == sensor_type, col("value"))


def _group_by_levels(df: DataFrame, *detail_columns: str) -> GroupedData:
    levels = (("location", "day"), ("location",), ("day",), ())
    grouping_sets = [("sensor_type", *level, *detail_columns) for level in levels]
    return df.groupingSets(grouping_sets, *_ROLLUP_KEYS, *detail_columns)


def _level_name() -> Column:
    name_parts = [when(isnotnull(name), name) for name in ("location", "day")]
    return coalesce(nullif(concat_ws("_", *name_parts), lit("")), lit("total")).alias(
        "level"
    )
