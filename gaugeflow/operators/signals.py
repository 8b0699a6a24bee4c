"""Signal processing for per-sensor time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    avg,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lag,
    lit,
    min_by,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from gaugeflow.functions.instants import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
)
from gaugeflow.operators.readings import (
    hourly_means,
    filter_valid_readings,
    build_sensor_series,
)
from gaugeflow.skewsafe.recurrence import exponential_smoothing

_POINT_COLUMNS = ("reading_id", "sensor_id", "event_time", "value")


def detect_spikes(
    readings: DataFrame, window_size: int = 20, threshold: float = 4.0
) -> DataFrame:
    """Find readings whose absolute z-score over the prior ``window_size`` rows exceeds ``threshold``."""
    rolling_stats = build_sensor_series(readings).with_trailing(
        window_size,
        baseline_size=count("value"),
        baseline_mean=avg("value"),
        baseline_stddev=stddev_samp("value"),
    )
    z_score = try_divide(col("value") - col("baseline_mean"), col("baseline_stddev"))
    return (
        rolling_stats.rows.filter(col("baseline_size") == window_size)
        .select(
            *_POINT_COLUMNS,
            "baseline_mean",
            "baseline_stddev",
            z_score.alias("z_score"),
        )
        .filter(F.abs("z_score") > threshold)
    )


def smooth(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return each reading with ``smoothed``, its sensor's exponential moving average."""
    smoothed = exponential_smoothing(
        build_sensor_series(readings), "value", alpha, "smoothed"
    )
    return smoothed.select(*_POINT_COLUMNS, "smoothed")


def resample(
    readings: DataFrame, step: timedelta = 15 * MINUTE, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Resample each sensor at every ``step``, linearly interpolating gaps of up to ``max_gap``.

    Only the first and last readings between two grid points are needed, so each sensor is reduced
    to one row per step before sorting. Timestamp ties are resolved by the highest reading ID.
    """
    earliest = F.min(struct("event_time", bitwise_not("reading_id"), "value"))
    latest = F.max(struct("event_time", "reading_id", "value"))
    window = Window.partitionBy("sensor_id").orderBy("slot")
    gaps = (
        filter_valid_readings(readings, "sensor_id", "event_time")
        .groupBy("sensor_id", unix_micros(floor_time("event_time", step)).alias("slot"))
        .agg(earliest.alias("after"), latest.alias("latest"))
        .withColumns(
            {
                "before": lag("latest").over(window),
                "slot_before": lag("slot").over(window),
            }
        )
    )
    gap_micros = micros_between("before.event_time", "after.event_time")
    gap_grid = sequence(
        col("slot_before") + to_micros(step), "slot", lit(to_micros(step))
    )
    is_on_grid = unix_micros("after.event_time") == col("slot")
    grid = when(gap_micros <= to_micros(max_gap), gap_grid).when(
        is_on_grid, array("slot")
    )
    grid_time = timestamp_micros("grid")
    is_interpolated = grid_time != col("after.event_time")
    fraction = micros_between("before.event_time", grid_time) / gap_micros
    interpolated_value = (
        col("before.value") + (col("after.value") - col("before.value")) * fraction
    )
    return gaps.withColumn("grid", explode(grid)).select(
        "sensor_id",
        grid_time.alias("grid_time"),
        when(is_interpolated, interpolated_value)
        .otherwise(col("after.value"))
        .alias("value"),
        is_interpolated.alias("interpolated"),
    )


def downsample(readings: DataFrame, bucket_size: timedelta = 6 * HOUR) -> DataFrame:
    """Select and flag each sensor's first, last, minimum and maximum reading per time bucket.

    These four points render the same line chart as the full series (M4; Jugel et al., 2014).
    """
    point = struct("event_time", "reading_id", "value")
    point_aggs = {
        "is_first": F.min(point),
        "is_last": F.max(point),
        "is_min": min_by(point, struct("value", "event_time", "reading_id")),
        "is_max": min_by(point, struct(-col("value"), "event_time", "reading_id")),
    }
    return (
        filter_valid_readings(readings, "sensor_id", "event_time")
        .groupBy(
            "sensor_id", floor_time("event_time", bucket_size).alias("bucket_start")
        )
        .agg(*(expr.alias(name) for name, expr in point_aggs.items()))
        .withColumn("kept", explode(array_distinct(array(*point_aggs))))
        .select(
            "kept.reading_id",
            "sensor_id",
            "bucket_start",
            "kept.event_time",
            "kept.value",
            *((col(name) == col("kept")).alias(name) for name in point_aggs),
        )
    )


def detect_cusum_alarms(
    readings: DataFrame, slack: float = 0.5, threshold: float = 5.0, min_hours: int = 24
) -> DataFrame:
    """Detect shifts in each sensor's hourly means with a two-sided CUSUM chart (Page, 1954).

    The cumulative sums reset after each alarm, so hours are folded sequentially. The fold processes
    one mean per sensor and hour, regardless of the number of readings.
    """
    sensor_stats = (
        hourly_means(readings, ["sensor_id"])
        .groupBy("sensor_id")
        .agg(
            sort_array(collect_list(struct("window_start", "value"))).alias("hours"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("deviation"),
            (F.max("value") - F.min("value")).alias("span"),
        )
        .filter((array_size("hours") >= min_hours) & (col("span") >= 1e-9))
    )
    zero = lit(0.0)

    def build_state(upper_sum: Column, lower_sum: Column, alarms: Column) -> Column:
        return struct(
            upper_sum.alias("up"), lower_sum.alias("down"), alarms.alias("alarms")
        )

    def update_state(state: Column, hour: Column) -> Column:
        z_score = (hour["value"] - col("mean")) / col("deviation")
        upper_sum = greatest(zero, state["up"] + z_score - slack)
        lower_sum = greatest(zero, state["down"] - z_score - slack)
        score = greatest(upper_sum, lower_sum)
        alarm = struct(
            hour["window_start"].alias("window_start"),
            when(upper_sum > threshold, "UP").otherwise("DOWN").alias("direction"),
            score.alias("score"),
        )
        reset_state = build_state(zero, zero, array_append(state["alarms"], alarm))
        return when(score > threshold, reset_state).otherwise(
            build_state(upper_sum, lower_sum, state["alarms"])
        )

    empty_alarms = array().cast(
        "ARRAY<STRUCT<window_start TIMESTAMP, direction STRING, score DOUBLE>>"
    )
    final_state = aggregate(
        "hours", build_state(zero, zero, empty_alarms), update_state
    )
    return sensor_stats.select("sensor_id", inline(final_state["alarms"]))
