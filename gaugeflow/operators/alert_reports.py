"""Alert reports computed from historical readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from gaugeflow.functions.instants import DAY, HOUR, micros_between, shift_time, utc_date
from gaugeflow.operators.alerts import HIGH, LOW, NORMAL, range_state, with_rules
from gaugeflow.operators.readings import (
    filter_valid_readings,
    deduplicate_by_reading_id,
    build_sensor_series,
    with_day,
)
from gaugeflow.skewsafe.series import Series, at_end, at_start

WIDEN_PERCENTS = (-20, -10, 0, 10, 20, 50)


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts by UTC day of ``event_time``, location, sensor type and alert type."""
    keys = ("day", "location", "sensor_type", "alert_type")
    return (
        with_day(alerts)
        .groupBy(*keys)
        .agg(
            count("*").alias("alerts"),
            count_distinct("sensor_id").alias("sensors"),
            _worst_value(col("alert_type"), F.min("value"), F.max("value")),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )


def find_alert_episodes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per run of a sensor's consecutive ``LOW`` or consecutive ``HIGH`` readings.

    ``ended_at`` is the time of the first reading after the run, or null if the run is ongoing.
    """
    time_aggs = {
        "started_at": (at_start, "event_time"),
        "last_alert_at": (at_end, "event_time"),
        "ended_at": (at_end, "next_at"),
    }
    value_aggs = {"least": (F.min, "value"), "greatest": (F.max, "value")}
    runs = _build_state_series(readings, rules).runs(
        col("state"),
        {"first_reading_id": (at_start, "reading_id"), **time_aggs, **value_aggs},
        keep=col("label") != NORMAL,
    )
    return runs.select(
        "sensor_id",
        "first_reading_id",
        col("label").alias("alert_type"),
        *time_aggs,
        col("length").alias("readings"),
        _worst_value(col("label"), col("least"), col("greatest")),
    )


def daily_time_in_range(
    readings: DataFrame, rules: DataFrame, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute the microseconds each sensor spent below, within and above its range per UTC day.

    A reading's state is carried forward until the next reading, for at most ``max_hold``.
    """
    interval_end = least("next_at", shift_time("event_time", max_hold))
    intervals = (
        _build_state_series(readings, rules)
        .rows.filter(col("next_at") > col("event_time"))
        .select("sensor_id", "state", "event_time", interval_end.alias("until"))
    )
    days = sequence(unix_date(utc_date("event_time")), unix_date(utc_date("until")))
    day_start = timestamp_seconds(col("day").cast("bigint") * int(DAY.total_seconds()))
    duration_us = micros_between(
        greatest("event_time", day_start), least("until", shift_time(day_start, DAY))
    )
    state_totals = {
        f"{state.lower()}_us": F.sum(
            when(col("state") == state, col("held")).otherwise(0)
        )
        for state in (LOW, NORMAL, HIGH)
    }
    return (
        intervals.withColumn("day", explode(days))
        .withColumn("held", duration_us)
        .filter(col("held") > 0)
        .groupBy("sensor_id", date_from_unix_date("day").alias("day"))
        .agg(
            *(total.alias(name) for name, total in state_totals.items()),
            (state_totals["normal_us"] / F.sum("held")).alias("in_range_share"),
        )
    )


def rank_sensors_by_alerts(
    readings: DataFrame, rules: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sensors at each location, ranked by alert count."""
    classified = _with_state(
        filter_valid_readings(readings, "sensor_id", "location"), rules
    )
    rank_window = Window.partitionBy("location").orderBy(desc("alerts"), "sensor_id")
    return (
        deduplicate_by_reading_id(classified, "location", "sensor_id", "state")
        .groupBy("location", "sensor_id")
        .agg(
            count("*").alias("readings"),
            count_if(col("state") != NORMAL).alias("alerts"),
        )
        .filter(col("alerts") > 0)
        # Spark also applies this limit before the shuffle, so a skewed location shuffles few rows.
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("location", "rank", "sensor_id", "readings", "alerts")
        .withColumn("alert_rate", col("alerts") / col("readings"))
    )


def backtest(
    readings: DataFrame,
    rules: DataFrame,
    widen_percents: Sequence[int] = WIDEN_PERCENTS,
) -> DataFrame:
    """Count the alerts per rule with its range widened on both sides by each of ``widen_percents``.

    All variants are aggregated as separate columns in one pass to avoid exploding the readings.
    """
    value = col("value")
    bounds = [_widen_bounds(percent) for percent in widen_percents]
    sensor_aggs, rule_aggs, variants = [], [], []
    for n, (percent, (low, high)) in enumerate(
        zip(widen_percents, bounds, strict=True)
    ):
        below = f"below_{n}"
        above = f"above_{n}"
        alerting = f"alerting_{n}"
        sensor_aggs += [
            count_if(value < low).alias(below),
            count_if(value > high).alias(above),
        ]
        num_sensors = count(when(col(below) + col(above) > 0, col("sensor_id")))
        rule_aggs += [
            F.sum(below).alias(below),
            F.sum(above).alias(above),
            num_sensors.alias(alerting),
        ]
        variants.append(
            struct(
                lit(percent).alias("widen_pct"),
                low.alias("low_bound"),
                high.alias("high_bound"),
                "readings",
                col(below).alias("low_alerts"),
                col(above).alias("high_alerts"),
                col(alerting).alias("alerting_sensors"),
            )
        )
    counts = (
        with_rules(
            deduplicate_by_reading_id(
                filter_valid_readings(readings), "sensor_type", "sensor_id", "value"
            ),
            rules,
        )
        .groupBy("sensor_type", "sensor_id")
        .agg(count("*").alias("readings"), *sensor_aggs)
        .groupBy("sensor_type")
        .agg(F.sum("readings").alias("readings"), *rule_aggs)
    )
    rules_with_counts = rules.join(counts, "sensor_type", "left").fillna(0)
    return rules_with_counts.select("sensor_type", inline(array(*variants)))


def _widen_bounds(percent: int) -> tuple[Column, Column]:
    margin = (col("normal_max") - col("normal_min")) * percent / 100
    return col("normal_min") - margin, col("normal_max") + margin


def _with_state(readings: DataFrame, rules: DataFrame) -> DataFrame:
    return with_rules(readings, rules).withColumn("state", range_state())


def _build_state_series(readings: DataFrame, rules: DataFrame) -> Series:
    """Build per-sensor series of the readings that have a threshold rule.

    Each reading gets its ``state`` and ``next_at``, the time of the next reading.
    """
    return build_sensor_series(_with_state(readings, rules), "state").with_next(
        next_at="event_time"
    )


def _worst_value(alert_type: Column, min_value: Column, max_value: Column) -> Column:
    return when(alert_type == LOW, min_value).otherwise(max_value).alias("worst_value")
