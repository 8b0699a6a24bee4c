"""Day-ahead forecasts of each sensor's hourly means."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    pmod,
)

from gaugeflow.functions.instants import DAY, HOUR, slot_of_day
from gaugeflow.operators.readings import hourly_means

_HOURS_PER_DAY = DAY // HOUR


def forecast_day(
    readings: DataFrame, start: datetime, min_hours: int = 48, radius_hours: int = 2
) -> DataFrame:
    """Forecast the 24 hours from ``start`` for each sensor with at least ``min_hours`` of history.

    Each ``forecast`` is the median of the historical means within ``radius_hours`` of the same hour
    of day, which captures daily seasonality and is robust to incidents and error codes. The output
    also includes the ``actual`` mean and, as a ``baseline`` for comparison, the historical average.
    """
    history = hourly_means(readings.filter(col("event_time") < start), ["sensor_id"])
    holdout = readings.filter(
        (col("event_time") >= start) & (col("event_time") < start + DAY)
    )
    actuals = hourly_means(holdout, ["sensor_id"]).withColumnRenamed("value", "actual")

    hour_of_day = slot_of_day("window_start", HOUR)
    window_hours = array(
        *(
            pmod(hour_of_day + offset, _HOURS_PER_DAY)
            for offset in range(-radius_hours, radius_hours + 1)
        )
    )
    seasonal_medians = (
        history.withColumn("hour_of_day", explode(window_hours))
        .groupBy("sensor_id", "hour_of_day")
        .agg(median("value").alias("usual"))
    )
    return (
        history.groupBy("sensor_id")
        .agg(avg("value").alias("baseline"), count("*").alias("hours"))
        .filter(col("hours") >= min_hours)
        .withColumn(
            "window_start",
            explode(lit([start + n * HOUR for n in range(_HOURS_PER_DAY)])),
        )
        .withColumn("hour_of_day", hour_of_day)
        .join(seasonal_medians, ["sensor_id", "hour_of_day"], "left")
        .join(actuals, ["sensor_id", "window_start"], "left")
        .withColumn("forecast", coalesce("usual", "baseline"))
        .select("sensor_id", "window_start", "forecast", "actual", "baseline")
    )
