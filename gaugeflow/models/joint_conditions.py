"""Multivariate anomaly detection on hourly temperature, humidity and pressure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    stddev_samp,
    try_divide,
    when,
)

from gaugeflow.operators.fleet import CLIMATE_TYPES, value_of_type
from gaugeflow.operators.readings import hourly_medians

# The 99th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_DISTANCE_SQ = 11.345


def score_conditions(
    readings: DataFrame, min_hours: int = 48, min_determinant: float = 1e-6
) -> DataFrame:
    """Compute the squared Mahalanobis distance of each hour's three medians from the location mean.

    The window functions process one row per location and hour, regardless of the sensor count.
    """
    climate = readings.filter(
        col("sensor_type").isin(*CLIMATE_TYPES) & isnotnull("sensor_id")
    )
    hourly = (
        hourly_medians(climate, ["location", "sensor_type"])
        .groupBy("location", "window_start")
        .agg(*(F.max(value_of_type(name)).alias(name) for name in CLIMATE_TYPES))
        .dropna()
    )
    by_location = Window.partitionBy("location")
    stat_columns = {"hours": count("*").over(by_location)}
    for n, name in enumerate(CLIMATE_TYPES):
        has_variance = F.max(name).over(by_location) > F.min(name).over(by_location)
        stddev = when(has_variance, stddev_samp(name).over(by_location))
        stat_columns[f"z{n}"] = try_divide(
            col(name) - avg(name).over(by_location), stddev
        )
    # Correlation r{n} is between the two sensor types other than type n.
    z = [col(f"z{n}") for n in range(3)]
    correlations = {
        f"r{n}": try_divide(
            F.sum(z[n - 1] * z[n - 2]).over(by_location), col("hours") - 1
        )
        for n in range(3)
    }
    r = [col(name) for name in correlations]
    determinant = 1 + 2 * r[0] * r[1] * r[2] - sum(corr * corr for corr in r)
    # The quadratic form of the adjugate of the correlation matrix.
    quadratic_form = sum(
        (1 - r[n] * r[n]) * z[n] * z[n]
        + 2 * (r[n - 1] * r[n - 2] - r[n]) * z[n - 1] * z[n - 2]
        for n in range(3)
    )
    return (
        hourly.withColumns(stat_columns)
        .withColumns(correlations)
        .filter((col("hours") >= min_hours) & (determinant > min_determinant))
        .select(
            "location",
            "window_start",
            *CLIMATE_TYPES,
            (quadratic_form / determinant).alias("distance_sq"),
        )
        .withColumn("unusual", col("distance_sq") > ANOMALY_DISTANCE_SQ)
    )
