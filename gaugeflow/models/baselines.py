"""Per-sensor time-of-day baselines, and z-scores of new readings against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide

from gaugeflow.functions.instants import HOUR, slot_of_day
from gaugeflow.operators.readings import (
    filter_valid_readings,
    deduplicate_by_reading_id,
)
from gaugeflow.skewsafe.lookup import skew_safe_join

BASELINE_SCHEMA = (
    "sensor_id STRING, slot INT, baseline_mean DOUBLE, baseline_stddev DOUBLE"
)
SLOT_DURATION = 3 * HOUR


def learn_baselines(readings: DataFrame, min_samples: int = 10) -> DataFrame:
    """Compute mean and stddev per sensor and UTC time slot, skipping small or constant groups."""
    valid_readings = filter_valid_readings(readings, "sensor_id", "event_time")
    return (
        deduplicate_by_reading_id(
            _with_slot(valid_readings), "sensor_id", "slot", "value"
        )
        .groupBy("sensor_id", "slot")
        .agg(
            avg("value").alias("baseline_mean"),
            stddev_samp("value").alias("baseline_stddev"),
            ((count("*") >= min_samples) & (F.min("value") < F.max("value"))).alias(
                "is_usable"
            ),
        )
        .filter("is_usable")
        .drop("is_usable")
    )


def with_z_score(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join readings to their baselines and add ``z_score``, dropping unmatched readings."""
    z_score = try_divide(col("value") - col("baseline_mean"), col("baseline_stddev"))
    joined_df = skew_safe_join(_with_slot(readings), baselines, ["sensor_id", "slot"])
    return joined_df.withColumn("z_score", z_score)


def _with_slot(readings: DataFrame) -> DataFrame:
    return readings.withColumn("slot", slot_of_day("event_time", SLOT_DURATION))
