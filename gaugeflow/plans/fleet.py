"""Comparisons across sensors and locations."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.models import correlation
from gaugeflow.models.joint_conditions import score_conditions
from gaugeflow.operators import fleet, sketches
from gaugeflow.sources.dataset import Dataset


def fleet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard totals per sensor type, broken down by location and day."""
    dataset = Dataset(spark, folder)
    return fleet.rollup(dataset.readings(), dataset.rules())


def location_conditions_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each location's hourly mean temperature, humidity and pressure into columns."""
    return fleet.hourly_conditions(Dataset(spark, folder).readings())


def temperature_humidity_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each temperature reading to the latest humidity reading at its location."""
    return fleet.join_asof_by_location(Dataset(spark, folder).readings())


def peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sensor's daily median with its peers of the same type and location."""
    return fleet.deviation_from_peers(Dataset(spark, folder).readings())


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and overall percentiles per sensor type to help tune thresholds."""
    return sketches.value_percentiles(Dataset(spark, folder).readings())


def sensor_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between sensors at the same location."""
    return correlation.pairwise_correlation(Dataset(spark, folder).readings())


def redundant_sensor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of redundant sensors based on their correlation."""
    return correlation.find_redundant_groups(Dataset(spark, folder).readings())


def location_joint_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly multivariate anomaly scores from temperature, humidity and pressure."""
    return score_conditions(Dataset(spark, folder).readings())
