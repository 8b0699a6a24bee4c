"""Clustering of sensors by their daily profile."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
)

from gaugeflow.functions.instants import DAY, HOUR, slot_of_day
from gaugeflow.operators.readings import compute_medians
from gaugeflow.runtime import materialize

_SENSORS_PER_TASK = 100_000


def compute_daily_profiles(
    readings: DataFrame, slot: timedelta = 3 * HOUR
) -> DataFrame:
    """Compute each sensor's ``profile``: its standardised median per ``slot`` of the UTC day.

    Sensors with an empty slot or a constant profile are excluded.
    """
    slotted = readings.withColumn("slot", slot_of_day("event_time", slot))
    sensors = (
        compute_medians(slotted, ["sensor_id", "slot"])
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("readings"),
            sort_array(collect_list(struct("slot", "value")))["value"].alias("levels"),
        )
        .filter(
            (array_size("levels") == DAY // slot)
            & (array_min("levels") < array_max("levels"))
        )
    )
    # Sum in slot order to keep the floating-point results identical across runs.
    medians = [get("levels", n) for n in range(DAY // slot)]
    centred = [median - col("mean") for median in medians]
    profile = array(*(offset / col("deviation") for offset in centred))
    return (
        sensors.withColumn("mean", sum(medians) / len(medians))
        .withColumn(
            "deviation", sqrt(sum(offset * offset for offset in centred) / len(medians))
        )
        .select("sensor_id", "readings", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each sensor a k-means ``cluster`` and compute its ``distance`` from the centroid."""
    profiles = materialize(profiles, "profiles")
    num_sensors, num_slots = profiles.agg(
        count("*"), F.max(array_size("profile"))
    ).first()
    if not num_sensors:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)}).drop(
            "profile"
        )
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    # K-means initialisation samples per partition, so partitioning must depend only on the data.
    partitioned = features.repartition(
        num_sensors // _SENSORS_PER_TASK + 1, "sensor_id"
    )
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, seed=seed, maxIter=100)
    assigned = kmeans.fit(partitioned.sortWithinPartitions("sensor_id")).transform(
        features
    )
    centroid = array(*(avg(get("profile", n)) for n in range(num_slots)))
    centroids = assigned.groupBy("cluster").agg(centroid.alias("centre"))
    distance = sqrt(
        sum((get("profile", n) - get("centre", n)) ** 2 for n in range(num_slots))
    )
    return assigned.join(broadcast(centroids), "cluster").select(
        "sensor_id", "readings", "cluster", distance.alias("distance")
    )
