"""Group alerts into incidents by linking those that share a sensor or location and are close in time.

To avoid pairwise comparisons, alerts are sessionized into bursts per sensor and per location. Each
alert is an edge between its two bursts, and each connected component of that graph is an incident.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    when,
)

from gaugeflow.functions.instants import HOUR, MINUTE
from gaugeflow.runtime import materialize
from gaugeflow.skewsafe.bursts import aggregate_slot_spans, with_burst_id
from gaugeflow.skewsafe.components import connected_components


def group_into_incidents(
    alerts: DataFrame,
    sensor_gap: timedelta = HOUR,
    location_gap: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return one row per incident, keyed by minimum ``reading_id``; null or empty keys never match."""
    normalized = alerts.withColumns(
        {key: nullif(key, lit("")) for key in ("sensor_id", "location")}
    )
    unlinked_id = when(coalesce("sensor_id", "location").isNull(), col("reading_id"))
    slot_spans = aggregate_slot_spans(
        normalized.withColumn("unlinked", unlinked_id),
        ["sensor_id", "location", "unlinked"],
        "event_time",
        min(sensor_gap, location_gap),
        F.min("reading_id").alias("least_id"),
        count("*").alias("alerts"),
    )
    slot_spans = materialize(slot_spans, "alert-cells")
    sensor_bursts = _assign_burst_ids(slot_spans, "sensor_id", sensor_gap, "a")
    location_bursts = _assign_burst_ids(slot_spans, "location", location_gap, "b")
    edges = slot_spans.join(sensor_bursts, ["sensor_id", "slot"], "left").join(
        location_bursts, ["location", "slot"], "left"
    )
    components = connected_components(edges.select("a", "b").dropna())
    return (
        edges.withColumn("node", coalesce("a", "b", "least_id"))
        .join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(
            F.min("least_id").alias("incident_id"),
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
            count_distinct("sensor_id").alias("sensors"),
            count_distinct("location").alias("locations"),
        )
        .drop("component")
    )


def _assign_burst_ids(
    slot_spans: DataFrame, key: str, gap: timedelta, output_column: str
) -> DataFrame:
    """Assign each ``key`` and slot a burst ID, which is the burst's minimum reading ID.

    A sensor burst and a location burst can have the same ID, but only if both contain that reading.
    """
    key_spans = (
        slot_spans.filter(isnotnull(key))
        .groupBy(key, "slot")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("least_id").alias("least_id"),
        )
    )
    burst_id = F.min("least_id").over(Window.partitionBy(key, "burst"))
    return with_burst_id(key_spans, [key], gap).select(
        key, "slot", burst_id.alias(output_column)
    )
