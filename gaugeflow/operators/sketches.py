"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from gaugeflow.functions.instants import DAY, HOUR, floor_time
from gaugeflow.operators.readings import (
    filter_valid_readings,
    deduplicate_by_reading_id,
    with_day,
)
from gaugeflow.operators.topic_health import sender

# 2^14 registers: 16 KiB per sketch and a standard error of 0.8 percent.
_REGISTER_BITS = 14


def value_percentiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per type, by UTC day and overall (null day), with rank error 1/accuracy."""
    valid_readings = with_day(
        filter_valid_readings(readings, "sensor_type", "event_time")
    )
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        deduplicate_by_reading_id(valid_readings, "sensor_type", "day", "value")
        .groupingSets([("sensor_type", "day"), ("sensor_type",)], "sensor_type", "day")
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percent:02}": get("estimates", i)
                for i, percent in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def hourly_sender_sketches(messages: DataFrame) -> DataFrame:
    """Count keyed messages and build a HyperLogLog ``sketch`` of their keys per arrival ``hour``."""
    # Hash the keys first because the sketch ignores empty values.
    sketch = hll_sketch_agg(xxhash64("msg_key"), _REGISTER_BITS)
    return (
        messages.filter(isnotnull("msg_key"))
        .groupBy(floor_time("broker_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per hour, per day and overall from ``hourly_sender_sketches``."""
    period_starts = {
        "hour": col("hour"),
        "day": floor_time("hour", DAY),
        "total": lit(None).cast("timestamp"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "messages", "sketch")
        .groupBy("level", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_sensors"),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_percent: float = 2.0) -> DataFrame:
    """Find the senders that account for at least ``min_percent`` percent of all keyed messages.

    A frequent-items sketch yields at most ``200 / min_percent`` candidates with no false negatives.
    A second scan counts only these, so the many low-volume senders are never shuffled.
    """
    senders = messages.filter(isnotnull("msg_key")).select(sender())
    candidates = senders.freqItems(["sender"], min_percent / 200).first()[0]
    candidate_sender = when(col("sender").isin(candidates), col("sender")).alias(
        "sender"
    )
    count = col("estimated_messages")
    return (
        senders.groupBy(candidate_sender)
        .agg(F.count("*").alias("estimated_messages"))
        .withColumn("total_messages", F.sum(count).over(Window.partitionBy()))
        .filter(
            isnotnull("sender") & (count * 100 >= min_percent * col("total_messages"))
        )
    )
