"""Sessionize events into bursts without sorting the individual events.

Events in the same time slot belong to the same burst, provided the slot is no longer than the
session gap. They are therefore pre-aggregated map-side to one span per key and slot, and only the
spans are sorted. A key has at most one span per time slot, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from gaugeflow.functions.instants import floor_time, to_micros, micros_between


def aggregate_slot_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slot_duration: timedelta,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate events per key and ``slot`` into ``first_at``, ``last_at`` and ``agg_exprs``."""
    return events.groupBy(*keys, floor_time(time_col, slot_duration).alias("slot")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *agg_exprs
    )


def with_burst_id(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``burst``, a per-key session ID that increments after a gap longer than ``max_gap``.

    The spans (``first_at``, ``last_at``) may overlap.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "burst", micros_between(previous_max_end, "first_at") > to_micros(max_gap)
    )
    return flagged_spans.withColumn("burst", count_if("burst").over(key_window))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge the spans of each burst into a single span, summing ``sum_cols``."""
    return (
        with_burst_id(spans, keys, max_gap)
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(col_name).alias(col_name) for col_name in sum_cols),
        )
        .drop("burst")
    )
