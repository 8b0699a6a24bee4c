"""Version history of the statistics table, reconstructed from its numbered batch loads.

Keys are unique within a load, so the row count per key is bounded by the number of loads.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lag,
    max_by,
    struct,
    try_divide,
    when,
)

from gaugeflow.functions.instants import HOUR, floor_time
from gaugeflow.operators.readings import with_hour
from gaugeflow.schemas import (
    STATS_SCHEMA,
    STATS_METRIC_COLUMNS,
    STATS_KEY,
    column_names,
)


def summarize_loads(loads: DataFrame) -> DataFrame:
    """Return one row per load with its write statistics and new and cumulative key counts."""
    is_new = col("batch_id") == F.min("batch_id").over(Window.partitionBy(*STATS_KEY))
    load_stats = (
        loads.withColumn("is_new", is_new)
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_written"),
            F.sum("reading_count").alias("readings"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.max("processed_at").alias("loaded_at"),
            count_if("is_new").alias("new_keys"),
        )
    )
    return load_stats.withColumn(
        "total_keys", F.sum("new_keys").over(Window.orderBy("batch_id"))
    )


def as_of(loads: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the latest version of each key as of ``timestamp``.

    ``versions`` counts the key's rows up to that time. ``accumulated_count`` is the reading count
    the table would show if loads were additive instead of overwriting each other.
    """
    version = struct("window_end", *STATS_METRIC_COLUMNS, "processed_at", "batch_id")
    return (
        loads.filter(col("processed_at") <= timestamp)
        .groupBy(*STATS_KEY)
        .agg(
            max_by(version, "batch_id").alias("latest"),
            count("*").alias("versions"),
            F.sum("reading_count").alias("accumulated_count"),
        )
        .select("*", "latest.*")
        .select(
            *column_names(STATS_SCHEMA), "batch_id", "versions", "accumulated_count"
        )
    )


def build_change_feed(loads: DataFrame) -> DataFrame:
    """Return the rows each load inserted or changed, with the old and new mean and count."""
    version_window = Window.partitionBy(*STATS_KEY).orderBy("batch_id")
    metrics = struct(*STATS_METRIC_COLUMNS)
    return (
        loads.withColumn("old", lag(metrics).over(version_window))
        .filter(~equal_null("old", metrics))
        .select(
            "batch_id",
            *STATS_KEY,
            when(isnull("old"), "insert").otherwise("update").alias("change_type"),
            col("old.avg_value").alias("old_avg"),
            col("avg_value").alias("new_avg"),
            col("old.reading_count").alias("old_count"),
            col("reading_count").alias("new_count"),
        )
    )


def find_overwrite_losses(decoded: DataFrame) -> DataFrame:
    """Find windows where an hourly upsert loses data because messages arrive across several runs.

    ``true_*`` columns cover all messages in the window; ``kept_*`` cover only its latest run.
    """
    run_stats = (
        with_hour(decoded)
        .dropna(subset=STATS_KEY)
        .groupBy(*STATS_KEY, floor_time("broker_time", HOUR).alias("run"))
        .agg(
            count("*").alias("messages"),
            count("value").alias("values"),
            F.sum("value").alias("total"),
        )
    )
    return (
        run_stats.groupBy(*STATS_KEY)
        .agg(
            count("*").alias("runs"),
            F.sum("messages").alias("true_count"),
            max_by("messages", "run").alias("kept_count"),
            try_divide(F.sum("total"), F.sum("values")).alias("true_avg"),
            max_by(try_divide("total", "values"), "run").alias("kept_avg"),
        )
        .filter(col("runs") > 1)
    )
