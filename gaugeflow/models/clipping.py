"""Per-sensor normal ranges using sigma clipping, which removes outliers until none remain.

Clipping runs on each sensor's value histogram. Histograms that fit in one task are clipped to
convergence in memory; larger ones are clipped together, with one Spark job per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeflow.functions.moments import (
    pooled_mean,
    pooled_sum_of_squares,
    sample_stddev,
)
from gaugeflow.operators.readings import (
    filter_valid_readings,
    deduplicate_by_reading_id,
)
from gaugeflow.runtime import IterationCheckpointer, broadcast_if_small
from gaugeflow.skewsafe.groups import split_by_size

_RANGE_SCHEMA = pa.schema(
    {
        "sensor_id": pa.string(),
        "rounds": pa.int32(),
        "kept": pa.int64(),
        "dropped": pa.int64(),
        "mean_value": pa.float64(),
        "stddev_value": pa.float64(),
        "range_min": pa.float64(),
        "range_max": pa.float64(),
    }
)


def compute_clipped_ranges(readings: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Return per-sensor statistics after iteratively clipping at ``n_sigma`` standard deviations."""
    valid_readings = deduplicate_by_reading_id(
        filter_valid_readings(readings, "sensor_id", "event_time"), "sensor_id", "value"
    )
    small_df, large_df = split_by_size(
        valid_readings.groupBy("sensor_id", "value").count(), ["sensor_id"]
    )
    ranges = small_df.groupBy("sensor_id").applyInArrow(
        lambda histogram: _clip_in_task(histogram, n_sigma),
        from_arrow_schema(_RANGE_SCHEMA),
    )
    return (
        ranges
        if large_df is None
        else ranges.unionByName(_clip_distributed(large_df, n_sigma))
    )


def _clip_in_task(histogram: pa.Table, n_sigma: float) -> pa.Table:
    values = histogram["value"].to_numpy()
    counts = histogram["count"].to_numpy()
    n_total, n_iter = counts.sum(), 0
    while True:
        n_inliers = counts.sum()
        if values.min() == values.max():
            mean = values[0]
            stddev = 0.0 if n_inliers > 1 else None
            break
        mean = (counts * values).sum() / n_inliers
        stddev = np.sqrt((counts * (values - mean) ** 2).sum() / (n_inliers - 1))
        is_outlier = np.abs(values - mean) > n_sigma * stddev
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        n_iter = n_iter + 1
    sensor_id = histogram["sensor_id"][0].as_py()
    row = (
        sensor_id,
        n_iter,
        n_inliers,
        n_total - n_inliers,
        mean,
        stddev,
        values.min(),
        values.max(),
    )
    return pa.table([[field] for field in row], schema=_RANGE_SCHEMA)


def _clip_distributed(histograms: DataFrame, n_sigma: float) -> DataFrame:
    """Clip all sensors in parallel. Each sensor's inliers always form a single value interval."""
    value = col("value")
    ranges = _summarize_histograms(histograms).withColumns(
        {"rounds": lit(0), "dropped": lit(0).cast("bigint")}
    )
    checkpointer = IterationCheckpointer("ranges")
    while True:
        ranges = checkpointer.advance(ranges.select(*_RANGE_SCHEMA.names))
        mean = col("mean_value")
        threshold = n_sigma * col("stddev_value")
        max_deviation = greatest(mean - col("range_min"), col("range_max") - mean)
        has_outliers = ((threshold > 0) & (max_deviation > threshold)).eqNullSafe(True)
        if ranges.where(has_outliers).isEmpty():
            return ranges
        inliers = (
            histograms.join(broadcast_if_small(ranges.where(has_outliers)), "sensor_id")
            .where(value.between(col("range_min"), col("range_max")))
            .where(F.abs(value - mean) <= threshold)
            .withColumns(
                {"rounds": col("rounds") + 1, "total": col("kept") + col("dropped")}
            )
        )
        clipped_df = _summarize_histograms(inliers, "rounds", "total")
        clipped_df = clipped_df.withColumn("dropped", col("total") - col("kept")).drop(
            "total"
        )
        ranges = ranges.where(~has_outliers).unionByName(clipped_df)


def _summarize_histograms(histograms: DataFrame, *extra_keys: str) -> DataFrame:
    count, value = col("count"), col("value")
    sum_of_squares = pooled_sum_of_squares(count, value, lit(0.0))
    return histograms.groupBy("sensor_id", *extra_keys).agg(
        F.sum(count).alias("kept"),
        pooled_mean(count, value).alias("mean_value"),
        sample_stddev(F.sum(count), sum_of_squares, F.min(value), F.max(value)).alias(
            "stddev_value"
        ),
        F.min(value).alias("range_min"),
        F.max(value).alias("range_max"),
    )
