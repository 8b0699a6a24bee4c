"""Exponential smoothing over a ``Series``, implemented as a parallel prefix scan.

Each row, and therefore each range of rows, applies an affine transform ``decay * state + inflow``
to the previous state. A hot key's segments are reduced to such transforms in parallel, a scan over
the transforms gives each segment's initial state, and the same scan then runs within each segment.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from gaugeflow.functions.keys import join_null_safe
from gaugeflow.skewsafe.segments import IS_HOT, SEGMENT
from gaugeflow.skewsafe.series import Series, cumulative_frame


def exponential_smoothing(
    series: Series, value_col: str, alpha: float, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exponentially weighted moving average of ``value_col``.

    Each key starts at its first value; later rows get ``alpha * value + (1 - alpha) * previous``.
    """
    if series.has_hot_keys:
        initial_states = broadcast(_compute_initial_states(series, value_col, alpha))
        df = join_null_safe(
            series.segmented, initial_states, series.segment_key, "left"
        )
    else:
        df = series.segmented.withColumn("_entry", lit(None))
    window = series.segment_window()
    initial_state = coalesce("_entry", value_col)
    is_first_row = row_number().over(window) == 1
    scan_exprs = {
        "_decay": when(is_first_row, 0.0).otherwise(1 - alpha),
        "_inflow": alpha * col(value_col)
        + when(is_first_row, (1 - alpha) * initial_state).otherwise(0.0),
        "_least": least(F.min(value_col).over(cumulative_frame(window)), initial_state),
        "_greatest": greatest(
            F.max(value_col).over(cumulative_frame(window)), initial_state
        ),
    }
    scanned = _prefix_scan(
        df.withColumns(scan_exprs).drop("_entry"), [*series.segment_key, *series.order]
    )
    return scanned.select(*series.rows.columns, col("_state").alias(output_col))


def _compute_initial_states(series: Series, value_col: str, alpha: float) -> DataFrame:
    """Compute ``_entry``, the smoothed value preceding each hot-key segment except the first."""
    reverse_window = Window.partitionBy(*series.segment_key).orderBy(
        *map(desc, series.order)
    )
    segments = (
        series.segmented.filter(IS_HOT)
        .withColumn("_age", row_number().over(reverse_window) - 1)
        .groupBy(*series.segment_key)
        .agg(
            F.pow(1 - alpha, count("*")).alias("_decay"),
            F.sum(alpha * F.pow(1 - alpha, "_age") * col(value_col)).alias("_inflow"),
            max_by(value_col, "_age").alias("_first"),
            F.min(value_col).alias("_least"),
            F.max(value_col).alias("_greatest"),
        )
    )
    key_window = Window.partitionBy(*series.keys).orderBy(SEGMENT)
    is_first_segment = row_number().over(key_window) == 1
    decay = col("_decay")
    scan_exprs = {
        "_decay": when(is_first_segment, 0.0).otherwise(decay),
        "_inflow": col("_inflow")
        + when(is_first_segment, decay * col("_first")).otherwise(0.0),
        "_least": F.min("_least").over(key_window),
        "_greatest": F.max("_greatest").over(key_window),
        "_next": lead(SEGMENT).over(key_window),
    }
    final_states = _prefix_scan(segments.withColumns(scan_exprs), series.segment_key)
    return final_states.select(*series.keys, IS_HOT, "_next", "_state").toDF(
        *series.segment_key, "_entry"
    )


def _prefix_scan(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``_state = _decay * previous _state + _inflow`` within each partition, batch by batch.

    Each sequence must be in a single partition and start with a ``_decay`` of 0. The state is
    clamped between ``_least`` and ``_greatest``; a mean can only fall outside these bounds through
    rounding error.
    """
    schema = StructType(list(df.schema)).add("_state", DoubleType())
    scanned = df.sortWithinPartitions(*order_cols).mapInArrow(
        _prefix_scan_batches, schema
    )
    return scanned.withColumn(
        "_state", greatest("_least", least("_greatest", "_state"))
    )


def _prefix_scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous_state = 0.0
    for batch in batches:
        decay, state = (np.array(batch[col_name]) for col_name in ("_decay", "_inflow"))
        state[0] += decay[0] * previous_state
        offset = 1
        while offset < len(state):
            state[offset:] += decay[offset:] * state[:-offset]
            decay[offset:] = decay[offset:] * decay[:-offset]
            offset *= 2
        previous_state = state[-1]
        yield batch.append_column("_state", pa.array(state))
