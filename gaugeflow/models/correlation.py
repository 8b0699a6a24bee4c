"""Correlation between sensors at the same location.

Each sensor is aggregated into one row with an array of its hourly values. Blocks of these rows are
correlated by matrix multiplication, using only the hours that each pair of sensors has in common.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    isnotnull,
    monotonically_increasing_id,
    size,
    struct,
    unix_seconds,
)

from gaugeflow.operators.readings import hourly_means, hourly_medians
from gaugeflow.runtime import materialize
from gaugeflow.skewsafe.components import connected_components, find_component_roots
from gaugeflow.skewsafe.lookup import skew_safe_join
from gaugeflow.skewsafe.tiles import map_tiles

_PAIR_SCHEMA = "location STRING, sensor_a STRING, sensor_b STRING, common_hours BIGINT, correlation DOUBLE"
_LINKED_NODE_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


def pairwise_correlation(
    readings: DataFrame, min_hours: int = 24, min_span: float = 1e-9
) -> DataFrame:
    """Compute the Pearson correlation of hourly means for each pair of sensors at a location.

    Pairs need at least ``min_hours`` hours in common. The correlation is null if the range of
    either sensor's means over those hours is below ``min_span``.
    """

    def correlate_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, common_hours, correlation = _correlate(left, right, min_hours, min_span)
        return pa.table(
            {
                "location": left["location"].take(a),
                "sensor_a": left["sensor_id"].take(a),
                "sensor_b": right["sensor_id"].take(b),
                "common_hours": common_hours,
                "correlation": pa.array(correlation, mask=np.isnan(correlation)),
            }
        )

    means = hourly_means(
        readings.filter(isnotnull("sensor_type")), ["location", "sensor_id"]
    )
    sensors = materialize(
        _build_sensor_arrays(means, ["location", "sensor_id"]), "hourly-series"
    )
    return _compare_sensors(
        sensors, ["location"], min_hours, correlate_tile, _PAIR_SCHEMA
    )


def find_redundant_groups(
    readings: DataFrame, min_hours: int = 24, min_correlation: float = 0.8
) -> DataFrame:
    """Find connected components of highly correlated sensors with the same location and type.

    Instead of emitting every edge, each tile emits one row per linked sensor, with its degree and
    component root within that tile.
    """

    def find_tile_components(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, _, correlation = _correlate(left, right, min_hours, min_span=0.0)
        is_edge = correlation >= min_correlation
        endpoints = [
            left["node"].to_numpy()[a[is_edge]],
            right["node"].to_numpy()[b[is_edge]],
        ]
        nodes, node_indices, degrees = np.unique(
            np.concatenate(endpoints), return_inverse=True, return_counts=True
        )
        roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
        return pa.table({"node": nodes, "root": nodes[roots], "links": degrees})

    group_keys = ["location", "sensor_type"]
    sensor_keys = [*group_keys, "sensor_id"]
    series = _build_sensor_arrays(hourly_medians(readings, sensor_keys), sensor_keys)
    # Materialize the nondeterministic node ids so that all downstream steps see the same values.
    sensors = materialize(
        series.withColumn("node", monotonically_increasing_id()), "sensors"
    )
    linked = materialize(
        _compare_sensors(
            sensors, group_keys, min_hours, find_tile_components, _LINKED_NODE_SCHEMA
        ),
        "links",
    )
    members = (
        sensors.select(*sensor_keys, "node")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(
            connected_components(linked.select("node", "root").toDF("a", "b")),
            "node",
            "left",
        )
        .withColumn("component", coalesce("component", "node"))
        .fillna({"links": 0})
    )
    groups = members.groupBy("component").agg(
        F.min("sensor_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, ["component"]).select(
        *sensor_keys, "group_id", "group_size", "links"
    )


def _build_sensor_arrays(hourly: DataFrame, sensor_keys: Sequence[str]) -> DataFrame:
    """Collect each sensor's ``hours`` and ``values`` into arrays, one entry per calendar hour."""
    points = collect_list(struct(unix_seconds("window_start").alias("hour"), "value"))
    return hourly.groupBy(*sensor_keys).agg(
        points["hour"].alias("hours"), points["value"].alias("values")
    )


def _compare_sensors(
    sensors: DataFrame,
    group_keys: Sequence[str],
    min_hours: int,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles of sensors, skipping sensors with too few hours to form a pair."""
    num_hours = size("hours")
    eligible = sensors.filter(num_hours >= min_hours)
    return map_tiles(
        eligible, group_keys, "sensor_id", compare, schema, member_bytes=16 * num_hours
    )


def _correlate(
    left: pa.Table, right: pa.Table, min_hours: int, min_span: float
) -> tuple[np.ndarray, ...]:
    """Correlate the sensor pairs that have at least ``min_hours`` hours in common.

    Return the left and right row indices, the common hour counts and the correlations (NaN if
    either series is constant or its range is below ``min_span``).
    """
    x, y = _align_by_hour(left, right)
    has_x, has_y = (np.isfinite(side).astype(float) for side in (x, y))
    dx, dy = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (x, y)
    )
    common_hours = has_x @ has_y.T
    is_ordered = left["rank"].to_numpy()[:, None] < right["rank"].to_numpy()
    a, b = np.nonzero(is_ordered & (common_hours >= min_hours))

    n = common_hours[a, b]
    sum_x = (dx @ has_y.T)[a, b]
    sum_y = (has_x @ dy.T)[a, b]
    sum_sq_x = (dx**2 @ has_y.T)[a, b]
    sum_sq_y = (has_x @ (dy**2).T)[a, b]
    sq_dev_x = sum_sq_x - sum_x**2 / n
    sq_dev_y = sum_sq_y - sum_y**2 / n
    # Nearly constant series cause catastrophic cancellation above, so recompute them in two passes.
    is_stable = (
        np.minimum(sq_dev_x - 1e-4 * sum_sq_x, sq_dev_y - 1e-4 * sum_sq_y)
        > n * min_span**2
    )
    scale = np.sqrt(np.where(is_stable, sq_dev_x * sq_dev_y, np.nan))
    correlation = ((dx @ dy.T)[a, b] - sum_x * sum_y / n) / scale
    for row in np.unique(a[~is_stable]):
        unstable_idx = np.flatnonzero(~is_stable & (a == row))
        correlation[unstable_idx] = _correlate_in_two_passes(
            x[row], y[b[unstable_idx]], min_span
        )
    return a, b, n.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def _align_by_hour(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert the blocks to aligned sensor-by-hour matrices, with NaN for missing hours."""
    hours = [pc.list_flatten(block["hours"]).to_numpy() for block in blocks]
    all_hours = np.unique(np.concatenate(hours))
    matrices = []
    for block, block_hours in zip(blocks, hours, strict=True):
        matrix = np.full((block.num_rows, len(all_hours)), np.nan)
        rows = np.repeat(
            np.arange(block.num_rows), pc.list_value_length(block["hours"]).to_numpy()
        )
        columns = np.searchsorted(all_hours, block_hours)
        matrix[rows, columns] = pc.list_flatten(block["values"]).to_numpy()
        matrices.append(matrix)
    return matrices


def _correlate_in_two_passes(
    series: np.ndarray, others: np.ndarray, min_span: float
) -> np.ndarray:
    is_common = np.isfinite(series) & np.isfinite(others)
    x, y = (np.where(is_common, side, np.nan) for side in (series, others))
    span = np.minimum(
        *(np.nanmax(side, axis=1) - np.nanmin(side, axis=1) for side in (x, y))
    )
    dx, dy = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (x, y)
    )
    scale = np.sqrt((dx**2).sum(axis=1) * (dy**2).sum(axis=1))
    return (dx * dy).sum(axis=1) / np.where(
        (span > 0) & (span >= min_span), scale, np.nan
    )
