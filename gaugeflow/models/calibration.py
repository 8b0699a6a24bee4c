"""Joint estimation of each sensor's calibration offset and the true level at its location.

Given the hourly medians m of same-type sensors at one location, the fit minimizes

    sum((m - level[hour] - bias[sensor])^2) + sum(bias^2).

The optimal level is the hourly mean of ``m - bias``. Substituting it gives the linear system

    (hours + 1) * bias - sum over the sensor's hours of mean(bias) = sum over them of (m - mean(m)),

which is solved by conjugate gradients with ``hours + 1`` as the preconditioner. All eigenvalues of
the system are at least 1, so the residual norm bounds the error of each bias.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from gaugeflow.operators.readings import hourly_medians
from gaugeflow.runtime import IterationCheckpointer, materialize
from gaugeflow.skewsafe.groups import split_by_size
from gaugeflow.skewsafe.lookup import skew_safe_join

_GROUP_KEYS = ["location", "sensor_type"]
_SENSOR_KEYS = [*_GROUP_KEYS, "sensor_id"]
_HOUR_KEYS = [*_GROUP_KEYS, "window_start"]
_BIAS_SCHEMA = (
    "location STRING, sensor_type STRING, sensor_id STRING, hours BIGINT, bias DOUBLE"
)


def estimate_sensor_biases(readings: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Estimate ``bias`` to within ``tolerance`` for each sensor with a co-located same-type peer.

    Groups that fit in one task are solved in memory. Larger groups take one Spark job per step.
    """
    small_df, large_df = split_by_size(
        hourly_medians(readings, _SENSOR_KEYS), _GROUP_KEYS
    )
    biases = small_df.groupBy(*_GROUP_KEYS).applyInArrow(
        lambda medians: _solve_in_task(medians, tolerance), _BIAS_SCHEMA
    )
    return (
        biases
        if large_df is None
        else biases.unionByName(_solve_distributed(large_df, tolerance))
    )


def _solve_in_task(medians: pa.Table, tolerance: float) -> pa.Table:
    sensor_idx = _factorize(medians["sensor_id"])
    hour_idx = _factorize(medians["window_start"])
    hours_per_sensor = np.bincount(sensor_idx)
    sensors_per_hour = np.bincount(hour_idx)

    def sum_deviations(values: np.ndarray) -> np.ndarray:
        hourly_means = np.bincount(hour_idx, values) / sensors_per_hour
        return np.bincount(sensor_idx, values - hourly_means[hour_idx])

    residual = sum_deviations(medians["value"].to_numpy())
    bias = np.zeros(len(hours_per_sensor))
    direction = np.zeros(len(hours_per_sensor))
    prev_rho = 1.0
    while np.linalg.norm(residual) > tolerance:
        precond_residual = residual / (hours_per_sensor + 1)
        rho = residual @ precond_residual
        direction = precond_residual + rho / prev_rho * direction
        matvec = direction + sum_deviations(direction[sensor_idx])
        step_size = rho / (direction @ matvec)
        bias += step_size * direction
        residual -= step_size * matvec
        prev_rho = rho
    result = medians.select(_SENSOR_KEYS).take(
        np.unique(sensor_idx, return_index=True)[1]
    )
    result = result.append_column("hours", pa.array(hours_per_sensor)).append_column(
        "bias", pa.array(bias)
    )
    return result if len(hours_per_sensor) > 1 else result.slice(0, 0)


def _factorize(column: pa.ChunkedArray) -> np.ndarray:
    """Encode the column as zero-based integer codes, one per distinct value."""
    return column.combine_chunks().dictionary_encode().indices.to_numpy()


def _solve_distributed(medians: DataFrame, tolerance: float) -> DataFrame:
    """Solve all groups as one block-diagonal system, storing vectors as one row per sensor."""
    bias, residual, direction, matvec = map(
        col, ("bias", "residual", "direction", "response")
    )
    precond_residual = residual / (col("hours") + 1)
    state = _init_solver_state(medians)
    prev_rho = 1.0
    checkpointer = IterationCheckpointer("biases")
    while True:
        squared_norm, rho = state.agg(
            F.sum(residual * residual), F.sum(residual * precond_residual)
        ).first()
        if squared_norm is None or not squared_norm > tolerance**2:
            return state.select(*_SENSOR_KEYS, "hours", "bias")
        state = state.withColumn(
            "direction", precond_residual + rho / prev_rho * direction
        )
        state = checkpointer.advance(_with_matrix_vector_product(state, medians))
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumn("bias", bias + step_size * direction)
        state = state.withColumn("residual", residual - step_size * matvec)
        prev_rho = rho


def _init_solver_state(medians: DataFrame) -> DataFrame:
    """Initialize zero biases and their residuals for groups with at least two sensors."""
    has_peers = (F.min("sensor_id") < F.max("sensor_id")).alias("is_shared")
    peer_groups = medians.groupBy(*_GROUP_KEYS).agg(has_peers).filter("is_shared")
    sensors = skew_safe_join(
        _sum_hourly_deviations(medians, "value"), peer_groups, _GROUP_KEYS, "left_semi"
    )
    initial_state = sensors.withColumns({"bias": lit(0.0), "direction": lit(0.0)})
    return materialize(
        initial_state.withColumnRenamed("off_level", "residual"), "biases"
    )


def _with_matrix_vector_product(state: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``direction``."""
    deviations = _sum_hourly_deviations(
        medians.join(state.select(*_SENSOR_KEYS, "direction"), _SENSOR_KEYS),
        "direction",
    )
    joined_df = state.join(deviations.drop("hours"), _SENSOR_KEYS)
    return joined_df.withColumn("response", col("direction") + col("off_level")).drop(
        "off_level"
    )


def _sum_hourly_deviations(medians: DataFrame, column: str) -> DataFrame:
    """Count each sensor's ``hours`` and sum its deviations from the hourly mean of ``column``."""
    hourly_means = medians.groupBy(*_HOUR_KEYS).agg(avg(column).alias("level"))
    return (
        skew_safe_join(medians, hourly_means, _HOUR_KEYS)
        .groupBy(*_SENSOR_KEYS)
        .agg(
            count("*").alias("hours"),
            F.sum(col(column) - col("level")).alias("off_level"),
        )
    )
