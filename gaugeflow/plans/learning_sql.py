"""DuckDB SQL equivalents of the queries in ``learning`` that can be expressed in SQL."""

from gaugeflow.plans.shared_sql import MESSAGES_CTE, READINGS_CTE

# The forecast's output rows with actuals and baselines, but without the predicted values.
FORECAST_ACTUALS = f"""
WITH {READINGS_CTE},
means AS (
    SELECT sensor_id, date_trunc('hour', event_time) AS window_start, avg(value) AS actual
    FROM series
    GROUP BY ALL
),
trained AS (
    SELECT sensor_id, avg(actual) AS baseline
    FROM means
    WHERE window_start < TIMESTAMP '2025-03-08'
    GROUP BY sensor_id
    HAVING count(*) >= 48
),
ahead AS (
    SELECT *, TIMESTAMP '2025-03-08' + to_hours(unnest(range(24))) AS window_start FROM trained
)
SELECT sensor_id, window_start, actual, baseline
FROM ahead LEFT JOIN means USING (sensor_id, window_start)
"""

STREAM_BASELINE_SCORES = f"""
WITH {READINGS_CTE}, {MESSAGES_CTE},
baselines AS (
    SELECT sensor_id, hour(event_time) // 3 AS slot,
           avg(value) AS baseline_mean, stddev_samp(value) AS baseline_stddev
    FROM series
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(value) < max(value)
)
SELECT msg_partition, msg_offset, sensor_id, event_time, value, baseline_mean, baseline_stddev,
       (value - baseline_mean) / baseline_stddev AS z_score
FROM (SELECT *, hour(event_time) // 3 AS slot FROM usable) JOIN baselines USING (sensor_id, slot)
WHERE abs(z_score) > 4
"""
