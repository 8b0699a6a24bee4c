"""DuckDB SQL equivalents of the queries in ``sensors``."""

from gaugeflow.plans.shared_sql import SENSOR_TIME_WINDOW, MESSAGES_CTE, READINGS_CTE


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM readings
        WHERE readings.sensor_id = counted.sensor_id AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )"""


SENSOR_REGISTRY_AUDIT = f"""
WITH {READINGS_CTE},
counted AS (SELECT sensor_id, count(*) AS n FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL),
reported AS (
    SELECT *, {_mode_sql("sensor_type")} AS reported_type,
           {_mode_sql("location")} AS reported_location,
           {_mode_sql("unit")} AS reported_unit
    FROM counted
)
SELECT sensor_id, coalesce(n, 0) AS readings, reported_type, reported_location, reported_unit,
       CASE WHEN sensor_registry.sensor_id IS NULL THEN 'unregistered'
            WHEN n IS NULL THEN 'silent'
            WHEN reported_type <> sensor_type OR reported_location <> location
                 OR reported_unit <> unit THEN 'mismatch'
            ELSE 'ok' END AS status
FROM reported FULL JOIN sensor_registry USING (sensor_id)
"""

SENSOR_OUTAGES = f"""
WITH {READINGS_CTE},
pauses AS (
    SELECT sensor_id, lag(event_time) OVER ({SENSOR_TIME_WINDOW}) AS outage_start,
           event_time AS outage_end, if(interval_s > 0, interval_s, 3600) AS interval_s
    FROM readings LEFT JOIN sensor_registry USING (sensor_id)
    WHERE sensor_id IS NOT NULL AND year(event_time) >= 2000
),
lengths AS (
    SELECT *, epoch_us(outage_end) - epoch_us(outage_start) AS pause,
           interval_s::HUGEINT * 1000000 AS planned
    FROM pauses
)
SELECT * EXCLUDE (pause, planned), (pause // planned - 1)::BIGINT AS missed_readings
FROM lengths
WHERE pause > 3 * planned
"""

STUCK_SENSORS = f"""
WITH {READINGS_CTE},
islands AS (
    SELECT *, row_number() OVER ({SENSOR_TIME_WINDOW})
              - row_number() OVER (PARTITION BY sensor_id, value ORDER BY event_time, reading_id)
              AS island
    FROM series
)
SELECT sensor_id, first(reading_id ORDER BY event_time, reading_id) AS first_reading_id,
       min(event_time) AS stuck_from, max(event_time) AS stuck_to, value, count(*) AS readings
FROM islands
GROUP BY sensor_id, value, island
HAVING count(*) >= 6
"""

SENSOR_TRENDS = f"""
WITH {READINGS_CTE},
points AS (
    SELECT sensor_id, value,
           (epoch_us(event_time) - max(epoch_us(event_time)) OVER (PARTITION BY sensor_id))
           / 86400e6 AS days
    FROM series
    WHERE year(event_time) >= 2000
),
fits AS (
    SELECT sensor_id, count(*) AS readings, regr_slope(value, days) AS slope_per_day,
           regr_intercept(value, days) AS fitted_last
    FROM points
    GROUP BY sensor_id
    HAVING count(*) >= 10 AND min(days) < 0
)
SELECT sensor_id, readings, slope_per_day, fitted_last,
       fitted_last + 7 * slope_per_day AS projected_week,
       sqrt(sum((value - fitted_last - slope_per_day * days) ** 2) / (readings - 2))
       AS residual_stddev
FROM fits JOIN points USING (sensor_id)
GROUP BY sensor_id, readings, slope_per_day, fitted_last
"""

ROLLING_SPIKES = f"""
WITH {READINGS_CTE},
baselines AS (
    SELECT reading_id, sensor_id, event_time, value,
           avg(value) OVER recent AS baseline_mean,
           stddev_samp(value) OVER recent AS baseline_stddev
    FROM series
    WINDOW recent AS ({SENSOR_TIME_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 20 AND min(value) OVER recent < max(value) OVER recent
)
SELECT *, (value - baseline_mean) / baseline_stddev AS z_score FROM baselines WHERE abs(z_score) > 4
"""

RESAMPLE_READINGS = f"""
WITH {READINGS_CTE},
points AS (
    SELECT sensor_id, epoch_us(event_time) AS t, arg_max(value, reading_id) AS value
    FROM series
    GROUP BY ALL
),
gaps AS (
    SELECT *, lead(t) OVER along AS next_t, lead(value) OVER along AS next_value
    FROM points
    WINDOW along AS (PARTITION BY sensor_id ORDER BY t)
    QUALIFY next_t - t <= 7200e6
),
inside AS (
    SELECT *, unnest(range((floor(t / 900e6)::BIGINT + 1) * 900000000, next_t, 900000000)) AS grid
    FROM gaps
)
SELECT sensor_id, make_timestamp(t) AS grid_time, value, false AS interpolated
FROM points
WHERE t % 900000000 = 0
UNION ALL
SELECT sensor_id, make_timestamp(grid),
       value + (next_value - value) * (grid - t) / (next_t - t), true
FROM inside
"""

CHART_DOWNSAMPLE = f"""
WITH {READINGS_CTE},
bucketed AS (SELECT *, time_bucket(INTERVAL 6 HOUR, event_time) AS bucket_start FROM series)
SELECT reading_id, sensor_id, bucket_start, event_time, value,
       row_number() OVER (bucket ORDER BY event_time, reading_id) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY event_time DESC, reading_id DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY value, event_time, reading_id) = 1 AS is_min,
       row_number() OVER (bucket ORDER BY value DESC, event_time, reading_id) = 1 AS is_max
FROM bucketed
WINDOW bucket AS (PARTITION BY sensor_id, bucket_start)
QUALIFY is_first OR is_last OR is_min OR is_max
"""

CUSUM_DRIFT_ALARMS = f"""
WITH RECURSIVE {READINGS_CTE},
means AS (
    SELECT sensor_id, date_trunc('hour', event_time) AS window_start, avg(value) AS mean
    FROM series
    GROUP BY ALL
),
scores AS MATERIALIZED (
    SELECT *, (mean - avg(mean) OVER sensor) / stddev_samp(mean) OVER sensor AS z,
           row_number() OVER (sensor ORDER BY window_start) AS step
    FROM means
    WINDOW sensor AS (PARTITION BY sensor_id)
    QUALIFY count(*) OVER sensor >= 24 AND max(mean) OVER sensor - min(mean) OVER sensor >= 1e-9
),
chart AS (
    SELECT sensor_id, 0::BIGINT AS step, window_start, 0::DOUBLE AS up, 0::DOUBLE AS down
    FROM scores
    WHERE scores.step = 1
    UNION ALL
    SELECT scores.sensor_id, scores.step, scores.window_start,
           greatest(0, if(greatest(up, down) > 5, 0, up) + z - 0.5),
           greatest(0, if(greatest(up, down) > 5, 0, down) - z - 0.5)
    FROM chart JOIN scores ON scores.sensor_id = chart.sensor_id AND scores.step = chart.step + 1
)
SELECT sensor_id, window_start, if(up > 5, 'UP', 'DOWN') AS direction, greatest(up, down) AS score
FROM chart
WHERE score > 5
"""

STREAM_DEDUP_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT DISTINCT sensor_id, sensor_type, location, value, unit, event_time FROM usable
"""

STREAM_LATEST_READING = f"""
WITH {MESSAGES_CTE}
SELECT sensor_id, sensor_type, location, value, unit, event_time,
       CASE WHEN normal_min IS NULL THEN 'NO_RULE' WHEN value < normal_min THEN 'LOW'
            WHEN value > normal_max THEN 'HIGH' ELSE 'NORMAL' END AS state,
       count(*) OVER sensor AS messages
FROM usable LEFT JOIN threshold_rules USING (sensor_type)
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (sensor ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""

STREAM_SILENT_SENSORS = """
WITH signs AS (
    SELECT DISTINCT decode(msg_key) AS sensor_id, make_timestamp(epoch_us(broker_time)) AS seen
    FROM sensor_messages
)
SELECT sensor_id, seen AS silent_since,
       lead(seen) OVER (PARTITION BY sensor_id ORDER BY seen) AS resumed_at
FROM signs
QUALIFY sensor_id IS NOT NULL AND coalesce(resumed_at, max(seen) OVER ()) > seen + INTERVAL 2 HOUR
"""
