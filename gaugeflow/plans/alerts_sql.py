"""DuckDB reference SQL for the queries in ``alerts``."""

from gaugeflow.plans.shared_sql import (
    SENSOR_TIME_WINDOW,
    MESSAGE_ALERTS_CTE,
    READING_ALERTS_CTE,
    READINGS_CTE,
    format_two_decimals,
)

_RANGE_STATE_EXPR = """
    CASE WHEN value < normal_min THEN 'LOW'
         WHEN value > normal_max AND NOT isnan(value) THEN 'HIGH'
         ELSE 'NORMAL' END AS state
"""
_STATES_CTE = f"""{READINGS_CTE},
states AS (
    SELECT *, {_RANGE_STATE_EXPR}, lead(event_time) OVER ({SENSOR_TIME_WINDOW}) AS next_at
    FROM series JOIN threshold_rules USING (sensor_type)
)
"""

READINGS_WITH_RULES = f"""
WITH {READINGS_CTE}
SELECT reading_id, sensor_id, sensor_type, value, normal_min, normal_max, {_RANGE_STATE_EXPR}
FROM readings JOIN threshold_rules USING (sensor_type)
"""

THRESHOLD_ALERTS = (
    f"WITH {READING_ALERTS_CTE} SELECT * EXCLUDE (normal_min, normal_max) FROM alerts"
)

# The expected contents of the alert JSON documents, one column per field.
ALERT_DOCUMENTS = f"""
WITH {MESSAGE_ALERTS_CTE}
SELECT msg_partition, msg_offset, sensor_id AS sensorId, sensor_type AS sensorType, location, value,
       unit, alert_type AS alertType, threshold, "timestamp", '2025-03-17T00:00:00Z' AS detectedAt
FROM alerts
"""

ALERT_MESSAGES = f"""
WITH {READING_ALERTS_CTE}
SELECT reading_id,
       'ALERT[' || alert_type || '] ' || coalesce(sensor_id, 'null') || ': '
       || {format_two_decimals("value")} || ' ' || coalesce(unit, 'null')
       || ' (threshold: ' || {format_two_decimals("threshold")} || ') at ' || coalesce(location, 'null')
       AS message
FROM alerts
WHERE isfinite(value)
"""

ALERT_DAILY_REPORT = f"""
WITH {READING_ALERTS_CTE}
SELECT event_time::DATE AS day, location, sensor_type, alert_type, count(*) AS alerts,
       count(DISTINCT sensor_id) AS sensors,
       if(alert_type = 'LOW', min(value), max(value)) AS worst_value,
       min(event_time) AS first_at, max(event_time) AS last_at
FROM alerts
WHERE isfinite(value) AND event_time IS NOT NULL
GROUP BY day, location, sensor_type, alert_type
"""

ALERT_EPISODES = f"""
WITH {_STATES_CTE},
islands AS (
    SELECT *, row_number() OVER ({SENSOR_TIME_WINDOW})
              - row_number() OVER (PARTITION BY sensor_id, state ORDER BY event_time, reading_id)
              AS island
    FROM states
)
SELECT sensor_id, first(reading_id ORDER BY event_time, reading_id) AS first_reading_id,
       state AS alert_type, min(event_time) AS started_at, max(event_time) AS last_alert_at,
       last(next_at ORDER BY event_time, reading_id) AS ended_at, count(*) AS readings,
       if(state = 'LOW', min(value), max(value)) AS worst_value
FROM islands
WHERE state <> 'NORMAL'
GROUP BY sensor_id, state, island
"""

TOP_ALERTING_SENSORS = f"""
WITH {READINGS_CTE},
sensors AS (
    SELECT location, sensor_id, count(*) AS readings,
           count(*) FILTER (value < normal_min OR value > normal_max) AS alerts
    FROM finite JOIN threshold_rules USING (sensor_type)
    WHERE sensor_id IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY alerts DESC, sensor_id))::INT AS rank,
       sensor_id, readings, alerts, alerts / readings AS alert_rate
FROM sensors
WHERE alerts > 0
QUALIFY rank <= 3
"""

TIME_IN_RANGE = f"""
WITH {_STATES_CTE},
spans AS (
    SELECT sensor_id, state, event_time::DATE AS day, epoch_us(event_time) AS since,
           epoch_us(least(next_at, event_time + INTERVAL 1 HOUR)) AS till,
           epoch_us((day + 1)::TIMESTAMP) AS midnight
    FROM states
    WHERE next_at IS NOT NULL
),
pieces AS (
    SELECT sensor_id, state, day, least(till, midnight) - since AS held FROM spans
    UNION ALL
    SELECT sensor_id, state, day + 1, till - midnight FROM spans
)
SELECT sensor_id, day,
       sum(if(state = 'LOW', held, 0))::BIGINT AS low_us,
       sum(if(state = 'NORMAL', held, 0))::BIGINT AS normal_us,
       sum(if(state = 'HIGH', held, 0))::BIGINT AS high_us,
       normal_us / sum(held) AS in_range_share
FROM pieces
WHERE held > 0
GROUP BY sensor_id, day
"""

THRESHOLD_BACKTEST = f"""
WITH {READINGS_CTE},
variants AS (SELECT *, unnest([-20, -10, 0, 10, 20, 50]) AS widen_pct FROM threshold_rules),
bounds AS (
    SELECT sensor_type, widen_pct,
           normal_min - (normal_max - normal_min) * widen_pct / 100 AS low_bound,
           normal_max + (normal_max - normal_min) * widen_pct / 100 AS high_bound
    FROM variants
)
SELECT sensor_type, widen_pct, low_bound, high_bound, count(value) AS readings,
       count(*) FILTER (value < low_bound) AS low_alerts,
       count(*) FILTER (value > high_bound) AS high_alerts,
       count(DISTINCT sensor_id) FILTER (value < low_bound OR value > high_bound)
       AS alerting_sensors
FROM bounds LEFT JOIN finite USING (sensor_type)
GROUP BY ALL
"""
