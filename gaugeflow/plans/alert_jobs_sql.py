"""DuckDB reference SQL for the queries in ``alert_jobs``."""

from gaugeflow.plans.shared_sql import MESSAGE_ALERTS_CTE

# Excludes alert IDs and run-specific detection timestamps.
STREAMED_ALERTS = f"""
WITH {MESSAGE_ALERTS_CTE}
SELECT sensor_id, sensor_type, location, value, unit, alert_type, threshold, "timestamp" FROM alerts
"""

ANOMALY_ALERTS_TAIL = f"""
WITH {MESSAGE_ALERTS_CTE}
SELECT msg_partition, msg_offset, sensor_id, value, "timestamp", alert_type, threshold
FROM alerts
WHERE broker_time >= TIMESTAMP '2025-03-12 10:30:00'
"""

STREAM_RULE_UPDATE = f"""
WITH {MESSAGE_ALERTS_CTE}
SELECT msg_partition, msg_offset, sensor_id, sensor_type, value, alert_type, threshold
FROM alerts
WHERE sensor_type <> 'vibration' OR broker_time >= TIMESTAMP '2025-03-13 00:00:00'
"""

SENSOR_FANOUT_JOB = f"""
WITH {MESSAGE_ALERTS_CTE},
hours AS (
    SELECT date_trunc('hour', event_time), sensor_id, sensor_type, location, count(*) AS readings
    FROM decoded
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
counted AS (SELECT sensor_type, count(*) AS n, sum(readings) AS readings FROM hours GROUP BY ALL),
alerted AS (
    SELECT sensor_type, count(*) FILTER (alert_type = 'LOW') AS low, count(*) AS n
    FROM alerts
    GROUP BY ALL
)
SELECT coalesce(counted.sensor_type, alerted.sensor_type) AS sensor_type,
       coalesce(counted.n, 0) AS stats_rows, coalesce(readings, 0)::BIGINT AS readings,
       coalesce(low, 0) AS low_alerts, coalesce(alerted.n - low, 0) AS high_alerts
FROM counted FULL JOIN alerted ON counted.sensor_type = alerted.sensor_type
"""

STREAM_ALERT_SESSIONS = f"""
WITH {MESSAGE_ALERTS_CTE},
gaps AS (
    SELECT *, event_time - INTERVAL 30 MINUTE
              > lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS opens
    FROM alerts
    WHERE event_time IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_time) AS session
    FROM gaps
)
SELECT sensor_id, min(event_time) AS first_alert_at, max(event_time) AS last_alert_at,
       count(*) FILTER (alert_type = 'LOW') AS low_alerts,
       count(*) FILTER (alert_type = 'HIGH') AS high_alerts
FROM sessions
GROUP BY sensor_id, session
"""

STREAM_ALERT_COOLDOWN = f"""
WITH RECURSIVE {MESSAGE_ALERTS_CTE},
numbered AS MATERIALIZED (
    SELECT msg_partition, msg_offset, sensor_id, alert_type, broker_time, value,
           row_number() OVER (
               PARTITION BY sensor_id, alert_type ORDER BY broker_time, msg_partition, msg_offset
           ) AS number
    FROM alerts
),
sent AS (
    SELECT sensor_id, alert_type, broker_time, number, 0::BIGINT AS suppressed_before
    FROM numbered
    WHERE number = 1
    UNION ALL
    SELECT due.sensor_id, due.alert_type, min(due.broker_time), min(due.number),
           min(due.number - sent.number - 1)
    FROM sent JOIN numbered AS due
      ON due.sensor_id = sent.sensor_id AND due.alert_type = sent.alert_type
     AND due.broker_time >= sent.broker_time + INTERVAL 1 HOUR
    GROUP BY due.sensor_id, due.alert_type
)
SELECT numbered.* EXCLUDE (number), suppressed_before
FROM numbered JOIN sent USING (sensor_id, alert_type, number)
"""

STREAM_COINCIDENT_ALERTS = f"""
WITH {MESSAGE_ALERTS_CTE}
SELECT t.location, t.msg_partition AS temp_partition, t.msg_offset AS temp_offset,
       t.event_time AS temp_time, t.value AS temperature,
       h.msg_partition AS humidity_partition, h.msg_offset AS humidity_offset,
       h.event_time AS humidity_time, h.value AS humidity
FROM alerts AS t JOIN alerts AS h
  ON t.location = h.location
 AND h.event_time BETWEEN t.event_time - INTERVAL 10 MINUTE AND t.event_time + INTERVAL 10 MINUTE
WHERE t.sensor_type = 'temperature' AND h.sensor_type = 'humidity'
"""

CONSUMER_GROUP_LAG_JOB = """
WITH arrivals AS (
    SELECT msg_partition, msg_offset,
           make_timestamp(epoch_us(
               max(broker_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
           )) AS arrived_at,
           CASE WHEN arrived_at < TIMESTAMP '2025-03-11 12:00:00' THEN 1
                WHEN arrived_at < TIMESTAMP '2025-03-14 00:00:00' THEN 2
                ELSE 3
           END AS arrived_in
    FROM sensor_messages
),
stages (stage, consumer_group, reads, has_passed) AS (
    VALUES (1, 'stats', [1], 1), (2, 'stats', [], 1), (3, 'stats', [1, 2, 3], 3),
           (1, 'alerts', [], 1), (2, 'alerts', [2], 2), (3, 'alerts', [], 2)
)
SELECT stage, consumer_group, msg_partition,
       count(*) FILTER (list_contains(reads, arrived_in)) AS consumed,
       count(*) FILTER (arrived_in > has_passed) AS lag,
       max(msg_offset + 1) FILTER (arrived_in <= has_passed) AS next_offset,
       max(msg_offset + 1) AS end_offset
FROM arrivals JOIN stages ON arrived_in <= stage
GROUP BY ALL
"""
