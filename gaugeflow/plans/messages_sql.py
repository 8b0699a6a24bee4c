"""DuckDB SQL equivalents of the queries in ``messages``."""

from gaugeflow.plans.shared_sql import MESSAGES_CTE, READINGS_CTE, format_two_decimals

DECODE_READINGS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, broker_time, sensor_id, sensor_type, location, value, unit,
       "timestamp", event_time
FROM decoded
"""

VALIDATE_READINGS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, sensor_id, sensor_type, location, value, unit, "timestamp",
       reject_reason
FROM valid
UNION ALL BY NAME
SELECT msg_partition, msg_offset, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

REPAIR_REJECTED_MESSAGES = rf"""
WITH {MESSAGES_CTE},
rejected AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM judged
    ANTI JOIN usable USING (msg_partition, msg_offset)
),
repaired AS (
    SELECT msg_partition, msg_offset,
           coalesce(m.sensor_id, decode(msg_key)) AS sensor_id,
           coalesce(m.sensor_type, r.sensor_type) AS sensor_type,
           coalesce(m.location, r.location) AS location,
           CASE WHEN regexp_replace(value_text, '^[\d.+-]+ ', '') = coalesce(m.unit, r.unit)
                THEN try_cast(split_part(value_text, ' ', 1) AS DOUBLE) ELSE m.value END AS value,
           coalesce(m.unit, r.unit) AS unit,
           CASE WHEN regexp_full_match("timestamp", '\d{{13}}')
                THEN epoch_ms("timestamp"::BIGINT) ELSE m.event_time END AS event_time,
           concat_ws(',', if(m.sensor_id IS NULL, 'sensor_id', NULL),
                     if(m.sensor_type IS NULL, 'sensor_type', NULL),
                     if(m.location IS NULL, 'location', NULL), if(m.value IS NULL, 'value', NULL),
                     if(m.unit IS NULL, 'unit', NULL), if(m.event_time IS NULL, 'event_time', NULL))
           AS corrections
    FROM rejected AS m
    LEFT JOIN sensor_registry AS r ON r.sensor_id = coalesce(m.sensor_id, decode(msg_key))
)
SELECT * FROM repaired WHERE COLUMNS(*) IS NOT NULL
"""

NORMALIZE_READINGS = f"""
WITH {READINGS_CTE},
flagged AS (
    SELECT *, unit = 'fahrenheit' AS is_fahrenheit,
           NOT isfinite(value) OR value IN (-999, 6553.5) AS is_error
    FROM readings
)
SELECT reading_id, sensor_id, lower(trim(sensor_type)) AS sensor_type, location,
       CASE WHEN is_error THEN NULL WHEN is_fahrenheit THEN (value - 32) * 5 / 9 ELSE value END
       AS value,
       if(is_fahrenheit, 'celsius', unit) AS unit, event_time,
       concat_ws(',', if(sensor_type <> lower(trim(sensor_type)), 'sensor_type', NULL),
                 if(is_error OR (is_fahrenheit AND value <> -40), 'value', NULL),
                 if(is_fahrenheit, 'unit', NULL)) AS corrections
FROM flagged
"""

# Omits the payload because its JSON whitespace and escaping are unspecified.
PUBLISH_READINGS = """
WITH hundredths AS (
    SELECT *, try_cast(value::VARCHAR AS DECIMAL(34, 18)) * 100 AS exact FROM sensor_readings
)
SELECT 'sensor-raw' AS topic, nullif(sensor_id, '') AS msg_key, sensor_id, sensor_type, location,
       CASE WHEN exact - floor(exact) = 0.5 THEN floor(exact) + abs(floor(exact) % 2)
            ELSE round(exact) END::BIGINT / 100 AS value,
       unit,
       strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS "timestamp"
FROM hundredths
"""

READING_MESSAGES = f"""
WITH {READINGS_CTE}
SELECT reading_id,
       'SensorReading{{sensorId=''' || coalesce(sensor_id, 'null')
       || ''', type=''' || coalesce(sensor_type, 'null')
       || ''', value=' || CASE WHEN value IS NULL THEN 'null'
                               WHEN isnan(value) THEN 'NaN'
                               WHEN isinf(value) THEN if(value < 0, '-', '') || 'Infinity'
                               ELSE {format_two_decimals("value")} END
       || ', location=''' || coalesce(location, 'null') || '''}}' AS message
FROM readings
"""

MESSAGE_QUALITY_REPORT = f"""
WITH {MESSAGES_CTE}
SELECT broker_time::DATE AS day, decode(msg_key) AS sender, count(*) AS messages,
       count(*) FILTER (reject_reason IS NULL) AS valid,
       count(*) FILTER (reject_reason = 'malformed_json') AS malformed,
       count(*) FILTER (reject_reason = 'missing_field') AS missing_field,
       count(*) FILTER (reject_reason = 'bad_value') AS bad_value,
       count(payload) - count(DISTINCT payload) AS resent,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM judged
GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT = """
WITH neighbours AS (
    SELECT *,
           msg_offset - lag(msg_offset) OVER by_offset - 1 AS skipped,
           broker_time < lag(broker_time) OVER by_offset AS is_reversal,
           count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM sensor_messages
    WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS holes,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (is_reversal) AS time_reversals,
       count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS top_key_messages
FROM neighbours
GROUP BY ALL
"""

MESSAGE_LATENESS = f"""
WITH {MESSAGES_CTE},
lags AS (
    SELECT sensor_id, epoch_us(broker_time) - epoch_us(event_time) AS lag,
           event_time < max(event_time) OVER (
               PARTITION BY sensor_id ORDER BY epoch_us(broker_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS is_overtaken
    FROM decoded
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT sensor_id, count(*) AS messages, min(lag) AS min_lag_us,
       list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS median_lag_us,
       list_sort(list(lag))[(count(*) * 95 + 99) // 100] AS p95_lag_us,
       max(lag) AS max_lag_us,
       count(*) FILTER (lag > 3600000000) AS over_one_hour,
       count(*) FILTER (is_overtaken) AS out_of_order
FROM lags
GROUP BY sensor_id
"""

# The exact counts that the sketches estimate.
ACTIVE_SENSORS = """
WITH keyed AS (
    SELECT msg_key, make_timestamp(epoch_us(broker_time)) AS received
    FROM sensor_messages
    WHERE msg_key IS NOT NULL
),
periods AS (
    SELECT 'hour' AS level, date_trunc('hour', received) AS period_start, msg_key FROM keyed
    UNION ALL SELECT 'day', date_trunc('day', received), msg_key FROM keyed
    UNION ALL SELECT 'total', NULL, msg_key FROM keyed
)
SELECT level, period_start, count(*) AS messages, count(DISTINCT msg_key) AS active_sensors
FROM periods
GROUP BY ALL
"""

APPROX_HEAVY_SENDERS = """
SELECT decode(msg_key) AS sender, count(*) AS estimated_messages,
       (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM sensor_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY estimated_messages * 50 >= total_messages
"""
