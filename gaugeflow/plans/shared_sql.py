"""Common table expressions shared by the DuckDB queries.

All timestamps are timezone-naive UTC, so results do not depend on the connection's time zone.
"""

# Defines `messages`, `fields`, `decoded` (lenient), `judged` (adds the reject reason),
# `valid` (strict) and `usable` (valid with a non-null event time).
MESSAGES_CTE = r"""
messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
           try(decode(payload)) AS body
    FROM sensor_messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM messages
),
fields AS (
    SELECT topic, msg_partition, msg_offset, broker_time, msg_key, payload,
           object IS NOT NULL AS is_object,
           object ->> 'sensor_id' AS sensor_id,
           object ->> 'sensor_type' AS sensor_type,
           object ->> 'location' AS location,
           object ->> 'value' AS value_text,
           json_type(object, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           object ->> 'unit' AS unit,
           object ->> 'timestamp' AS "timestamp"
    FROM objects
),
decoded AS (
    SELECT *,
           CASE WHEN is_number THEN try_cast(value_text AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast("timestamp" AS TIMESTAMP)
                WHEN regexp_full_match("timestamp", '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast("timestamp" AS TIMESTAMPTZ)))
           END AS event_time
    FROM fields
),
judged AS (
    SELECT * REPLACE (try_cast(value_text AS DOUBLE) AS value),
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN sensor_id || sensor_type || location || value_text || unit || "timestamp"
                     IS NULL THEN 'missing_field'
                WHEN NOT regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     OR isfinite(try_cast(value_text AS DOUBLE)) IS NOT TRUE THEN 'bad_value'
           END AS reject_reason
    FROM decoded
),
valid AS (SELECT * FROM judged WHERE reject_reason IS NULL),
usable AS (SELECT * FROM valid WHERE event_time IS NOT NULL)
"""

_THRESHOLD_BREACH_COLUMNS = """
       CASE WHEN value < normal_min THEN 'LOW' ELSE 'HIGH' END AS alert_type,
       CASE WHEN value < normal_min THEN normal_min ELSE normal_max END AS threshold
"""

# Adds `alerts`, the valid messages that are out of range.
MESSAGE_ALERTS_CTE = f"""{MESSAGES_CTE},
alerts AS (
    SELECT *, {_THRESHOLD_BREACH_COLUMNS}
    FROM valid JOIN threshold_rules USING (sensor_type)
    WHERE value < normal_min OR value > normal_max
)
"""

# Defines `readings` (deduplicated), `finite`, `series` (non-null sensor ID and event time) and
# `placed` (also non-null sensor type and location).
READINGS_CTE = """
readings AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
    FROM sensor_readings
),
finite AS (SELECT * FROM readings WHERE isfinite(value)),
series AS (SELECT * FROM finite WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
placed AS (SELECT * FROM series WHERE sensor_type IS NOT NULL AND location IS NOT NULL)
"""

# Adds `alerts`, the readings that are out of range, including infinite values.
READING_ALERTS_CTE = f"""{READINGS_CTE},
alerts AS (
    SELECT *, {_THRESHOLD_BREACH_COLUMNS}
    FROM readings JOIN threshold_rules USING (sensor_type)
    WHERE NOT isnan(value) AND (value < normal_min OR value > normal_max)
)
"""

_UTC_WINDOW_COLUMNS = """
    make_timestamp(epoch_us(window_start)) AS window_start,
    make_timestamp(epoch_us(window_end)) AS window_end,
    make_timestamp(epoch_us(processed_at)) AS processed_at
"""
STORED_STATS_CTE = (
    f"stored AS (SELECT * REPLACE ({_UTC_WINDOW_COLUMNS}) FROM stored_stats)"
)
LOADS_CTE = f"loads AS (SELECT * REPLACE ({_UTC_WINDOW_COLUMNS}) FROM stats_batches)"

STATS_KEY = "window_start, sensor_id, sensor_type, location"
SENSOR_TIME_WINDOW = "PARTITION BY sensor_id ORDER BY event_time, reading_id"


def lower_median(column: str) -> str:
    """Return SQL for the median of ``column``, using the lower middle value for even counts."""
    return f"list_sort(list({column}))[(count({column}) + 1) // 2]"


def format_two_decimals(column: str) -> str:
    """Return SQL that formats a finite ``column`` to two decimal places.

    Values are rounded half up from their shortest decimal representation.
    """
    return f"round({column}::VARCHAR::DECIMAL(38, 18), 2)::VARCHAR"


def stats_key_join_condition(left: str, right: str) -> str:
    """Return a null-safe join condition on the statistics key columns."""
    key_columns = STATS_KEY.split(", ")
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in key_columns
    )
