"""DuckDB SQL equivalents of the ``stats_tables`` queries."""

from gaugeflow.plans.shared_sql import (
    LOADS_CTE,
    READINGS_CTE,
    STATS_KEY,
    STORED_STATS_CTE,
    stats_key_join_condition,
)

STATS_TABLE_LIFECYCLE = f"""
WITH {STORED_STATS_CTE}
SELECT window_start::DATE AS window_date, sensor_type, count(*) AS row_count,
       sum(reading_count)::BIGINT AS readings,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM stored
GROUP BY ALL
"""

STATS_UPSERT_TABLE = f"""
WITH {STORED_STATS_CTE}, {LOADS_CTE}
SELECT * FROM stored ANTI JOIN loads ON {stats_key_join_condition("stored", "loads")}
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id, unit)
FROM loads
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY {STATS_KEY})
"""

STATS_MERGE_REPLACE = f"""
WITH {STORED_STATS_CTE}, {LOADS_CTE},
newest AS (
    SELECT * EXCLUDE (batch_id, unit)
    FROM loads
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY {STATS_KEY})
)
SELECT * FROM stored ANTI JOIN newest USING ({STATS_KEY})
UNION ALL BY NAME
SELECT newest.* FROM newest LEFT JOIN stored USING ({STATS_KEY})
"""

STATS_APPEND_EVOLVE = (
    f"WITH {LOADS_CTE} SELECT *, window_start::DATE AS window_date FROM loads"
)

STATS_TABLE_COMPACTION = f"""
WITH {STORED_STATS_CTE}
SELECT *
FROM stored
WHERE window_start >= TIMESTAMP '2025-03-08 12:00:00'
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY {STATS_KEY})
"""

STATS_LOAD_HISTORY = f"""
WITH {LOADS_CTE},
first_loads AS (SELECT min(batch_id) AS first_load FROM loads GROUP BY {STATS_KEY})
SELECT batch_id, count(*) AS rows_written, sum(reading_count)::BIGINT AS readings,
       min(window_start) AS first_window, max(window_start) AS last_window,
       max(processed_at) AS loaded_at,
       (SELECT count(*) FROM first_loads WHERE first_load = batch_id) AS new_keys,
       (SELECT count(*) FROM first_loads WHERE first_load <= batch_id) AS total_keys
FROM loads
GROUP BY batch_id
"""

STATS_AS_OF = f"""
WITH {LOADS_CTE}
SELECT * EXCLUDE (batch_id, unit), batch_id, count(*) OVER same_key AS versions,
       (sum(reading_count) OVER same_key)::BIGINT AS accumulated_count
FROM loads
WHERE processed_at <= TIMESTAMP '2025-03-10 12:30:00'
WINDOW same_key AS (PARTITION BY {STATS_KEY})
QUALIFY batch_id = max(batch_id) OVER same_key
"""

STATS_CHANGES_BETWEEN_LOADS = f"""
WITH {LOADS_CTE},
versions AS (
    SELECT *, struct_pack(avg_value, min_value, max_value, stddev_value, reading_count) AS figures
    FROM loads
),
compared AS (
    SELECT *, lag(figures) OVER (PARTITION BY {STATS_KEY} ORDER BY batch_id) AS earlier
    FROM versions
)
SELECT batch_id, {STATS_KEY}, if(earlier IS NULL, 'insert', 'update') AS change_type,
       earlier.avg_value AS old_avg, avg_value AS new_avg,
       earlier.reading_count AS old_count, reading_count AS new_count
FROM compared
WHERE earlier IS DISTINCT FROM figures
"""

STATS_FOR_TYPE = f"""
WITH {STORED_STATS_CTE}
SELECT window_start, sensor_type, location, avg_value, min_value, max_value, reading_count
FROM stored
WHERE sensor_type = 'temperature'
ORDER BY window_start DESC
"""

LATEST_STATS = f"""
WITH {STORED_STATS_CTE}
SELECT *
FROM stored
ORDER BY window_start DESC, sensor_id NULLS FIRST, sensor_type NULLS FIRST, location NULLS FIRST,
         processed_at DESC
LIMIT 10
"""

STATS_DAILY_ROLLUP = f"""
WITH {STORED_STATS_CTE},
dated AS (
    SELECT *, window_start::DATE AS day,
           CASE WHEN isfinite(avg_value) AND isfinite(min_value) AND isfinite(max_value)
                THEN reading_count END AS n,
           CASE WHEN isfinite(stddev_value) THEN stddev_value ELSE 0 END AS s
    FROM stored
),
centred AS (
    SELECT *, sum(n * avg_value) OVER same_day / sum(n) OVER same_day AS mean
    FROM dated
    WINDOW same_day AS (PARTITION BY day, sensor_id, sensor_type, location)
),
days AS (
    SELECT day, sensor_id, sensor_type, location, count(DISTINCT window_start) AS hours,
           sum(reading_count)::BIGINT AS reading_count, any_value(mean) AS avg_value,
           min(min_value) FILTER (n > 0) AS min_value, max(max_value) FILTER (n > 0) AS max_value,
           sum(n) AS weight, sum((n - 1) * s * s + n * (centred.avg_value - mean) ** 2) AS squares
    FROM centred
    GROUP BY day, sensor_id, sensor_type, location
)
SELECT * EXCLUDE (weight, squares),
       CASE WHEN weight > 1 THEN if(min_value = max_value, 0, sqrt(squares / (weight - 1))) END
       AS stddev_value
FROM days
"""

STATS_MISSING_HOURS = f"""
WITH {STORED_STATS_CTE}
SELECT sensor_id, window_start + INTERVAL 1 HOUR AS missing_from,
       lead(window_start) OVER (PARTITION BY sensor_id ORDER BY window_start) AS missing_until,
       date_sub('hour', missing_from, missing_until) AS hours
FROM stored
WHERE sensor_id IS NOT NULL
QUALIFY hours > 0
"""

CATALOG_TABLE_UPKEEP_JOB = f"""
WITH {STORED_STATS_CTE}, {READINGS_CTE},
hours AS (
    SELECT date_trunc('hour', event_time) AS window_start, sensor_id, sensor_type, location,
           count(*) AS reading_count
    FROM readings
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
filled AS (
    SELECT * FROM stored ANTI JOIN hours ON {stats_key_join_condition("stored", "hours")}
    UNION ALL BY NAME
    SELECT * FROM hours
),
staged AS (
    SELECT 'show' AS stage, * FROM stored
    UNION ALL BY NAME
    SELECT 'backfill' AS stage, * FROM filled
    UNION ALL BY NAME
    SELECT 'compact' AS stage, * FROM filled
    QUALIFY row_number() OVER (PARTITION BY {STATS_KEY} ORDER BY processed_at DESC) = 1
)
SELECT stage, count(*) AS row_count, count(DISTINCT ({STATS_KEY})) AS distinct_keys,
       sum(reading_count)::BIGINT AS readings,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM staged
GROUP BY stage
UNION ALL
SELECT 'purge', 0, 0, 0, NULL, NULL
"""
