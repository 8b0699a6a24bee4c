"""DuckDB SQL equivalents of the ``stats_jobs`` queries, excluding the run's ``processed_at``."""

from gaugeflow.plans.shared_sql import (
    MESSAGES_CTE,
    READINGS_CTE,
    STATS_KEY,
    STORED_STATS_CTE,
    stats_key_join_condition,
)

_STATS_AGGREGATES = """
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
    stddev_samp(value) AS stddev_value, count(*) AS reading_count
"""
_HOURLY_STATS_COLUMNS = f"""
    date_trunc('hour', event_time) AS window_start,
    date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
    sensor_id, sensor_type, location, {_STATS_AGGREGATES}
"""
_RUN_NUMBER_EXPR = "if(broker_time < TIMESTAMP '2025-03-12 10:30:00', 1, 2) AS run"

HOURLY_STATS = f"""
WITH {MESSAGES_CTE}
SELECT {_HOURLY_STATS_COLUMNS} FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL
"""

MINUTELY_STATS = f"""
WITH {MESSAGES_CTE}
SELECT strftime(event_time, '%Y-%m-%d %H:%M') AS minute, sensor_type, location, {_STATS_AGGREGATES}
FROM decoded
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

STREAM_SLIDING_STATS = f"""
WITH {MESSAGES_CTE},
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM usable
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, sensor_type, location,
       count(*) AS reading_count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM windows
GROUP BY ALL
"""

STREAM_LATE_SPLIT = f"""
WITH {MESSAGES_CTE},
split AS (
    SELECT sensor_id, date_trunc('hour', event_time) AS window_start,
           CASE WHEN broker_time < window_start + INTERVAL 75 MINUTE THEN value END AS on_time
    FROM usable
)
SELECT window_start, sensor_id, count(on_time) AS on_time_count,
       count(*) - count(on_time) AS late_count,
       avg(on_time) AS avg_value, min(on_time) AS min_value, max(on_time) AS max_value
FROM split
GROUP BY ALL
"""

HOURLY_STATS_RESUME = f"""
WITH {MESSAGES_CTE},
consumed AS (SELECT *, date_trunc('hour', event_time) AS window_start, {_RUN_NUMBER_EXPR} FROM decoded),
hours AS (
    SELECT min(run) AS first_run, max(run) AS last_run
    FROM consumed
    WHERE event_time IS NOT NULL
    GROUP BY {STATS_KEY}
)
SELECT run_no,
       (SELECT count(*) FROM consumed WHERE run = run_no) AS input_rows,
       (SELECT count(*) FROM hours WHERE first_run <= run_no) AS table_rows,
       (SELECT count(event_time) FROM consumed WHERE run <= run_no) AS total_readings,
       (SELECT count(*) FROM hours WHERE first_run < run_no AND last_run = run_no) AS updated_rows
FROM (VALUES (1), (2), (3)) AS runs (run_no)
"""

HOURLY_STATS_REPLACED = f"""
WITH {MESSAGES_CTE}, {STORED_STATS_CTE},
runs AS (SELECT {_HOURLY_STATS_COLUMNS}, {_RUN_NUMBER_EXPR} FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL),
first_run AS (SELECT * EXCLUDE (run) FROM runs WHERE run = 1),
second_run AS (SELECT * EXCLUDE (run) FROM runs WHERE run = 2),
merged AS (
    SELECT * EXCLUDE (processed_at) FROM stored ANTI JOIN first_run USING ({STATS_KEY})
    UNION ALL BY NAME
    SELECT first_run.* FROM first_run LEFT JOIN stored USING ({STATS_KEY})
)
SELECT * FROM merged ANTI JOIN second_run USING ({STATS_KEY})
UNION ALL BY NAME
SELECT second_run.* FROM second_run LEFT JOIN merged USING ({STATS_KEY})
"""

HOURLY_STATS_BACKFILL = f"""
WITH {READINGS_CTE}, {STORED_STATS_CTE},
cleaned AS (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM readings),
hours AS (SELECT {_HOURLY_STATS_COLUMNS} FROM cleaned WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT *, EXISTS (FROM stored WHERE {stats_key_join_condition("stored", "hours")}) AS replaced FROM hours
"""

REPLACE_LOSS_AUDIT = f"""
WITH {MESSAGES_CTE},
keyed AS (
    SELECT *, date_trunc('hour', event_time) AS window_start, date_trunc('hour', broker_time) AS run
    FROM decoded
    WHERE event_time IS NOT NULL AND sensor_id || sensor_type || location IS NOT NULL
),
marked AS (SELECT *, run = max(run) OVER (PARTITION BY {STATS_KEY}) AS is_kept FROM keyed)
SELECT {STATS_KEY}, count(DISTINCT run) AS runs,
       count(*) AS true_count, count(*) FILTER (is_kept) AS kept_count,
       avg(value) AS true_avg, avg(value) FILTER (is_kept) AS kept_avg
FROM marked
GROUP BY ALL
HAVING runs > 1
"""

HOURLY_STATS_TIME_TRAVEL = f"""
WITH {MESSAGES_CTE},
past AS (
    SELECT {_HOURLY_STATS_COLUMNS}, max(run) AS written_in
    FROM (SELECT *, {_RUN_NUMBER_EXPR} FROM decoded)
    WHERE event_time IS NOT NULL AND broker_time < TIMESTAMP '2025-03-14 00:00:00'
    GROUP BY ALL
),
present AS (SELECT {_HOURLY_STATS_COLUMNS} FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT past.* EXCLUDE (window_end), present.reading_count AS current_count
FROM past JOIN present ON {stats_key_join_condition("past", "present")}
"""

HOURLY_STATS_TAKEOVER_JOB = f"""
WITH {MESSAGES_CTE}, {STORED_STATS_CTE},
arrived AS (
    SELECT *, date_trunc('hour', event_time) AS window_start
    FROM decoded
    WHERE event_time IS NOT NULL
),
parts AS (
    SELECT {STATS_KEY}, 1 AS readings, value IS NOT NULL AS has_values,
           value AS mean, value AS low, value AS high, 0 AS squares
    FROM arrived
    UNION ALL
    SELECT {STATS_KEY}, reading_count,
           isfinite(avg_value) AND isfinite(min_value) AND isfinite(max_value),
           avg_value, min_value, max_value,
           if(isfinite(stddev_value), (reading_count - 1) * stddev_value ** 2, 0)
    FROM stored SEMI JOIN arrived ON {stats_key_join_condition("stored", "arrived")}
),
centred AS (
    SELECT *, sum(mean * readings) FILTER (has_values) OVER same_key
              / sum(readings) FILTER (has_values) OVER same_key AS centre
    FROM parts
    WINDOW same_key AS (PARTITION BY {STATS_KEY})
)
SELECT {STATS_KEY}, any_value(centre) AS avg_value,
       min(low) FILTER (has_values) AS min_value, max(high) FILTER (has_values) AS max_value,
       sqrt(sum(squares + readings * (mean - centre) ** 2) FILTER (has_values)
            / nullif(sum(readings) FILTER (has_values) - 1, 0)) AS stddev_value,
       sum(readings)::BIGINT AS reading_count
FROM centred
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (window_end, processed_at)
FROM stored ANTI JOIN arrived ON {stats_key_join_condition("stored", "arrived")}
"""
