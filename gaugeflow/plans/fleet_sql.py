"""DuckDB SQL equivalents of the queries in ``fleet``."""

from gaugeflow.plans.shared_sql import READINGS_CTE, lower_median

FLEET_ROLLUP = f"""
WITH {READINGS_CTE},
dated AS (
    SELECT *, event_time::DATE AS day FROM placed LEFT JOIN threshold_rules USING (sensor_type)
)
SELECT ['location_day', 'location', 'day', 'total'][grouping(location, day) + 1] AS level,
       sensor_type, location, day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (value < normal_min OR value > normal_max) AS alerts,
       avg(value) AS avg_value, {lower_median("value")} AS median_value
FROM dated
GROUP BY sensor_type, CUBE (location, day)
"""

LOCATION_CONDITIONS_HOURLY = f"""
WITH {READINGS_CTE},
means AS (
    SELECT location, date_trunc('hour', event_time) AS window_start, sensor_id, sensor_type,
           avg(value) AS mean
    FROM placed
    WHERE sensor_type IN ('temperature', 'humidity', 'pressure')
    GROUP BY ALL
)
SELECT location, window_start,
       avg(mean) FILTER (sensor_type = 'temperature') AS temperature,
       avg(mean) FILTER (sensor_type = 'humidity') AS humidity,
       avg(mean) FILTER (sensor_type = 'pressure') AS pressure,
       count(DISTINCT sensor_id) AS sensors
FROM means
GROUP BY ALL
"""

TEMPERATURE_HUMIDITY_ASOF = f"""
WITH {READINGS_CTE},
located AS (SELECT * FROM finite WHERE location IS NOT NULL AND event_time IS NOT NULL)
SELECT t.reading_id, t.location, t.event_time, t.value AS temperature,
       h.reading_id AS humidity_reading_id, h.event_time AS humidity_time, h.value AS humidity
FROM (FROM located WHERE sensor_type = 'temperature') AS t
LEFT JOIN (FROM located WHERE sensor_type = 'humidity') AS h
  ON h.location = t.location
 AND h.event_time BETWEEN t.event_time - INTERVAL 30 MINUTE AND t.event_time
QUALIFY row_number() OVER (
    PARTITION BY t.reading_id ORDER BY h.event_time DESC, h.reading_id DESC
) = 1
"""

PEER_DEVIATION = f"""
WITH {READINGS_CTE},
own AS (
    SELECT event_time::DATE AS day, location, sensor_type, sensor_id,
           {lower_median("value")} AS sensor_median
    FROM placed
    GROUP BY ALL
),
peer_groups AS (
    SELECT day, location, sensor_type, count(*) AS peers,
           {lower_median("sensor_median")} AS peer_median
    FROM own
    GROUP BY ALL
)
SELECT day, location, sensor_type, sensor_id, peers, sensor_median, peer_median,
       sensor_median - peer_median AS deviation
FROM own JOIN peer_groups USING (day, location, sensor_type)
WHERE peers >= 3
"""

SENSOR_CORRELATION = f"""
WITH {READINGS_CTE},
means AS (
    SELECT location, sensor_id, date_trunc('hour', event_time) AS window_start, avg(value) AS mean
    FROM placed
    GROUP BY ALL
)
SELECT location, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS common_hours,
       CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-9
            THEN corr(a.mean, b.mean) END AS correlation
FROM means AS a JOIN means AS b USING (location, window_start)
WHERE a.sensor_id < b.sensor_id
GROUP BY location, sensor_a, sensor_b
HAVING count(*) >= 24
"""
