"""DuckDB SQL equivalents of the queries in ``cluster``."""


def _unnest_entries_sql(field: str) -> str:
    return f"""
    SELECT snapshot_id, cluster_id, captured_at,
           unnest(range(json_array_length(object, '$.{field}')::BIGINT))::INT AS position,
           unnest(json_extract(object, '$.{field}[*]')) AS entry
    FROM snapshots
    """


_SNAPSHOTS_CTE = rf"""
snapshots AS (
    SELECT snapshot_id, cluster_id, make_timestamp(epoch_us(captured_at)) AS captured_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{') THEN payload END
           AS object
    FROM cluster_snapshots
),
statuses AS (
    SELECT snapshot_id, cluster_id, captured_at, coalesce(object ->> 'status', 'UNKNOWN') AS status,
           coalesce((object ->> 'cores')::BIGINT, 0) AS total_cores,
           coalesce((object ->> 'coresused')::BIGINT, 0) AS used_cores,
           coalesce((object ->> 'memory')::BIGINT, 0) AS total_memory,
           coalesce((object ->> 'memoryused')::BIGINT, 0) AS used_memory,
           coalesce(json_array_length(object, '$.workers'), 0)::BIGINT AS worker_count,
           coalesce(json_array_length(object, '$.activeapps'), 0)::BIGINT AS active_app_count
    FROM snapshots
    WHERE object IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (object), 'malformed_json' AS reject_reason FROM snapshots WHERE object IS NULL
),
workers AS (
    SELECT * EXCLUDE (entry), entry ->> 'id' AS id, entry ->> 'host' AS host,
           (entry ->> 'port')::BIGINT AS port, (entry ->> 'cores')::BIGINT AS cores,
           (entry ->> 'memory')::BIGINT AS memory, entry ->> 'state' AS state,
           CASE WHEN id || host || port || cores || memory || state IS NULL THEN 'missing_field' END
           AS reject_reason
    FROM ({_unnest_entries_sql("workers")})
),
apps AS (
    SELECT snapshot_id, cluster_id, captured_at, app_list, position,
           entry ->> 'id' AS id, entry ->> 'name' AS name,
           coalesce(entry ->> 'state', if(app_list = 'active', 'RUNNING', 'FINISHED')) AS state,
           coalesce((entry ->> 'cores')::BIGINT, 0) AS cores,
           coalesce((entry ->> 'memoryperslave')::BIGINT, 0) AS memory_per_executor,
           (entry ->> 'starttime')::BIGINT AS submitted_time,
           CASE WHEN id || name IS NULL THEN 'missing_field' END AS reject_reason
    FROM (
        SELECT *, 'active' AS app_list FROM ({_unnest_entries_sql("activeapps")})
        UNION ALL
        SELECT *, 'completed' FROM ({_unnest_entries_sql("completedapps")})
    )
),
sightings AS (
    SELECT *
    FROM apps
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY app_list, position) = 1
)
"""

CLUSTER_STATUS = f"WITH {_SNAPSHOTS_CTE} SELECT * FROM statuses"

CLUSTER_WORKERS = f"WITH {_SNAPSHOTS_CTE} SELECT * FROM workers"

CLUSTER_APPS = f"WITH {_SNAPSHOTS_CTE} SELECT * FROM apps"

CLUSTER_RUNNING_APPS = f"""
WITH {_SNAPSHOTS_CTE}
SELECT snapshot_id, cluster_id, captured_at, position, id, name, cores,
       memory_per_executor || ' MB' AS memory_text,
       coalesce(strftime(epoch_ms(nullif(submitted_time, 0)), '%Y-%m-%d %H:%M:%S'), '-')
       AS submitted_text
FROM apps
WHERE app_list = 'active' AND state = 'RUNNING' AND reject_reason IS NULL
"""

CLUSTER_APP_LOOKUP = f"""
WITH {_SNAPSHOTS_CTE}
SELECT snapshot_id, cluster_id, captured_at, id, app_list, name, state, cores, memory_per_executor,
       submitted_time
FROM sightings
"""

CLUSTER_SNAPSHOT_INGEST = f"""
WITH {_SNAPSHOTS_CTE},
everything AS (
    SELECT 'status' AS kind, cluster_id, captured_at, reject_reason IS NULL AS is_good FROM statuses
    UNION ALL SELECT 'worker', cluster_id, captured_at, reject_reason IS NULL FROM workers
    UNION ALL SELECT 'app', cluster_id, captured_at, reject_reason IS NULL FROM apps
)
SELECT cluster_id,
       count(*) FILTER (kind = 'status' AND is_good) AS status_rows,
       count(*) FILTER (kind = 'worker' AND is_good) AS worker_rows,
       count(*) FILTER (kind = 'app' AND is_good) AS app_rows,
       count(*) FILTER (kind = 'status' AND NOT is_good) AS bad_snapshots,
       count(*) FILTER (kind <> 'status' AND NOT is_good) AS rejected_entries,
       max(captured_at) FILTER (kind = 'status' AND is_good) AS last_good_at
FROM everything
GROUP BY cluster_id
"""

CLUSTER_UTILIZATION_HOURLY = f"""
WITH {_SNAPSHOTS_CTE}
SELECT cluster_id, date_trunc('hour', captured_at) AS window_start, count(*) AS polls,
       count(reject_reason) AS failed_polls, count(*) FILTER (status = 'ALIVE') AS alive_polls,
       sum(used_cores) / nullif(sum(total_cores), 0) AS core_utilization,
       sum(used_memory) / nullif(sum(total_memory), 0) AS memory_utilization,
       max(used_cores) AS peak_used_cores, max(active_app_count) AS peak_active_apps
FROM statuses
GROUP BY ALL
"""

APP_LIFECYCLES = f"""
WITH {_SNAPSHOTS_CTE}
SELECT cluster_id, id, last(name ORDER BY captured_at, snapshot_id) AS name,
       last(state ORDER BY captured_at, snapshot_id) AS last_state, count(*) AS sightings,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       min(captured_at) FILTER (state = 'RUNNING') AS first_running,
       min(captured_at) FILTER (app_list = 'completed') AS first_completed,
       max(cores) AS peak_cores
FROM sightings
GROUP BY cluster_id, id
"""

APP_CORE_HOURS = f"""
WITH {_SNAPSHOTS_CTE},
polls AS (
    SELECT snapshot_id, lead(snapshot_id) OVER along AS next_id,
           coalesce(epoch_us(lead(captured_at) OVER along) - epoch_us(captured_at), 0) / 3600e6
           AS hours
    FROM snapshots
    WHERE object IS NOT NULL
    WINDOW along AS (PARTITION BY cluster_id ORDER BY captured_at, snapshot_id)
),
running AS (SELECT * FROM sightings WHERE app_list = 'active' AND state = 'RUNNING'),
gaps AS (
    SELECT *, (SELECT count(*) FROM running later
               WHERE later.snapshot_id = next_id AND later.id = seen.id) AS goes_on
    FROM running seen JOIN polls USING (snapshot_id)
)
SELECT cluster_id, id, sum(hours * goes_on) AS running_hours,
       sum(hours * goes_on * cores) AS core_hours,
       sum(hours * (1 - goes_on)) AS uncertain_hours,
       sum(hours * (1 - goes_on) * cores) AS uncertain_core_hours
FROM gaps
GROUP BY ALL
"""

WORKER_STATE_HISTORY = f"""
WITH {_SNAPSHOTS_CTE},
polls AS (
    SELECT snapshot_id, row_number() OVER along AS poll, lead(captured_at) OVER along AS next_at
    FROM snapshots
    WHERE json_type(object, '$.workers') = 'ARRAY'
    WINDOW along AS (PARTITION BY cluster_id ORDER BY captured_at, snapshot_id)
),
listed AS (
    SELECT *
    FROM workers JOIN polls USING (snapshot_id)
    WHERE id IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, id ORDER BY position) = 1
),
islands AS (
    SELECT *, poll - row_number() OVER (PARTITION BY cluster_id, id, state ORDER BY poll) AS island
    FROM listed
)
SELECT cluster_id, id AS worker_id, arg_min(snapshot_id, poll) AS first_snapshot_id, state,
       min(captured_at) AS valid_from, last(next_at ORDER BY poll) AS valid_to,
       count(*) AS snapshots
FROM islands
GROUP BY cluster_id, id, state, island
"""
