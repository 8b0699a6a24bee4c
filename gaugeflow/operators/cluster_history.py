"""Cluster utilization, application history and worker state history derived from snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    transform,
    try_divide,
    when,
)

from gaugeflow.functions.instants import HOUR, floor_time, to_micros, micros_between
from gaugeflow.operators import cluster
from gaugeflow.runtime import materialize
from gaugeflow.skewsafe.series import Series, at_end, at_start

_POLL_ORDER = ("captured_at", "snapshot_id")


def hourly_utilization(snapshots: DataFrame) -> DataFrame:
    """Compute availability and core and memory utilization per cluster and UTC hour."""
    hour = floor_time("captured_at", HOUR).alias("window_start")
    return (
        cluster.status_rows(snapshots)
        .groupBy("cluster_id", hour)
        .agg(
            count("*").alias("polls"),
            count("reject_reason").alias("failed_polls"),
            count_if(col("status") == "ALIVE").alias("alive_polls"),
            try_divide(F.sum("used_cores"), F.sum("total_cores")).alias(
                "core_utilization"
            ),
            try_divide(F.sum("used_memory"), F.sum("total_memory")).alias(
                "memory_utilization"
            ),
            F.max("used_cores").alias("peak_used_cores"),
            F.max("active_app_count").alias("peak_active_apps"),
        )
    )


def summarize_app_lifecycles(snapshots: DataFrame) -> DataFrame:
    """Return one row per application with its lifecycle timestamps, peak cores and last state."""
    captured_at = col("captured_at")
    lifecycle_aggs = {
        "sightings": count("*"),
        "first_seen": F.min(captured_at),
        "last_seen": F.max(captured_at),
        "first_running": F.min(when(col("state") == cluster.RUNNING, captured_at)),
        "first_completed": F.min(
            when(col("app_list") == cluster.COMPLETED, captured_at)
        ),
        "peak_cores": F.max("cores"),
    }
    latest = max_by(
        struct("name", col("state").alias("last_state")), struct(*_POLL_ORDER)
    )
    return (
        cluster.apps_by_id(snapshots)
        .groupBy("cluster_id", "id")
        .agg(
            latest.alias("latest"),
            *(expr.alias(name) for name, expr in lifecycle_aggs.items()),
        )
        .select("cluster_id", "id", "latest.*", *lifecycle_aggs)
    )


def core_hours(snapshots: DataFrame) -> DataFrame:
    """Compute ``running_hours`` and ``core_hours`` for each application observed running.

    If an application is running in two consecutive parseable snapshots of a cluster, the full
    interval is counted using the first snapshot's core count. If it is running only in the first,
    its exact end time is unknown, so the interval is excluded and reported separately as
    ``uncertain_hours`` and ``uncertain_core_hours``.
    """
    parsed = cluster.parse_snapshots(snapshots, ["activeapps"]).filter(
        isnotnull("document")
    )
    running_apps = F.filter("apps", lambda app: app["state"] == cluster.RUNNING)
    polls = cluster.with_distinct_apps(parsed, [cluster.ACTIVE]).withColumn(
        "apps", running_apps
    )
    polls = materialize(polls, "polls").withColumn("ids", col("apps.id"))
    poll_pairs = Series.of(polls, ["cluster_id"], _POLL_ORDER).with_next(
        next_at="captured_at", next_ids="ids"
    )
    gap_hours = coalesce(
        micros_between("captured_at", "next_at") / to_micros(HOUR), lit(0.0)
    )
    has_ended = array_contains("ended", col("id"))
    confirmed_hours = when(has_ended, 0.0).otherwise(col("gap"))
    uncertain_hours = col("gap") - confirmed_hours
    return (
        poll_pairs.rows.withColumns(
            {"gap": gap_hours, "ended": array_except("ids", "next_ids")}
        )
        .select("cluster_id", "gap", "ended", inline("apps"))
        .groupBy("cluster_id", "id")
        .agg(
            F.sum(confirmed_hours).alias("running_hours"),
            F.sum(confirmed_hours * col("cores")).alias("core_hours"),
            F.sum(uncertain_hours).alias("uncertain_hours"),
            F.sum(uncertain_hours * col("cores")).alias("uncertain_core_hours"),
        )
    )


def find_worker_state_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a worker has the same state.

    ``valid_to`` is the time of the cluster's next snapshot after the run, or null if there is none.
    """
    polls = Series.of(_extract_worker_states(snapshots), ["cluster_id"], _POLL_ORDER)
    ranked_polls = materialize(
        polls.with_rank().with_next(next_at="captured_at").rows, "numbered"
    )
    worker_rows = ranked_polls.select("*", inline("workers")).drop("workers")
    worker_series = Series.of(worker_rows, ["cluster_id", "worker_id"], _POLL_ORDER)
    # Gaps and islands: the cluster rank minus the worker rank grows whenever the worker is absent.
    ranked_workers = worker_series.with_rank(name="sighting")
    absence_count = (col("rank") - col("sighting")).alias("absences")
    validity = {
        "valid_from": (at_start, "captured_at"),
        "valid_to": (at_end, "next_at"),
    }
    periods = ranked_workers.runs(
        struct("state", absence_count),
        {"first_snapshot_id": (at_start, "snapshot_id"), **validity},
    )
    return periods.select(
        "cluster_id",
        "worker_id",
        "first_snapshot_id",
        "label.state",
        *validity,
        col("length").alias("snapshots"),
    )


def _extract_worker_states(snapshots: DataFrame) -> DataFrame:
    """Extract each worker's ID and state from the snapshots that have a worker list."""
    parsed = cluster.parse_snapshots(snapshots, ["workers"]).filter(
        isnotnull("document.workers")
    )
    valid_workers = F.filter(
        "document.workers", lambda w: w["id"].isNotNull() & w["state"].isNotNull()
    )
    states = transform(
        cluster.first_entry_per_id(valid_workers),
        lambda worker: struct(
            worker["id"].alias("worker_id"), worker["state"].alias("state")
        ),
    )
    return materialize(
        parsed.select(*cluster.SNAPSHOT_COLUMNS, states.alias("workers")), "polls"
    )
