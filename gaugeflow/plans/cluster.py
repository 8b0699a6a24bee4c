"""Queries over the snapshots polled from compute-cluster masters."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import cluster, cluster_history
from gaugeflow.runtime import new_scratch_path
from gaugeflow.sources.dataset import Dataset
from gaugeflow.streaming.snapshots import SnapshotIngestJob


def cluster_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the snapshots into status, worker and application tables, and return row counts."""
    path = Dataset(spark, folder).path("cluster_snapshots")
    work_dir = new_scratch_path(spark, "ingest")
    job = SnapshotIngestJob(
        path=path, output=f"{work_dir}/tables", checkpoint=f"{work_dir}/progress"
    )
    job.run(spark)
    return job.summary(spark)


def cluster_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return one status row per snapshot."""
    return cluster.status_rows(Dataset(spark, folder).snapshots())


def cluster_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the workers in each snapshot."""
    return cluster.worker_rows(Dataset(spark, folder).snapshots())


def cluster_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active and completed applications in each snapshot."""
    return cluster.app_rows(Dataset(spark, folder).snapshots(), include_completed=True)


def cluster_running_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running applications in each snapshot, formatted for display."""
    running_apps = cluster.filter_apps_by_state(
        cluster.app_rows(Dataset(spark, folder).snapshots())
    )
    display_columns = (
        "position",
        "id",
        "name",
        "cores",
        "memory_text",
        "submitted_text",
    )
    return cluster.format_apps(running_apps).select(
        *cluster.SNAPSHOT_COLUMNS, *display_columns
    )


def cluster_app_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookup result for each application ID in each snapshot."""
    return cluster.apps_by_id(Dataset(spark, folder).snapshots())


def cluster_utilization_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly availability and core and memory utilization per cluster."""
    return cluster_history.hourly_utilization(Dataset(spark, folder).snapshots())


def app_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each application's lifecycle and outcome."""
    return cluster_history.summarize_app_lifecycles(Dataset(spark, folder).snapshots())


def app_core_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each application's runtime and core-hours for chargeback."""
    return cluster_history.core_hours(Dataset(spark, folder).snapshots())


def worker_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods that each worker spent in each state."""
    return cluster_history.find_worker_state_periods(Dataset(spark, folder).snapshots())
