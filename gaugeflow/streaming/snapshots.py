"""Streaming job that flattens polled cluster snapshots into tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from gaugeflow import schemas
from gaugeflow.functions.documents import to_json_line
from gaugeflow.operators import cluster
from gaugeflow.operators.messages import MALFORMED_JSON, filter_valid
from gaugeflow.runtime import cached
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.topics import stream_files
from gaugeflow.streaming.base import BatchOutput, StreamJob

_STATUS_SCHEMA = (
    "status STRING, total_cores BIGINT, used_cores BIGINT, total_memory BIGINT, "
    "used_memory BIGINT, worker_count BIGINT, active_app_count BIGINT"
)
_APP_SCHEMA = (
    "app_list STRING, position INT, id STRING, name STRING, state STRING, cores BIGINT, "
    "memory_per_executor BIGINT, submitted_time BIGINT"
)


@dataclass(frozen=True, kw_only=True)
class SnapshotIngestJob(StreamJob):
    """Streams the snapshot files at ``path`` into four tables under ``output``.

    ``quarantine`` stores malformed snapshots with their raw payload and incomplete entries as JSON.
    """

    path: str
    output: str
    files_per_batch: int | None = None

    identity = ("snapshot_id",)

    @property
    def status(self) -> BatchLog:
        return self._table("status", _STATUS_SCHEMA)

    @property
    def workers(self) -> BatchLog:
        return self._table("workers", f"position INT, {cluster.WORKER_SCHEMA}")

    @property
    def apps(self) -> BatchLog:
        return self._table("apps", _APP_SCHEMA)

    @property
    def quarantine(self) -> BatchLog:
        return self._table(
            "quarantine", "kind STRING, content STRING, reject_reason STRING"
        )

    def outputs(self) -> Sequence[BatchOutput]:
        return self.status, self.workers, self.apps, self.quarantine

    def source(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, schemas.SNAPSHOT_SCHEMA, self.files_per_batch
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_malformed = isnull("document")
        parsed_df = cluster.parse_snapshots(batch_df).withColumn(
            "payload", when(is_malformed, col("payload"))
        )
        with cached(parsed_df):
            workers_df = cluster.worker_rows(parsed_df)
            apps_df = cluster.app_rows(parsed_df, include_completed=True)
            malformed_df = parsed_df.filter(is_malformed).withColumn(
                "reject_reason", lit(MALFORMED_JSON)
            )
            rejected_df = (
                _select_quarantine_rows(malformed_df, "snapshot", col("payload"))
                .unionByName(
                    _select_quarantine_rows(
                        workers_df, "worker", _entry_json(workers_df)
                    )
                )
                .unionByName(
                    _select_quarantine_rows(apps_df, "app", _entry_json(apps_df))
                )
            )
            self.status.append(filter_valid(cluster.status_rows(parsed_df)), batch_id)
            self.workers.append(filter_valid(workers_df), batch_id)
            self.apps.append(filter_valid(apps_df), batch_id)
            self.quarantine.append(rejected_df, batch_id)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each cluster's row counts by table and the time of its latest valid snapshot."""
        combined_df = self.quarantine.read(spark).select(
            "cluster_id", "captured_at", "kind"
        )
        for name, table in (
            ("status", self.status),
            ("workers", self.workers),
            ("apps", self.apps),
        ):
            combined_df = combined_df.union(
                table.read(spark).select("cluster_id", "captured_at", lit(name))
            )
        kind = col("kind")
        return combined_df.groupBy("cluster_id").agg(
            count_if(kind == "status").alias("status_rows"),
            count_if(kind == "workers").alias("worker_rows"),
            count_if(kind == "apps").alias("app_rows"),
            count_if(kind == "snapshot").alias("bad_snapshots"),
            count_if(kind.isin("worker", "app")).alias("rejected_entries"),
            F.max(when(kind == "status", col("captured_at"))).alias("last_good_at"),
        )

    def _table(self, name: str, schema: str) -> BatchLog:
        return BatchLog(
            f"{self.output}/{name}", f"{schemas.SNAPSHOT_ID_SCHEMA}, {schema}"
        )


def _select_quarantine_rows(df: DataFrame, kind: str, content: Column) -> DataFrame:
    return df.filter(isnotnull("reject_reason")).select(
        *cluster.SNAPSHOT_COLUMNS,
        lit(kind).alias("kind"),
        content.alias("content"),
        "reject_reason",
    )


def _entry_json(entries_df: DataFrame) -> Column:
    return to_json_line(
        *entries_df.drop(*cluster.SNAPSHOT_COLUMNS, "reject_reason").columns
    )
