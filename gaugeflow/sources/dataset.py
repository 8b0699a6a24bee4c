"""A folder of recorded telemetry tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.runtime import repartition_small_scan
from gaugeflow.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    @property
    def rules_path(self) -> str:
        return self.path("threshold_rules")

    def envelopes(self) -> DataFrame:
        """Read the raw messages without repartitioning, for jobs that do not parse payloads."""
        return self._read("sensor_messages", schemas.MESSAGE_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the raw messages, repartitioned as needed for parallel parsing."""
        return repartition_small_scan(self.envelopes(), *schemas.MESSAGE_ID_COLUMNS)

    def topic(self) -> FolderTopic:
        """Return the raw messages as a topic that streaming jobs can consume."""
        return FolderTopic(self.path("sensor_messages"))

    def readings(self) -> DataFrame:
        """Read the sensor loggers' typed history. Rows sharing a ``reading_id`` are duplicates."""
        return self._read("sensor_readings", schemas.READING_SCHEMA)

    def rules(self) -> DataFrame:
        """Read the threshold rules that define each sensor type's normal range."""
        return self._read("threshold_rules", schemas.RULE_SCHEMA)

    def registry(self) -> DataFrame:
        """Read the manually maintained registry of installed sensors."""
        return self._read("sensor_registry", schemas.REGISTRY_SCHEMA)

    def inspections(self) -> DataFrame:
        """Read technicians' inspection results, each covering one sensor and day."""
        return self._read("sensor_inspections", schemas.INSPECTION_SCHEMA)

    def stored_stats(self) -> DataFrame:
        """Read the hourly statistics written by earlier runs."""
        return self._read("stored_stats", schemas.STATS_SCHEMA)

    def stats_batches(self) -> DataFrame:
        """Read the numbered batches of hourly statistics."""
        return self._read("stats_batches", schemas.STATS_BATCH_SCHEMA)

    def snapshots(self) -> DataFrame:
        """Read polled cluster master statuses, repartitioned as needed for parallel parsing."""
        return repartition_small_scan(
            self._read("cluster_snapshots", schemas.SNAPSHOT_SCHEMA), "snapshot_id"
        )

    def texts(self) -> DataFrame:
        """Read the documents' ``text`` column, dropping nulls."""
        documents_df = repartition_small_scan(
            self._read("documents", schemas.DOCUMENT_SCHEMA), "doc_id"
        )
        return documents_df.select("text").dropna()

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
