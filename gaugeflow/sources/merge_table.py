"""Window statistics table backed by a table format that supports row-level ``MERGE INTO``."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources import catalog
from gaugeflow.sources.stats_table import VALUE_COUNT, StatsStore, with_value_count


@dataclass(frozen=True)
class MergeStatsTable(StatsStore):
    """An alternative to ``StatsTable`` with atomic commits and read isolation.

    The session needs the table format's runtime and a matching catalog. ``name`` must be
    qualified with that catalog.
    """

    provider: str = "iceberg"

    def create_statement(self) -> str:
        """Return the DDL for the table, partitioned by day and sensor type."""
        partitions = [
            "days(window_start)",
            *(key for key in self.keys if key == "sensor_type"),
        ]
        return (
            f"CREATE TABLE IF NOT EXISTS {catalog.quote_identifier(self.name)} "
            f"({self.schema}, {VALUE_COUNT} BIGINT) "
            f"USING {self.provider} PARTITIONED BY ({', '.join(partitions)})"
        )

    def create(self, spark: SparkSession) -> None:
        catalog.create_namespace(
            spark, catalog.get_namespace(self.name), self.warehouse
        )
        spark.sql(self.create_statement())

    def upsert(
        self, updates: DataFrame, null_safe: bool = True, check_keys: bool = True
    ) -> None:
        if check_keys:
            self._refuse_repeats(updates)
        source_df = with_value_count(updates).select(
            *self._stored(updates.sparkSession).columns
        )
        actions = "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        self._merge(source_df, actions, null_safe)

    def compact(self, spark: SparkSession, keep_from: datetime | None = None) -> None:
        """Delete expired and superseded rows, leaving small files to the format's maintenance."""
        if keep_from:
            delete_sql = f"DELETE FROM {catalog.quote_identifier(self.name)} WHERE window_start < :keep_from"
            spark.sql(delete_sql, {"keep_from": keep_from})
        grouped = self.read(spark).groupBy(*self.keys)
        version_ranges = grouped.agg(
            F.min("processed_at").alias("oldest"), F.max("processed_at").alias("newest")
        )
        delete_superseded = (
            "WHEN MATCHED AND stored.processed_at < fresh.newest THEN DELETE"
        )
        self._merge(
            version_ranges.filter("oldest < newest"), delete_superseded, null_safe=True
        )

    def _merge(self, source_df: DataFrame, actions: str, null_safe: bool) -> None:
        equality_op = "<=>" if null_safe else "="
        condition = " AND ".join(
            f"stored.{key} {equality_op} fresh.{key}" for key in self.keys
        )
        source_df.sparkSession.sql(
            f"MERGE INTO {catalog.quote_identifier(self.name)} AS stored USING {{fresh}} AS fresh "
            f"ON {condition} {actions}",
            fresh=source_df,
        )
