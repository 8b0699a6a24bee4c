"""Append-only tables partitioned by batch ID, so replaying a batch is idempotent."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_seconds

from gaugeflow.folders import Folder
from gaugeflow.functions.instants import HOUR, SECOND, utc_date
from gaugeflow.runtime import broadcast_if_small
from gaugeflow.schemas import column_names
from gaugeflow.sources.partitions import (
    arranged_by_partition,
    partition_overwrite_writer,
)


@dataclass(frozen=True)
class BatchLog:
    """Parquet files under ``path/[day=.../]batch_id=.../``.

    If ``dated_by`` is set, rows are also partitioned by the UTC date of that column.
    """

    path: str
    schema: str
    dated_by: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the declared columns of ``df``, overwriting any earlier attempt at this batch."""
        self.append_as_delivered(df.select(*column_names(self.schema)), batch_id)

    def append_as_delivered(self, df: DataFrame, batch_id: int) -> None:
        """Like ``append``, but write every column of ``df``; see ``read_evolved``."""
        batch_df = df.withColumn("batch_id", lit(batch_id))
        if not self.dated_by:
            partition_overwrite_writer(batch_df, "batch_id").parquet(self.path)
            return
        dated_df = batch_df.withColumn("day", utc_date(self.dated_by))
        with arranged_by_partition(dated_df, "day") as partitioned_df:
            partition_overwrite_writer(partitioned_df, "day", "batch_id").parquet(
                self.path
            )

    def is_empty(self, spark: SparkSession) -> bool:
        return not Folder(spark, self.path).matching("*=*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return self._read(
            spark, [self.path] if Folder(spark, self.path).exists() else []
        )

    def read_evolved(self, spark: SparkSession) -> DataFrame:
        """Read all rows with schema merging; columns missing from a batch are null."""
        empty_df = self._read(spark, [])
        if self.is_empty(spark):
            return empty_df
        stored_df = spark.read.option("mergeSchema", "true").parquet(self.path)
        return empty_df.unionByName(stored_df, allowMissingColumns=True)

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether the batch has stored rows. Without ``dated_by`` they appear atomically."""
        return bool(self._folders_of(spark, batch_id))

    def read_since(self, spark: SparkSession, start_time: Column) -> DataFrame:
        """Read the rows at or after a constant ``start_time``, pruning older files."""
        if self.is_empty(spark):
            return self._read(spark, [])
        stored_df = spark.read.schema(
            f"{self.schema}, batch_id BIGINT, day DATE"
        ).parquet(self.path)
        is_recent = (col("day") >= utc_date(start_time)) & (
            col(self.dated_by) >= start_time
        )
        return stored_df.filter(is_recent).drop("day")

    def read_batches(self, spark: SparkSession, *batch_ids: int) -> DataFrame:
        """Read the rows of the given batches, including their ``batch_id``."""
        return self._read(spark, self._folders_of(spark, *batch_ids))

    def _folders_of(self, spark: SparkSession, *batch_ids: int) -> list[str]:
        day_glob = "day=*/" if self.dated_by else ""
        joined_ids = ",".join(map(str, batch_ids))
        return Folder(spark, self.path).matching(f"{day_glob}batch_id={{{joined_ids}}}")

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return _read_folders(spark, self.path, self.schema, folders)


@dataclass(frozen=True)
class HourlyLog:
    """Parquet files under ``path/hour=.../batch_id=.../``, using the epoch hour of ``timed_by``.

    When a batch looks up earlier rows, only the hour partitions it touches are listed and read.
    """

    path: str
    schema: str
    timed_by: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the declared columns of ``df``, overwriting any earlier attempt at this batch."""
        partition_cols = self._hour().alias("hour"), lit(batch_id).alias("batch_id")
        output_df = df.select(*column_names(self.schema), *partition_cols)
        with arranged_by_partition(output_df, "hour") as partitioned_df:
            partition_overwrite_writer(partitioned_df, "hour", "batch_id").parquet(
                self.path
            )

    def is_empty(self, spark: SparkSession) -> bool:
        return not Folder(spark, self.path).matching("hour=*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        folders = [] if self.is_empty(spark) else [self.path]
        return _read_folders(spark, self.path, self.schema, folders)

    def earlier(
        self,
        batch_df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        reach: timedelta = timedelta(0),
    ) -> DataFrame:
        """Return the rows of earlier batches that match a row of ``batch_df`` on ``keys`` and hour.

        Hours within ``reach`` also match. Cache ``batch_df``, as it is scanned several times.
        """
        spark = batch_df.sparkSession
        margin_hours = math.ceil(reach / HOUR)
        if batch_id == 0:
            return empty_dataframe(spark, self.schema)
        nearby_hours = explode(
            sequence(self._hour() - margin_hours, self._hour() + margin_hours)
        )
        lookup_df = batch_df.select(*keys, nearby_hours.alias("hour")).distinct()
        hour_paths = [
            f"{self.path}/hour={row.hour}"
            for row in lookup_df[["hour"]].distinct().collect()
        ]
        folders = [path for path in hour_paths if Folder(spark, path).exists()]
        return (
            _read_folders(spark, self.path, self.schema, folders)
            .filter(col("batch_id") < batch_id)
            .withColumn("hour", self._hour())
            .join(broadcast_if_small(lookup_df), [*keys, "hour"], "left_semi")
            .select(*column_names(self.schema))
        )

    def _hour(self) -> Column:
        return floor(unix_seconds(self.timed_by) / (HOUR // SECOND))


def _read_folders(
    spark: SparkSession, root: str, schema: str, folders: list[str]
) -> DataFrame:
    schema = f"{schema}, batch_id BIGINT"
    if not folders:
        return empty_dataframe(spark, schema)
    stored_df = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    return stored_df.select(*column_names(schema))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(array(CAST(NULL AS STRUCT<{schema}>))) WHERE false"
    )
