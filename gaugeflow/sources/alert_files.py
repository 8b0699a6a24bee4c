"""Alerts stored as JSON Lines files, partitioned by day."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from gaugeflow.folders import Folder
from gaugeflow.functions.instants import utc_date
from gaugeflow.functions.numbers import floor_divide
from gaugeflow.operators.alerts import DOCUMENT_FIELDS, alert_json
from gaugeflow.sources.batch_log import empty_dataframe

MEBIBYTE = 1 << 20

_STORED_ALERT_SCHEMA = (
    "alertId STRING, sensorId STRING, sensorType STRING, location STRING, value DOUBLE, "
    "unit STRING, alertType STRING, threshold DOUBLE, timestamp STRING, detectedAt STRING, "
    "day DATE, batch_id BIGINT"
)


def line_size() -> Column:
    """Return the size in bytes of a serialized alert, including its newline."""
    return octet_length(alert_json()) + 1


@dataclass(frozen=True)
class AlertFiles:
    """JSON files of at most ``max_bytes`` under ``path/day=.../batch_id=.../``.

    The day is the UTC date of the ``dated_by`` column. A batch's files are written to a staging
    folder and moved into place once complete. They are then immutable, even if the batch is
    replayed.
    """

    path: str
    dated_by: str = "detected_at"
    max_bytes: int = MEBIBYTE

    def append(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Write ``alerts_df``, skipping days committed by an earlier attempt at this batch."""
        root = Folder(alerts_df.sparkSession, self.path)
        staging = root / f"_staging-{uuid.uuid4().hex}"
        writer = self._contents(alerts_df).write.partitionBy("day")
        writer.option("maxRecordsPerFile", 1).text(staging.uri)
        for day_folder in staging.children("day=*"):
            if not (target := root / f"{day_folder.name}/batch_id={batch_id}").exists():
                for file_index, file in enumerate(day_folder.children("part-*")):
                    file.move_to(day_folder / f"alert-{batch_id}-{file_index}.json")
                day_folder.move_to(target)
        staging.remove()

    def is_empty(self, spark: SparkSession) -> bool:
        return not Folder(spark, self.path).matching("day=*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the alerts with snake_case columns, plus their day, batch ID, file name and size."""
        if self.is_empty(spark):
            stored_df = empty_dataframe(
                spark, f"{_STORED_ALERT_SCHEMA}, file_name STRING, file_size BIGINT"
            )
        else:
            json_df = spark.read.schema(_STORED_ALERT_SCHEMA).json(
                self.path, mode="FAILFAST"
            )
            stored_df = json_df.select(
                "*", "_metadata.file_name", "_metadata.file_size"
            )
        return stored_df.withColumnsRenamed(DOCUMENT_FIELDS)

    def _contents(self, alerts_df: DataFrame) -> DataFrame:
        """Return one row per output file, splitting each partition's lines by cumulative size."""
        lines_df = alerts_df.select(
            spark_partition_id().alias("task"),
            monotonically_increasing_id().alias("place"),
            utc_date(self.dated_by).alias("day"),
            alert_json().alias("line"),
        )
        size = octet_length("line") + 1
        byte_offset = (
            F.sum(size).over(Window.partitionBy("task", "day").orderBy("place")) - size
        )
        # Each file holds the lines that start in its byte range, leaving headroom for the last
        # line. A line that still does not fit is written to its own file.
        target_bytes = self.max_bytes - self.max_bytes // 16
        file_index = floor_divide(col("before"), target_bytes)
        is_overflow = col("before") % target_bytes + size > self.max_bytes
        return (
            lines_df.withColumn("before", byte_offset)
            .groupBy("task", "day", file_index, is_overflow)
            .agg(array_join(collect_list("line"), "\n").alias("content"))
            .select("content", "day")
        )
