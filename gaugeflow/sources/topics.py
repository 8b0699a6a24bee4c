"""Message topics backed by Kafka or by a directory of Parquet files that emulates it.

Both return ``schemas.MESSAGE_SCHEMA`` rows and accept rows with ``msg_key`` and ``payload``.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from gaugeflow import schemas
from gaugeflow.folders import Folder
from gaugeflow.runtime import broadcast_if_small, cached, materialized

DEFAULT_TOPIC = "sensor-raw"

BatchHandler = Callable[[DataFrame, int], None]


class Topic(Protocol):
    """A log of keyed messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset."""

    def tail(
        self, spark: SparkSession, checkpoint: str, on_skipped: BatchHandler
    ) -> DataFrame:
        """Stream the messages that arrive after the query at ``checkpoint`` first starts.

        Checkpointed offsets always take precedence. If skipping the backlog consumes a batch, that
        batch is passed to ``on_skipped``.
        """

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages``."""


def open_topic(
    uri: str,
    batch_limit: int | None = None,
    min_partitions: int | None = None,
    group_prefix: str | None = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, else a file-based topic.

    ``batch_limit`` caps a micro-batch, in messages for Kafka and in files for a directory. Kafka is
    read by at least ``min_partitions`` tasks, with ``group_prefix`` as the consumer group prefix.
    """
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        name = parts.path.strip("/") or DEFAULT_TOPIC
        return KafkaTopic(parts.netloc, name, batch_limit, min_partitions, group_prefix)
    return FolderTopic(uri, files_per_batch=batch_limit)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from ``path``, which is a directory or a single file."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory, where each new Parquet file adds messages."""

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 3
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, schemas.MESSAGE_SCHEMA, self.files_per_batch
        )

    def tail(
        self, spark: SparkSession, checkpoint: str, on_skipped: BatchHandler
    ) -> DataFrame:
        """Stream new files. Files present at first start are skipped as the first batch."""
        checkpoint_dir = Folder(spark, checkpoint)
        if not (checkpoint_dir / "offsets").numbers():
            checkpoint_dir.mark("skips-backlog")
        if (checkpoint_dir / "skips-backlog").exists() and not (
            checkpoint_dir / "backlog-skipped"
        ).exists():
            if not (checkpoint_dir / "commits").numbers():
                # After a crash, the once trigger replays only the batch that was already planned.
                skip_writer = (
                    self.stream(spark)
                    .writeStream.foreachBatch(on_skipped)
                    .trigger(once=True)
                )
                skip_writer.start(checkpointLocation=checkpoint).awaitTermination()
            checkpoint_dir.mark("backlog-skipped")
        return self.stream(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages`` to the end of the topic. Only one publisher may write at a time.

        A key always maps to the same partition, and each partition's offsets are contiguous.
        Messages are staged in the shared directory as compressed files per task and partition.
        Assigning an offset range to each file avoids a shuffle that would be skewed by hot keys.
        """
        spark = messages.sparkSession
        end_offsets = self._end_offsets(spark)
        partition = pmod(xxhash64(coalesce("msg_key", "payload")), self.partitions)
        routed = messages.withColumns(
            {"task": spark_partition_id(), "msg_partition": partition}
        )
        position_cols = {
            "file": col("_metadata.file_name"),
            "place": col("_metadata.row_index"),
        }
        file_keys = ["msg_partition", "task", "file"]
        row_count = count("*")
        running_count = F.sum(row_count).over(
            Window.partitionBy("msg_partition").orderBy("task", "file")
        )
        range_end = lit(end_offsets)[col("msg_partition").cast("int")] + running_count
        range_cols = range_end.alias("end"), (range_end - row_count).alias("start")
        metadata_cols = {
            "topic": lit(self.name),
            "msg_offset": col("start") + col("place"),
            "broker_time": current_timestamp(),
        }
        with (
            materialized(routed, "outbox", "msg_partition") as staged,
            cached(
                staged.withColumns(position_cols).groupBy(*file_keys).agg(*range_cols)
            ) as offset_ranges,
        ):
            joined = staged.withColumns(position_cols).join(
                broadcast_if_small(offset_ranges), file_keys
            )
            self.deliver(joined.withColumns(metadata_cols))
            new_offsets = dict(
                offset_ranges.groupBy("msg_partition").max("end").collect()
            )
        end_offsets = [
            new_offsets.get(index, offset) for index, offset in enumerate(end_offsets)
        ]
        self._noted_ends(spark).write_text(json.dumps(end_offsets))

    def deliver(self, messages: DataFrame) -> None:
        """Append messages recorded from a topic, preserving their offsets and timestamps."""
        self._noted_ends(messages.sparkSession).write_text("")
        messages.select(*schemas.ENVELOPE_COLUMNS).write.mode("append").parquet(
            self.path
        )

    def _noted_ends(self, spark: SparkSession) -> Folder:
        return Folder(spark, self.path) / "_end_offsets"

    def _end_offsets(self, spark: SparkSession) -> list[int]:
        """Return each partition's next offset from the offsets file, or else by a topic scan."""
        saved_offsets = json.loads(self._noted_ends(spark).read_text() or "[]")
        if len(saved_offsets) == self.partitions:
            return saved_offsets
        Folder(spark, self.path).create()
        max_offsets = dict(
            self.read(spark).groupBy("msg_partition").max("msg_offset").collect()
        )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = DEFAULT_TOPIC
    messages_per_batch: int | None = None
    min_partitions: int | None = None
    group_prefix: str | None = None

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": self.messages_per_batch,
            "minPartitions": self.min_partitions,
            "groupIdPrefix": self.group_prefix,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options("earliest"))
        )

    def tail(
        self, spark: SparkSession, checkpoint: str, on_skipped: BatchHandler
    ) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options("latest"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self.reader_options("earliest"))
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("payload").alias("value")
        )
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.name).mode("append").save()


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the columns of ``schemas.MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_time"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )
