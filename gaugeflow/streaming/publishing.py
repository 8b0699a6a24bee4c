"""Streaming job that publishes readings to the topic as new files arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.operators.messages import encode_readings
from gaugeflow.sources.topics import Topic, stream_files
from gaugeflow.streaming.base import StreamJob


@dataclass(frozen=True, kw_only=True)
class PublishJob(StreamJob):
    """Publishes one message to ``topic`` for each reading in the Parquet files at ``path``.

    Delivery is at-least-once: a replayed batch is published again.
    """

    path: str
    topic: Topic

    identity = ("sensor_id", "event_time")

    def source(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, schemas.MEASUREMENT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.topic.publish(encode_readings(batch_df))
