"""Decoding, validating, publishing and auditing messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from gaugeflow.operators import cleaning, messages, sketches, topic_health
from gaugeflow.operators.readings import format_readings, deduplicate_by_reading_id
from gaugeflow.runtime import (
    CONCURRENT_WRITER_SETTINGS,
    new_scratch_path,
    session_settings,
    repartition_small_scan,
)
from gaugeflow.schemas import MESSAGE_ID_COLUMNS, PAYLOAD_FIELDS, SENSOR_COLUMNS
from gaugeflow.sources.dataset import Dataset
from gaugeflow.sources.topics import FolderTopic


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message into a typed reading, with nulls for malformed input."""
    decoded_df = messages.decode_readings(Dataset(spark, folder).messages())
    return decoded_df.select(
        *MESSAGE_ID_COLUMNS, "broker_time", *PAYLOAD_FIELDS, "event_time"
    )


def validate_and_write_messages(
    raw_df: DataFrame, output: str, fail_on_invalid: bool = False
) -> DataFrame:
    """Validate messages and write them to ``output`` in one pass, partitioned by ``verdict``.

    ``output`` must not exist yet. Quarantined messages keep their raw payload. Returns all written
    rows.
    """
    validated_df = messages.clear_valid_payloads(
        messages.validate_readings(raw_df, fail_on_invalid)
    )
    output_df = validated_df.withColumn(
        "verdict", when(isnull("reject_reason"), "valid").otherwise("quarantined")
    )
    with session_settings(raw_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        output_df.write.partitionBy("verdict").parquet(output)
    return raw_df.sparkSession.read.schema(output_df.schema).parquet(output)


def validate_readings(
    spark: SparkSession, folder: str, fail_on_invalid: bool = False
) -> DataFrame:
    """Return each message as a valid reading, or with its reject reason if it was quarantined."""
    raw_df = Dataset(spark, folder).messages()
    output = new_scratch_path(spark, "validated")
    return validate_and_write_messages(raw_df, output, fail_on_invalid).select(
        *MESSAGE_ID_COLUMNS, *PAYLOAD_FIELDS, "reject_reason"
    )


def repair_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recover readings from rejected messages using the message key and the sensor registry."""
    dataset = Dataset(spark, folder)
    return cleaning.repair_messages(dataset.messages(), dataset.registry())


def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each logged reading's sensor type and unit, and replace error codes with null."""
    return cleaning.normalize(Dataset(spark, folder).readings())


def encode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each logged reading as a message key and JSON payload, both cast to strings."""
    encoded_df = messages.encode_readings(
        repartition_small_scan(Dataset(spark, folder).readings(), "reading_id")
    )
    return encoded_df.select(*(col(name).cast("string") for name in encoded_df.columns))


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the logged readings to a new topic, then read them back and decode them."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(
        messages.encode_readings(
            repartition_small_scan(Dataset(spark, folder).readings(), "reading_id")
        )
    )
    return messages.decode_readings(topic.read(spark)).select(
        "topic",
        col("msg_key").cast("string"),
        col("payload").cast("string"),
        *PAYLOAD_FIELDS
    )


def reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the logged readings and format each as one line of text."""
    readings_df = deduplicate_by_reading_id(
        Dataset(spark, folder).readings(), *SENSOR_COLUMNS, "value"
    )
    return format_readings(readings_df).select("reading_id", "message")


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, rejected and resent messages per sender and day."""
    return topic_health.compute_daily_quality(Dataset(spark, folder).messages())


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report offset gaps, out-of-order broker timestamps and key skew per topic partition."""
    return topic_health.audit_offsets(Dataset(spark, folder).envelopes())


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute arrival lag statistics and out-of-order message counts per sensor."""
    return topic_health.compute_lateness(Dataset(spark, folder).messages())


def approx_active_sensors(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Estimate hourly, daily and overall active sensor counts from sketches saved to ``store``."""
    store = store or new_scratch_path(spark, "sender-sketches")
    sketches_df = sketches.hourly_sender_sketches(Dataset(spark, folder).envelopes())
    sketches_df.write.parquet(store)
    return sketches.estimate_active_senders(
        spark.read.schema(sketches_df.schema).parquet(store)
    )


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: senders with at least two percent of the topic's messages."""
    return sketches.find_heavy_hitters(Dataset(spark, folder).envelopes())
