"""Explicit schemas for all data that the jobs read or share. Schema inference is never used."""

MESSAGE_SCHEMA = (
    "topic STRING, msg_partition BIGINT, msg_offset BIGINT, broker_time TIMESTAMP, "
    "msg_key BINARY, payload BINARY"
)
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
ENVELOPE_COLUMNS = ("topic", *MESSAGE_ID_COLUMNS, "broker_time", "msg_key", "payload")
REJECTED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, reject_reason STRING"

SENSOR_COLUMNS = ("sensor_id", "sensor_type", "location")
# The fields of a message's JSON payload, in serialization order.
PAYLOAD_FIELDS = (*SENSOR_COLUMNS, "value", "unit", "timestamp")

MEASUREMENT_SCHEMA = (
    "sensor_id STRING, sensor_type STRING, location STRING, value DOUBLE, unit STRING, "
    "event_time TIMESTAMP"
)
READING_SCHEMA = f"reading_id BIGINT, {MEASUREMENT_SCHEMA}"
RULE_SCHEMA = "sensor_type STRING, normal_min DOUBLE, normal_max DOUBLE"
REGISTRY_SCHEMA = "sensor_id STRING, sensor_type STRING, location STRING, unit STRING, interval_s BIGINT"
INSPECTION_SCHEMA = (
    "inspection_id BIGINT, sensor_id STRING, inspected_on DATE, faulty BOOLEAN"
)

STATS_KEY = ("window_start", *SENSOR_COLUMNS)
STATS_METRIC_COLUMNS = (
    "avg_value",
    "min_value",
    "max_value",
    "stddev_value",
    "reading_count",
)

SNAPSHOT_ID_SCHEMA = "snapshot_id BIGINT, cluster_id STRING, captured_at TIMESTAMP"
SNAPSHOT_SCHEMA = f"{SNAPSHOT_ID_SCHEMA}, payload STRING"
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"


def stats_schema(keys: tuple[str, ...] = SENSOR_COLUMNS) -> str:
    """Return the DDL schema for window statistics grouped by the string columns ``keys``."""
    return (
        "window_start TIMESTAMP, window_end TIMESTAMP, "
        + "".join(f"{key} STRING, " for key in keys)
        + "avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE, stddev_value DOUBLE, "
        "reading_count BIGINT, processed_at TIMESTAMP"
    )


STATS_SCHEMA = stats_schema()
STATS_BATCH_SCHEMA = f"batch_id BIGINT, {STATS_SCHEMA}, unit STRING"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [field.split()[0] for field in schema.split(",")]
