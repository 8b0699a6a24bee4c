"""Helpers for building small test inputs."""

import json
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.runtime import MAX_ROWS_PER_TASK, SEGMENT_ROWS
from gaugeflow.skewsafe.band_join import SHARD_ROWS
from gaugeflow.skewsafe.tiles import BLOCK_MEMBERS

# Size limits low enough that small inputs exercise the code paths meant for large ones.
SMALL_LIMITS_CONF = {
    SEGMENT_ROWS.key: "30",
    MAX_ROWS_PER_TASK.key: "150",
    BLOCK_MEMBERS.key: "2",
    SHARD_ROWS.key: "2",
}

BASE_READING = {
    "sensor_id": "t-1",
    "sensor_type": "temperature",
    "location": "hall",
    "value": 25.5,
    "unit": "celsius",
    "timestamp": "2025-03-09T10:30:00Z",
}
ABSENT = object()

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(timestamp: str) -> datetime:
    """Parse a timezone-naive ISO-8601 timestamp, which these tests always treat as UTC."""
    return datetime.fromisoformat(timestamp)


def parse_utc(timestamp: str) -> datetime:
    return at(timestamp).replace(tzinfo=UTC)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def payload(**overrides) -> bytes:
    """Serialize the base reading with ``overrides`` to JSON, omitting fields set to ``ABSENT``."""
    fields = {
        name: value
        for name, value in (BASE_READING | overrides).items()
        if value is not ABSENT
    }
    return json.dumps(fields).encode()


def messages(
    spark: SparkSession, payloads: list[bytes | None], first_offset: int = 0
) -> DataFrame:
    received_at = at("2025-03-09T12:00")
    rows = [
        ("sensor-raw", 0, offset, received_at, b"t-1", body)
        for offset, body in enumerate(payloads, first_offset)
    ]
    return create_dataframe(spark, rows, schemas.MESSAGE_SCHEMA)
