"""Convert between raw messages and typed readings.

Statistics use the lenient decoder, which turns invalid input into nulls. Alerts use the strict
decoder, which records a reject reason. Both preserve the original message columns.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    bround,
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    try_validate_utf8,
    when,
)

from gaugeflow.functions.documents import to_json_line, with_json_object
from gaugeflow.functions.evaluation import evaluate_once
from gaugeflow.functions.instants import format_iso_timestamp, parse_iso_timestamp
from gaugeflow.functions.numbers import finite_or_null, parse_decimal
from gaugeflow.schemas import ENVELOPE_COLUMNS, PAYLOAD_FIELDS, SENSOR_COLUMNS

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
BAD_TIMESTAMP = "bad_timestamp"

_PAYLOAD_SCHEMA_TEMPLATE = (
    "sensor_id STRING, sensor_type STRING, location STRING, value {value_type}, unit STRING, "
    "timestamp STRING"
)
_TEXT_FIELDS = tuple(name for name in PAYLOAD_FIELDS if name != "value")


def decode_readings(messages: DataFrame, keep_value_text: bool = False) -> DataFrame:
    """Add the six payload fields and ``event_time`` to every message without dropping any rows.

    ``value`` is null unless it is a JSON number, and all fields are null unless the payload is one
    complete JSON object. ``keep_value_text`` adds ``value_text``, which holds values of other types.
    """
    fields = [
        *PAYLOAD_FIELDS,
        "event_time",
        *(["value_text"] if keep_value_text else []),
    ]
    return _with_event_time(_with_payload_fields(messages)).select(
        *messages.columns, evaluate_once(*fields)
    )


def validate_readings(
    messages: DataFrame, fail_on_invalid: bool = False, timed: bool = False
) -> DataFrame:
    """Add the six payload fields to valid messages and a ``reject_reason`` to invalid ones.

    A valid payload is a JSON object with all six fields and a finite value, quoted or not. With
    ``timed``, its timestamp must also be parseable and is added as ``event_time``. With
    ``fail_on_invalid``, evaluating the result raises an error that identifies an invalid message.
    """
    fields, parsed = list(PAYLOAD_FIELDS), _with_payload_fields(messages)
    null_checks = [*map(isnull, _TEXT_FIELDS), isnull("value") & isnull("value_text")]
    reject_reason = (
        when(~col("_is_object"), MALFORMED_JSON)
        .when(functools.reduce(operator.or_, null_checks), MISSING_FIELD)
        .when(isnull("_number"), BAD_VALUE)
    )
    if timed:
        fields, parsed = [*fields, "event_time"], _with_event_time(parsed)
        reject_reason = reject_reason.when(isnull("event_time"), BAD_TIMESTAMP)
    numeric_value = finite_or_null(coalesce("value", parse_decimal(col("value_text"))))
    validated = (
        parsed.withColumn("_number", numeric_value)
        .withColumns({"reject_reason": reject_reason, "value": col("_number")})
        .select(*messages.columns, evaluate_once(*fields, "reject_reason"))
    )
    is_valid = isnull("reject_reason")
    if fail_on_invalid:
        validated = validated.filter(
            assert_true(is_valid, _format_validation_error()).isNull()
        )
    return validated.withColumns({name: when(is_valid, col(name)) for name in fields})


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that have no ``reject_reason``."""
    return validated.filter(isnull("reject_reason")).drop("reject_reason")


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the raw invalid messages with their ``reject_reason``."""
    return validated.filter(isnotnull("reject_reason")).select(
        *ENVELOPE_COLUMNS, "reject_reason"
    )


def clear_valid_payloads(validated: DataFrame) -> DataFrame:
    """Set successfully decoded payloads to null before the rows are cached or stored."""
    return validated.withColumn(
        "payload", when(isnotnull("reject_reason"), col("payload"))
    )


def usable_readings(messages: DataFrame) -> DataFrame:
    """Return the readings from valid messages that have a parseable timestamp."""
    return filter_valid(validate_readings(messages, timed=True))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading as a message (``msg_key``, ``payload``) keyed by sensor ID.

    The value is rounded half-even to two decimals. JSON does not support NaN or infinity, so those
    become null.
    """
    payload = to_json_line(
        *SENSOR_COLUMNS,
        bround(finite_or_null(col("value")), 2).alias("value"),
        "unit",
        format_iso_timestamp("event_time", zone="+00:00").alias("timestamp"),
    )
    key = nullif("sensor_id", lit(""))
    return readings.select(
        key.cast("binary").alias("msg_key"), payload.cast("binary").alias("payload")
    )


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    """Parse the payload into columns, storing a value that is not a JSON number in ``value_text``.

    Nearly all payloads parse with a numeric value. Only those that fail are parsed a second time.
    """
    json_text = try_validate_utf8(col("payload").cast("string"))
    fallback_text = when(isnull("_typed"), json_text)
    parsed = with_json_object(
        messages,
        "_typed",
        json_text,
        _PAYLOAD_SCHEMA_TEMPLATE.format(value_type="DOUBLE"),
    )
    parsed = with_json_object(
        parsed,
        "_loose",
        fallback_text,
        _PAYLOAD_SCHEMA_TEMPLATE.format(value_type="STRING"),
    )
    fields = {
        name: coalesce(f"_typed.{name}", f"_loose.{name}") for name in _TEXT_FIELDS
    }
    return parsed.withColumns(
        {
            **fields,
            "value": col("_typed.value"),
            "value_text": col("_loose.value"),
            "_is_object": isnotnull("_typed") | isnotnull("_loose"),
        }
    )


def _with_event_time(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_time", parse_iso_timestamp(col("timestamp")))


def _format_validation_error() -> Column:
    return format_string(
        "invalid message at partition %d, offset %d: %s",
        "msg_partition",
        "msg_offset",
        "reject_reason",
    )
