"""Tests for message decoding, validation and encoding. The corrupt payloads are synthetic."""

import json
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit, when

from gaugeflow import schemas
from gaugeflow.functions.instants import (
    format_iso_timestamp,
    format_to_minute,
    parse_iso_timestamp,
    utc_date,
)
from gaugeflow.operators.messages import (
    decode_readings,
    encode_readings,
    validate_readings,
)
from gaugeflow.plans.messages import validate_and_write_messages
from gaugeflow.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.building import ABSENT, at, create_dataframe, messages, payload
from tests.comparing import collect_rows
from tests.measuring import measure_task_metrics

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{bad",
    b"null",
    b'"text"',
    b"[" + payload() + b"]",
    payload()[:-1],
    payload() + b" junk",
    payload() + b"," + payload(),
    payload() + b"]",
    payload() + b'],"x":[',
    payload() + b'],"x":[{}',
    payload() + b',{}],"x":[{}',
    payload() + b'],"_closed":true} junk',
    payload() + b",{}]} junk",
    payload().replace(b'"', b"'"),
    payload().replace(b"hall", b"h\xffll"),
    payload().replace(b"25.5", b"NaN"),
    payload().replace(b"}", b",}"),
]

# Each case is (payload, lenient value, strict value, reject reason).
OBJECT_PAYLOAD_CASES = [
    (payload(), 25.5, 25.5, None),
    (b" \n" + payload(battery={"value": 8}) + b"\n", 25.5, 25.5, None),
    (payload(value=-999), -999.0, -999.0, None),
    (payload(value="35.5"), None, 35.5, None),
    (payload(value="-1e2"), None, -100.0, None),
    (payload(unit=""), 25.5, 25.5, None),
    (payload(timestamp="x"), 25.5, 25.5, None),
    (payload(value=None), None, None, "missing_field"),
    (payload(value=ABSENT), None, None, "missing_field"),
    (payload(unit=ABSENT), 25.5, None, "missing_field"),
    (payload(unit=None, value="abc"), None, None, "missing_field"),
    *(
        (payload(value=invalid_value), None, None, "bad_value")
        for invalid_value in ("abc", "", "1d", "NaN", "1e999", True, [1], {})
    ),
    (payload().replace(b"25.5", b"1e999"), math.inf, None, "bad_value"),
]


def collect_in_offset_order(df, *columns):
    return collect_rows(df.orderBy("msg_offset").select(*columns))


def test_payload_is_malformed_unless_single_json_object(spark):
    raw_df = messages(spark, NON_OBJECT_PAYLOADS)
    assert collect_in_offset_order(
        decode_readings(raw_df), *schemas.PAYLOAD_FIELDS, "event_time"
    ) == [(None,) * 7] * len(NON_OBJECT_PAYLOADS)
    assert set(collect_in_offset_order(validate_readings(raw_df), "reject_reason")) == {
        ("malformed_json",)
    }


def test_lenient_decoder_preserves_valid_fields(spark):
    decoded_df = decode_readings(
        messages(spark, [case[0] for case in OBJECT_PAYLOAD_CASES])
    )
    assert collect_in_offset_order(decoded_df, "sensor_id", "value") == [
        ("t-1", case[1]) for case in OBJECT_PAYLOAD_CASES
    ]


def test_strict_decoder_reports_first_error_and_nulls_rejected_readings(spark):
    validated_df = validate_readings(
        messages(spark, [case[0] for case in OBJECT_PAYLOAD_CASES])
    )
    expected = [
        (None if reason else "t-1", value, reason)
        for _, _, value, reason in OBJECT_PAYLOAD_CASES
    ]
    assert (
        collect_in_offset_order(validated_df, "sensor_id", "value", "reject_reason")
        == expected
    )


def test_strict_decoder_raises_with_fail_on_invalid(spark):
    assert (
        validate_readings(messages(spark, [payload()]), fail_on_invalid=True).count()
        == 1
    )
    mixed_df = messages(spark, [payload(), payload(value="x")])
    with pytest.raises(SparkRuntimeException, match="offset 1: bad_value"):
        validate_readings(mixed_df, fail_on_invalid=True).count()


def test_quarantine_preserves_raw_payload(spark, tmp_path):
    validate_and_write_messages(
        messages(spark, [payload(), b"\xff{"]), str(tmp_path / "sorted")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "sorted" / "verdict=quarantined"))
    assert collect_in_offset_order(quarantine_df, "payload", "reject_reason") == [
        (b"\xff{", "malformed_json")
    ]


def test_writes_messages_by_verdict_without_buffering(spark, tmp_path):
    raw_df = messages(spark, [payload(), b"{bad"] * 50)
    output_path = str(tmp_path / "sorted")
    assert (
        measure_task_metrics(
            spark, lambda: validate_and_write_messages(raw_df, output_path)
        ).task_memory
        == 0
    )
    counts_df = spark.read.parquet(output_path).groupBy("verdict").count()
    assert dict(collect_rows(counts_df)) == {"valid": 50, "quarantined": 50}


def test_parse_iso_timestamp_requires_valid_date_and_time(spark):
    equivalent_inputs = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30",
        "2025-03-09T02:30Z",
        "2025-03-09T02:30:00.000Z",
    ]
    equivalent_inputs += [
        "2025-03-09T11:30:00+09:00",
        "2025-03-09T11:30+0900",
        "2025-03-08T23:30:00-03",
    ]
    invalid_inputs = [
        "",
        "02:30:00",
        "2025-03-09",
        "1741618852329",
        "2025-02-30T00:00:00Z",
        "2025-03-09T02:30:00 EST",
        None,
    ]
    df = create_dataframe(
        spark, [(text,) for text in equivalent_inputs + invalid_inputs], "text STRING"
    )
    parsed = dict(collect_rows(df.select("text", parse_iso_timestamp(col("text")))))
    assert parsed == dict.fromkeys(
        equivalent_inputs, at("2025-03-09T02:30")
    ) | dict.fromkeys(invalid_inputs)


@pytest.mark.parametrize(
    "text", ["2025-03-09T02:30:07.000000", "1969-12-31T23:59:59.000120"]
)
def test_formats_timestamps_in_utc(spark, text):
    df = create_dataframe(spark, [(at(text),)], "at TIMESTAMP")
    formatted = df.select(
        format_iso_timestamp("at"), format_to_minute("at"), utc_date("at")
    ).first()
    assert formatted == (f"{text}Z", text[:16].replace("T", " "), at(text).date())


def test_encoding_rounds_half_to_even_and_includes_null_fields(spark):
    readings = [
        ('t"1', "온도", None, 0.125, "", at("2025-03-04T05:06:07")),
        ("", None, None, math.nan, None, None),
    ]
    (key, body), (null_key, empty_body) = collect_rows(
        encode_readings(create_dataframe(spark, readings, schemas.MEASUREMENT_SCHEMA))
    )
    assert (key, null_key) == (b't"1', None)
    assert list(json.loads(body).values()) == [
        't"1',
        "온도",
        None,
        0.12,
        "",
        "2025-03-04T05:06:07.000000+00:00",
    ]
    assert json.loads(empty_body) == dict.fromkeys(schemas.PAYLOAD_FIELDS) | {
        "sensor_id": ""
    }


def test_publish_partitions_by_key_with_contiguous_offsets(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))
    key = when(col("id") % 7 > 0, col("id") % 7).cast("string").cast("binary")
    batch_df = spark.range(0, 90, 1, 4).select(
        key, col("id").cast("string").cast("binary")
    )
    topic.deliver(messages(spark, [b"recorded"], first_offset=40))
    topic.publish(batch_df.toDF("msg_key", "payload"))
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        topic.publish(batch_df.toDF("msg_key", "payload"))

    published = topic.read(spark).collect()
    assert len(published) == 181
    assert len({row.msg_partition for row in published if row.msg_key == b"1"}) == 1
    for partition, first_offset in enumerate([40, 0, 0]):
        offsets = sorted(
            row.msg_offset for row in published if row.msg_partition == partition
        )
        assert offsets == list(range(first_offset, first_offset + len(offsets)))


def test_publish_does_not_reread_messages_at_full_size(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    count = 20_000
    body = concat(lit(payload()), col("id").cast("string").cast("binary"))
    batch_df = (
        spark.range(0, count, 1, 1).select(lit(b"t-1"), body).toDF("msg_key", "payload")
    )
    metrics = measure_task_metrics(spark, lambda: topic.publish(batch_df))
    assert metrics.task_input < count * len(payload()) / 3
    published_df = (
        topic.read(spark).orderBy("msg_offset").select("msg_offset", "payload")
    )
    assert collect_rows(published_df) == [
        (n, payload() + b"%d" % n) for n in range(count)
    ]


def test_open_topic_selects_topic_type_from_uri():
    assert open_topic("s3a://bucket/topic", 5) == FolderTopic(
        "s3a://bucket/topic", files_per_batch=5
    )
    assert open_topic("kafka://a:9092") == KafkaTopic("a:9092", "sensor-raw")
    assert open_topic("kafka://a:9092,b:9092/raw", 100, 8, "alerts").reader_options(
        "latest"
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
        "minPartitions": "8",
        "groupIdPrefix": "alerts",
    }


def test_from_kafka_converts_records_to_message_schema(spark):
    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    kafka_df = create_dataframe(
        spark,
        [(b"t-1", payload(), "sensor-raw", 0, 0, at("2025-03-09T12:00"))],
        kafka_schema,
    )
    expected_df = messages(spark, [payload()])
    assert (from_kafka(kafka_df).dtypes, collect_rows(from_kafka(kafka_df))) == (
        expected_df.dtypes,
        collect_rows(expected_df),
    )
