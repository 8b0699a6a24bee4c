"""Tests for alert detection, formatting and file output."""

import json
import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from gaugeflow import schemas
from gaugeflow.functions.instants import HOUR, MINUTE
from gaugeflow.operators import alerts
from gaugeflow.operators.messages import usable_readings
from gaugeflow.operators.readings import format_readings
from gaugeflow.plans import alert_jobs, alert_jobs_sql
from gaugeflow.sources.alert_files import MEBIBYTE, AlertFiles
from gaugeflow.sources.rules import read_rules
from gaugeflow.sources.topics import FolderTopic
from gaugeflow.streaming.alerts import AlertJob, alert_log, quarantine_log
from gaugeflow.streaming.rolling import RollingAlertJob
from tests.building import create_dataframe, messages, payload, parse_utc
from tests.comparing import assert_same_rows, collect_rows, run_sql

HIGH_TEMPERATURE_PAYLOAD = payload(value=35.5)


def build_alerts(spark, payloads):
    alerts_df = alerts.detect_alerts(
        usable_readings(messages(spark, payloads)), read_rules(spark)
    )
    return alerts.with_alert_metadata(alerts_df, lit(parse_utc("2025-03-10T01:00")))


def build_job_kwargs(work_dir: Path) -> dict:
    return {
        "topic": FolderTopic(str(work_dir / "topic")),
        "quarantine": quarantine_log(str(work_dir / "quarantine")),
        "checkpoint": str(work_dir / "progress"),
    }


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.rglob("*.json")
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_alerts_require_exact_sensor_type_and_value_strictly_out_of_range(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(alerts, "MAX_BROADCAST_RULES", broadcast_limit)
    alerting = [
        ("temperature", 35.5, "HIGH", 30.0),
        ("temperature", 19.99, "LOW", 20.0),
        ("temperature", math.inf, "HIGH", 30.0),
        ("humidity", 70.01, "HIGH", 70.0),
        ("pressure", 999.99, "LOW", 1000.0),
    ]
    non_alerting = [("temperature", value) for value in (20.0, 30.0, math.nan, None)]
    non_alerting += [
        (sensor_type, 45.0) for sensor_type in ("Temperature", "vibration", None)
    ]
    readings_df = create_dataframe(
        spark,
        [row[:2] for row in alerting] + non_alerting,
        "sensor_type STRING, value DOUBLE",
    )
    assert_same_rows(alerts.detect_alerts(readings_df, read_rules(spark)), alerting)
    with pytest.raises(ValueError, match="more than one"):
        alerts.detect_alerts(
            readings_df,
            create_dataframe(
                spark, [("a", 0.0, 1.0), ("a", 0.0, 2.0)], schemas.RULE_SCHEMA
            ),
        )


def test_operators_support_streaming_dataframes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    output_path = str(tmp_path / "alerts")
    topic.deliver(messages(spark, [payload(), HIGH_TEMPERATURE_PAYLOAD]))
    stream_df = alerts.detect_alerts(
        usable_readings(topic.stream(spark)), read_rules(spark)
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_rows(
        spark.read.parquet(output_path).select("msg_offset", "alert_type")
    ) == [(1, "HIGH")]


def test_formats_alerts_and_readings_as_text(spark):
    alerts_df = build_alerts(spark, [payload(value=2.675)])
    assert (
        alerts.format_alerts(alerts_df).first().message
        == "ALERT[LOW] t-1: 2.68 celsius (threshold: 20.00) at hall"
    )
    null_value_df = alerts_df.withColumn("value", lit(None).cast("double"))
    assert format_readings(null_value_df).first().message == (
        "SensorReading{sensorId='t-1', type='temperature', value=null, location='hall'}"
    )


def test_alert_ids_are_stable_on_replay_and_unique_for_identical_payloads(spark):
    first, second = (
        [
            row.alert_id
            for row in build_alerts(
                spark, [HIGH_TEMPERATURE_PAYLOAD, HIGH_TEMPERATURE_PAYLOAD]
            ).collect()
        ]
        for _ in range(2)
    )
    assert first == second and first[0] != first[1]
    assert str(uuid.UUID(first[0])) == first[0] and uuid.UUID(first[0]).version == 3


def test_files_respect_size_limit_with_variable_length_records(spark, tmp_path):
    alerts_df = build_alerts(
        spark, [payload(value=99, location="창고" * (n % 7 * 40)) for n in range(80)]
    )
    AlertFiles(str(tmp_path), max_bytes=8_000).append(alerts_df, batch_id=0)
    assert max(path.stat().st_size for path in tmp_path.rglob("*.json")) <= 8_000
    documents = read_json_lines(tmp_path / "day=2025-03-10")
    assert len(documents) == 80
    assert list(documents[0]) == list(alerts.DOCUMENT_FIELDS)
    assert documents[0]["detectedAt"] == "2025-03-10T01:00:00Z"


def test_occasional_large_alerts_do_not_cause_small_files(spark, tmp_path):
    large_payload = payload(value=99, location="x" * 40_000)
    alerts_df = build_alerts(
        spark,
        [
            large_payload if n % 668 == 0 else HIGH_TEMPERATURE_PAYLOAD
            for n in range(20_030)
        ],
    )
    for _ in range(2):
        AlertFiles(str(tmp_path)).append(alerts_df, batch_id=0)
    file_sizes = [path.stat().st_size for path in tmp_path.rglob("*.json")]
    assert len(read_json_lines(tmp_path)) == 20_030
    assert len(file_sizes) <= 12 and max(file_sizes) <= MEBIBYTE


def test_crash_while_skipping_backlog_does_not_lose_later_alerts(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("crash")

    job = AlertJob(
        alerts=alert_log(str(tmp_path / "log")),
        from_latest=True,
        **build_job_kwargs(tmp_path),
    )
    job.topic.deliver(messages(spark, [HIGH_TEMPERATURE_PAYLOAD] * 2))
    with pytest.raises(StreamingQueryException, match="crash"):
        job.topic.tail(spark, job.checkpoint, fail_batch)
    job.topic.deliver(messages(spark, [HIGH_TEMPERATURE_PAYLOAD], first_offset=2))
    job.run(spark)
    # Simulate a crash after skipping the backlog but before writing the marker file.
    Path(job.checkpoint, "backlog-skipped").unlink()
    job.topic.deliver(messages(spark, [HIGH_TEMPERATURE_PAYLOAD], first_offset=3))
    job.run(spark)
    assert_same_rows(job.alerts.read(spark).select("msg_offset"), [(2,), (3,)])


def test_checkpoint_takes_precedence_over_from_latest(spark, tmp_path):
    log = alert_log(str(tmp_path / "log"))
    for offset, from_latest in enumerate([False, True]):
        job = AlertJob(
            alerts=log, from_latest=from_latest, **build_job_kwargs(tmp_path)
        )
        job.topic.deliver(messages(spark, [HIGH_TEMPERATURE_PAYLOAD], offset))
        job.run(spark)
    assert log.read(spark).count() == 2


def test_tailing_empty_topic_processes_all_later_messages(spark, tmp_path, capsys):
    (tmp_path / "topic").mkdir()
    job = AlertJob(
        alerts=alert_log(str(tmp_path / "log")),
        from_latest=True,
        echo=True,
        **build_job_kwargs(tmp_path),
    )
    job.run(spark)
    job.topic.deliver(
        messages(spark, [HIGH_TEMPERATURE_PAYLOAD, payload(), payload(value="hot")])
    )
    job.run(spark)
    assert collect_rows(job.alerts.read(spark).select("msg_offset", "alert_type")) == [
        (0, "HIGH")
    ]
    quarantined_df = job.quarantine.read(spark).select("msg_offset", "reject_reason")
    assert collect_rows(quarantined_df) == [(2, "bad_value")]
    assert (
        "ALERT[HIGH] t-1: 35.50 celsius (threshold: 30.00) at hall"
        in capsys.readouterr().out
    )


class TestRolling:
    def commit(self, spark, work_dir: Path, count: int, **policy) -> RollingAlertJob:
        """Commit ``count`` more alerts without triggering the job's final roll."""
        files = AlertFiles(str(work_dir / "files"), max_bytes=2_000)
        job = RollingAlertJob(
            alerts=alert_log(str(work_dir / "open")),
            files=files,
            **policy,
            **build_job_kwargs(work_dir),
        )
        job.topic.publish(messages(spark, [HIGH_TEMPERATURE_PAYLOAD] * count))
        job.start(spark).awaitTermination()
        return job

    @pytest.mark.parametrize(("policy", "minutes"), [({}, 2), ({"max_idle": HOUR}, 5)])
    def test_publishes_alerts_only_after_idle_or_age_limit(
        self, spark, tmp_path, policy, minutes
    ):
        start_time = datetime.now(UTC)
        job = self.commit(spark, tmp_path, 2, **policy)
        assert not job.roll(spark, now=start_time + minutes * MINUTE)
        assert read_json_lines(tmp_path / "files") == []
        assert job.roll(spark, now=datetime.now(UTC) + minutes * MINUTE)
        assert not job.roll(spark, closing=True)
        assert len(read_json_lines(tmp_path / "files")) == 2

    def test_rolls_immediately_at_size_limit(self, spark, tmp_path):
        assert not self.commit(spark, tmp_path, 4).roll(spark)
        assert self.commit(spark, tmp_path, 5).roll(spark)
        assert len(read_json_lines(tmp_path / "files")) == 9

    def test_roll_is_idempotent_after_crash(self, spark, tmp_path):
        job = self.commit(spark, tmp_path, 2)
        job.roll(spark, closing=True)
        # Simulate a crash after moving the files into place but before writing the marker file.
        Path(job.checkpoint, "rolled/0").unlink()
        self.commit(spark, tmp_path, 1).run(spark)
        assert (
            len({line["alertId"] for line in read_json_lines(tmp_path / "files")}) == 3
        )
        assert len(read_json_lines(tmp_path / "files")) == 3

    def test_file_listing_accounts_for_all_alerts(self, spark, folder):
        file_listing = alert_jobs.alert_file_rolling(spark, folder).collect()
        assert (
            sum(row.alerts for row in file_listing)
            == run_sql(alert_jobs_sql.STREAMED_ALERTS, folder).num_rows
        )
        assert all(0 < row.file_size <= MEBIBYTE for row in file_listing)
