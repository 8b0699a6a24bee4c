"""Tests for window statistics in a single batch and across streaming micro-batches."""

import logging
import statistics
from dataclasses import replace
from random import Random
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_seconds

from gaugeflow import schemas
from gaugeflow.functions.instants import HOUR, MINUTE
from gaugeflow.operators.messages import decode_readings
from gaugeflow.operators.stats import (
    Grain,
    accumulate_stats,
    combine_stats,
    history_stats,
    partial_stats,
    window_stats,
)
from gaugeflow.runtime import session_settings
from gaugeflow.sources.batch_log import BatchLog
from gaugeflow.sources.stats_table import StatsTable
from gaugeflow.sources.topics import FolderTopic
from gaugeflow.streaming.drill import crash_after_writing
from gaugeflow.streaming.groups import ConsumerGroup, compute_consumer_lag
from gaugeflow.streaming.stats import AccumulatingStatsJob, ReplacingStatsJob
from gaugeflow.streaming.stats_history import StatsHistory, UnknownVersionError
from tests.building import at, create_dataframe, messages, payload, parse_utc
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measure_dataframe_metrics

ON_TIME_READINGS = {
    "10:00:00": 20,
    "10:20:00": 22,
    "10:30:00": None,
    "10:59:59.999999": 24,
    "11:00:00": 25,
}
LATE_READINGS = {"10:45:00": 30}

FIRST_HOUR_ON_TIME_STATS = (at("2025-03-09T10:00"), 22.0, 20.0, 24.0, 2.0, 4)
FIRST_HOUR_COMPLETE_STATS = (
    at("2025-03-09T10:00"),
    24.0,
    20.0,
    30.0,
    statistics.stdev([20, 22, 24, 30]),
    5,
)
FIRST_HOUR_LATE_ONLY_STATS = (at("2025-03-09T10:00"), 30.0, 30.0, 30.0, None, 1)
SECOND_HOUR_STATS = (at("2025-03-09T11:00"), 25.0, 25.0, 25.0, None, 1)


def create_message_batch(spark, values_by_time: dict, first_offset: int = 0):
    payloads = [
        payload(timestamp=f"2025-03-09T{time}Z", value=value)
        for time, value in values_by_time.items()
    ]
    return messages(spark, [*payloads, payload(timestamp="unsynced")], first_offset)


def figures(stats_df):
    return stats_df.select("window_start", *schemas.STATS_METRIC_COLUMNS)


def create_job(spark, tmp_path, job_type):
    topic = FolderTopic(str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "progress")
    return job_type(topic=topic, table=StatsTable.scratch(spark), checkpoint=checkpoint)


def test_windows_are_half_open_and_nulls_only_affect_count(spark):
    stats_df = window_stats(
        decode_readings(create_message_batch(spark, ON_TIME_READINGS)),
        now=lit(parse_utc("2025-03-10T00:00")),
    )
    assert_same_rows(figures(stats_df), [FIRST_HOUR_ON_TIME_STATS, SECOND_HOUR_STATS])
    assert set(collect_rows(stats_df.select("processed_at"))) == {
        (at("2025-03-10T00:00"),)
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-90, 90), st.none() | st.floats(-1e3, 1e3), st.integers(0, 2)
        ),
        min_size=20,
    )
)
def test_combined_partial_stats_match_single_pass_result(spark, points):
    start = at("1970-01-01T00:00")
    rows = [
        (None, "t", "", value, str(batch_id), start + minute * MINUTE)
        for minute, value, batch_id in points
    ]
    readings_df = create_dataframe(spark, rows, schemas.MEASUREMENT_SCHEMA)
    partial_dfs = [
        partial_stats(readings_df.filter(col("unit") == batch_id)) for batch_id in "012"
    ]
    combined_df = combine_stats(
        partial_dfs[0].union(partial_dfs[1]).union(partial_dfs[2])
    )
    assert_same_rows(
        figures(combined_df), collect_rows(figures(window_stats(readings_df)))
    )


def test_combined_stddev_is_numerically_stable_for_large_values(spark):
    rng = Random(5)
    values = [1e8 + rng.random() for _ in range(200)]
    rows = [
        ("p", None, None, value, str(rng.randrange(9)), at("2025-03-09T10:00"))
        for value in values
    ]
    per_unit_grain = Grain(keys=(*schemas.SENSOR_COLUMNS, "unit"))
    combined = combine_stats(
        partial_stats(
            create_dataframe(spark, rows, schemas.MEASUREMENT_SCHEMA), per_unit_grain
        )
    ).first()
    assert combined.stddev_value == pytest.approx(statistics.stdev(values), rel=1e-6)


@pytest.mark.parametrize("slide", [5, 15, 60])
def test_sliding_windows_handle_gaps_long_ranges_and_repeated_panes(spark, slide):
    rng = Random(2)
    epoch = at("1970-01-01T00:00")
    grain = Grain(HOUR, ("unit",), slide * MINUTE)
    rows = [(None, None, None, 1.0, "a", None)] * 2
    values_by_window = {}
    for minute in [*range(-70, 70, 7), *rng.choices(range(-3000, 3000), k=300)]:
        unit = rng.choice(["a", None])
        value = rng.gauss(1000, 5)
        rows.append((None, None, None, value, unit, epoch + minute * MINUTE))
        for start in range(minute // slide * slide, minute - 60, -slide):
            values_by_window.setdefault((unit, epoch + start * MINUTE), []).append(
                value
            )
    expected = [
        (
            *key,
            statistics.fmean(v),
            min(v),
            max(v),
            statistics.stdev(v) if v[1:] else None,
            len(v),
        )
        for key, v in values_by_window.items()
    ]

    def compute_partials(batch_rows: list[tuple]):
        return partial_stats(
            create_dataframe(spark, batch_rows, schemas.MEASUREMENT_SCHEMA), grain
        )

    columns = ["unit", "window_start", *schemas.STATS_METRIC_COLUMNS]
    partials_df = compute_partials(rows[::2]).union(compute_partials(rows[1::2]))
    assert_same_rows(combine_stats(partials_df, grain)[columns], expected)
    null_window_row = ("a", None, 1.0, 1.0, 1.0, 0.0, 2)
    assert_same_rows(
        accumulate_stats(None, compute_partials(rows), grain)[columns],
        [*expected, null_window_row],
    )


def test_panes_are_not_replicated_per_sliding_window(spark):
    num_panes = 2000
    event_time = timestamp_seconds(col("id") * 900).alias("event_time")
    readings_df = spark.range(num_panes).select(
        event_time, col("id").cast("double").alias("value")
    )
    stats_df = window_stats(readings_df, Grain(HOUR, (), slide=15 * MINUTE))
    assert stats_df.count() == num_panes + 3
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert measure_dataframe_metrics(stats_df).shuffled_rows < 2.1 * num_panes


@pytest.mark.parametrize("slide", [25 * MINUTE, 2 * HOUR, -MINUTE])
def test_window_duration_must_be_multiple_of_slide(slide):
    with pytest.raises(ValueError, match="multiple of the slide"):
        Grain(HOUR, slide=slide)


@pytest.mark.parametrize(
    ("job_type", "reopened"),
    [
        (AccumulatingStatsJob, FIRST_HOUR_COMPLETE_STATS),
        (ReplacingStatsJob, FIRST_HOUR_LATE_ONLY_STATS),
    ],
)
def test_late_reading_updates_only_its_window(spark, tmp_path, job_type, reopened):
    job = create_job(spark, tmp_path, job_type)
    job.topic.deliver(create_message_batch(spark, ON_TIME_READINGS))
    job.run(spark)
    before = sorted(collect_rows(job.table.read(spark)))

    job.topic.deliver(create_message_batch(spark, LATE_READINGS, first_offset=10))
    job.run(spark)
    after = sorted(collect_rows(job.table.read(spark)))
    assert_same_rows(figures(job.table.read(spark)), [reopened, SECOND_HOUR_STATS])
    assert after[0][-1] > before[0][-1]
    assert after[1] == before[1]


def test_replacing_job_inserts_null_key_once_per_batch_after_crash(spark, tmp_path):
    job = create_job(spark, tmp_path, ReplacingStatsJob)
    job.topic.deliver(messages(spark, [payload(location=None)]))
    assert crash_after_writing(spark, job)
    job.run(spark)
    assert job.table.read(spark).count() == 1
    for payloads in ([], [payload(location=None)]):
        job.topic.deliver(messages(spark, payloads, first_offset=1))
        job.run(spark)
    assert job.table.read(spark).count() == 2


def test_rejects_grain_change_for_existing_checkpoint(spark, tmp_path):
    job = create_job(spark, tmp_path, AccumulatingStatsJob)
    job.prepare(spark)
    with pytest.raises(ValueError, match="other windows or keys"):
        replace(job, grain=Grain(MINUTE)).prepare(spark)


def test_job_records_batch_history_and_preserves_existing_rows(spark, tmp_path, caplog):
    job = create_job(spark, tmp_path, AccumulatingStatsJob)
    existing_df = window_stats(
        decode_readings(messages(spark, [payload(sensor_id="backfilled")]))
    )
    job.table.append(existing_df)
    caplog.set_level(logging.INFO, "gaugeflow")
    for batch_df in (
        create_message_batch(spark, ON_TIME_READINGS),
        messages(spark, []),
        create_message_batch(spark, LATE_READINGS, 10),
    ):
        job.topic.deliver(batch_df)
        job.run(spark)
    files = job.table.read(spark).inputFiles()
    job.run(spark)

    assert job.table.read(spark).inputFiles() == files
    assert_same_rows(
        figures(job.table.read(spark)),
        [
            FIRST_HOUR_COMPLETE_STATS,
            SECOND_HOUR_STATS,
            *collect_rows(figures(existing_df)),
        ],
    )
    history = StatsHistory.at(spark, job.checkpoint)
    versions_df = history.versions(spark).select("version", "rows_written", "messages")
    assert_same_rows(versions_df, [(0, 1, None), (1, 2, 6), (3, 1, 2)])
    assert_same_rows(
        figures(history.as_of(spark, 0)), collect_rows(figures(existing_df))
    )
    assert_same_rows(
        figures(history.as_of(spark, 2)),
        [
            FIRST_HOUR_ON_TIME_STATS,
            SECOND_HOUR_STATS,
            *collect_rows(figures(existing_df)),
        ],
    )
    with pytest.raises(UnknownVersionError, match="latest is 3"):
        history.as_of(spark, 4)
    for expected_log in (
        "batch 0: merged 6 messages",
        "batch 1 is empty",
        '"avg_value":24.0',
    ):
        assert expected_log in caplog.text


@pytest.mark.parametrize("writer", ["backfill", "another"])
def test_merges_reading_into_stored_window_exactly_once_after_crash(
    spark, tmp_path, writer
):
    job = create_job(spark, tmp_path, AccumulatingStatsJob)
    readings_df = decode_readings(
        create_message_batch(spark, ON_TIME_READINGS)
    ).withColumnRenamed("msg_offset", "reading_id")
    if writer == "backfill":
        job.table.upsert(history_stats(readings_df))
    else:
        job.table.append(window_stats(readings_df.dropna(subset="value")))
    job.topic.deliver(create_message_batch(spark, LATE_READINGS))
    assert crash_after_writing(spark, job)
    job.run(spark)
    merged_stats = (*FIRST_HOUR_COMPLETE_STATS[:-1], 5 if writer == "backfill" else 4)
    assert_same_rows(figures(job.table.read(spark)), [merged_stats, SECOND_HOUR_STATS])


def test_offset_reset_processes_skipped_messages_without_double_counting(
    spark, tmp_path
):
    base_job = create_job(spark, tmp_path, AccumulatingStatsJob)
    group = ConsumerGroup(spark, str(tmp_path / "groups"), "stats")

    def create_group_job(**options):
        return replace(
            base_job,
            replays=group.previous_checkpoint(),
            **group.job_options(),
            **options,
        )

    def collect_consumer_lag():
        return collect_rows(compute_consumer_lag(spark, group.root, base_job.topic))

    base_job.topic.deliver(create_message_batch(spark, ON_TIME_READINGS))
    create_group_job(from_latest=True).run(spark)
    base_job.topic.deliver(create_message_batch(spark, LATE_READINGS, first_offset=10))
    assert crash_after_writing(spark, create_group_job())
    assert collect_consumer_lag() == [("stats", 0, 0, 2, 6, 12)]
    with pytest.raises(RuntimeError, match="middle of a batch"):
        group.reset()
    create_group_job().run(spark)

    for table in (base_job.table, base_job.table, StatsTable.scratch(spark)):
        group.reset()
        create_group_job(table=table).run(spark)
        assert_same_rows(
            figures(table.read(spark)), [FIRST_HOUR_COMPLETE_STATS, SECOND_HOUR_STATS]
        )
    assert collect_consumer_lag() == [("stats", 0, 8, 0, 12, 12)]


def test_log_rows_read_per_batch_stay_constant(spark, tmp_path, monkeypatch):
    def read_and_record_count(log, session, folders):
        df = original_read(log, session, folders)
        row_counts.append(
            sum(
                pq.read_metadata(urlsplit(file).path).num_rows
                for file in df.inputFiles()
            )
        )
        return df

    job = create_job(spark, tmp_path, AccumulatingStatsJob)
    original_read = BatchLog._read
    row_counts = []
    monkeypatch.setattr(BatchLog, "_read", read_and_record_count)
    job.prepare(spark)
    values_by_time = {f"{n // 3:02}:{n % 3}0:00": n * n % 7 or None for n in range(50)}
    for batch_id, (time, value) in enumerate(values_by_time.items()):
        job.process(create_message_batch(spark, {time: value}).coalesce(1), batch_id)
    assert row_counts == [2] * 50
    expected_df = window_stats(
        decode_readings(create_message_batch(spark, values_by_time))
    )
    assert_same_rows(figures(job.table.read(spark)), collect_rows(figures(expected_df)))
