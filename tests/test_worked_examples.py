"""Tests against hand-calculated results, mostly covering each rule's boundary conditions."""

import math

from gaugeflow import schemas
from gaugeflow.functions.instants import HOUR, MICROSECOND, MINUTE, to_micros
from gaugeflow.operators import alert_reports, cleaning, sensor_health, signals, stats
from tests.building import ABSENT, at, create_dataframe, messages, payload
from tests.comparing import assert_same_rows

START_TIME = at("2025-03-08T23:00")


def readings(spark, *points):
    """Build one sensor's readings from (time since ``START_TIME``, value) pairs."""
    rows = [
        (n, "t-1", "temperature", "hall", value, "celsius", START_TIME + elapsed)
        for n, (elapsed, value) in enumerate(points)
    ]
    return create_dataframe(spark, rows, schemas.READING_SCHEMA)


def test_state_duration_is_capped_at_one_hour_and_split_at_midnight(spark):
    rules_df = create_dataframe(
        spark, [("temperature", 20.0, 30.0)], schemas.RULE_SCHEMA
    )
    readings_df = readings(
        spark, (0 * HOUR, 30.0), (40 * MINUTE, 30.5), (3 * HOUR, 19.0), (4 * HOUR, 20.0)
    )
    minute_us = to_micros(MINUTE)
    hour_us = to_micros(HOUR)
    assert_same_rows(
        alert_reports.daily_time_in_range(readings_df, rules_df).drop(
            "sensor_id", "day"
        ),
        [(0, 40 * minute_us, 20 * minute_us, 2 / 3), (hour_us, 0, 40 * minute_us, 0.0)],
    )


def test_resample_interpolates_gaps_of_at_most_two_hours(spark):
    readings_df = readings(
        spark,
        (0 * HOUR, 5.0),
        (0 * HOUR, 0.0),
        (2 * HOUR, 8.0),
        (4 * HOUR + MICROSECOND, 9.0),
    )
    expected = [
        ("t-1", START_TIME + 15 * n * MINUTE, float(n), 0 < n < 8) for n in range(9)
    ]
    assert_same_rows(signals.resample(readings_df), expected)


def test_outage_requires_gap_longer_than_three_intervals(spark):
    registry_df = create_dataframe(
        spark, [("t-1", None, None, None, 600)], schemas.REGISTRY_SCHEMA
    )
    end_offset = HOUR + MICROSECOND
    readings_df = readings(
        spark, (0 * HOUR, 1.0), (30 * MINUTE, None), (end_offset, 1.0)
    )
    expected = [("t-1", START_TIME + 30 * MINUTE, START_TIME + end_offset, 600, 2)]
    assert_same_rows(sensor_health.detect_outages(readings_df, registry_df), expected)


def test_cusum_alarms_once_per_direction_on_step_change_and_requires_24_hours(spark):
    step_points = [(n * HOUR, -1.0 if n < 12 else 1.0) for n in range(24)]
    # Each hour has an absolute z-score of sqrt(23 / 24), so the CUSUM exceeds 5 on the 11th value.
    score = 11 * (math.sqrt(23 / 24) - 0.5)
    expected = [
        ("t-1", START_TIME + 10 * HOUR, "DOWN", score),
        ("t-1", START_TIME + 22 * HOUR, "UP", score),
    ]
    assert_same_rows(
        signals.detect_cusum_alarms(readings(spark, *step_points)), expected
    )
    assert signals.detect_cusum_alarms(readings(spark, *step_points[1:])).isEmpty()


def test_missing_hours_are_reported_only_between_stored_windows(spark):
    rows = [("a", START_TIME + n * HOUR) for n in (0, 1, 1, 4, 6)] + [
        ("b", START_TIME),
        (None, START_TIME + 9 * HOUR),
    ]
    gaps_df = stats.find_missing_hours(
        create_dataframe(spark, rows, "sensor_id STRING, window_start TIMESTAMP")
    )
    assert_same_rows(
        gaps_df,
        [
            ("a", START_TIME + 2 * HOUR, START_TIME + 4 * HOUR, 2),
            ("a", START_TIME + 5 * HOUR, START_TIME + 6 * HOUR, 1),
        ],
    )


def test_normalize_records_corrections_and_removes_duplicates(spark):
    cases = [
        (
            (" Temperature ", 212.0, "fahrenheit"),
            ("temperature", 100.0, "celsius", "sensor_type,value,unit"),
        ),
        (
            ("temperature", -999.0, "fahrenheit"),
            ("temperature", None, "celsius", "value,unit"),
        ),
        (("co2", math.inf, "ppm"), ("co2", None, "ppm", "value")),
        ((None, 1.0, None), (None, 1.0, None, "")),
    ]
    rows = [
        (n, "s", sensor_type, "hall", value, unit, START_TIME)
        for n, ((sensor_type, value, unit), _) in enumerate(cases)
    ]
    normalized_df = cleaning.normalize(
        create_dataframe(spark, rows * 2, schemas.READING_SCHEMA)
    )
    assert_same_rows(
        normalized_df.select("sensor_type", "value", "unit", "corrections"),
        [expected for _, expected in cases],
    )


def test_repair_fills_missing_fields_only_from_message_key_and_registry(spark):
    registry_df = create_dataframe(
        spark, [("t-1", "temperature", "dock", None, 60)], schemas.REGISTRY_SCHEMA
    )
    repairable_payloads = [
        payload(sensor_id=ABSENT, location=None),
        payload(value="25.5 celsius"),
        payload(timestamp="1741516200000"),
    ]
    skipped_payloads = [
        payload(),
        payload(unit=ABSENT),
        payload(value="25.5 kelvin"),
        payload(value=None),
        b"{",
    ]
    repaired_df = cleaning.repair_messages(
        messages(spark, repairable_payloads + skipped_payloads), registry_df
    )
    event_time = at("2025-03-09T10:30")
    assert_same_rows(
        repaired_df.select(
            "msg_offset", "sensor_id", "location", "value", "event_time", "corrections"
        ),
        [
            (0, "t-1", "dock", 25.5, event_time, "sensor_id,location"),
            (1, "t-1", "hall", 25.5, event_time, "value"),
            (2, "t-1", "hall", 25.5, event_time, "event_time"),
        ],
    )
