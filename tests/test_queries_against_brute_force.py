"""Check queries with no SQL equivalent against brute-force results or their stated error bounds."""

import json

import numpy as np
import pytest

from gaugeflow.plans import alerts, fleet, messages, messages_sql, sensors, stats_tables
from gaugeflow.plans.shared_sql import STORED_STATS_CTE
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_incidents(spark, folder):
    alert_rows = brute_force.load(
        folder, "alerts WHERE isfinite(value) AND event_time IS NOT NULL"
    )
    assert_same_rows(
        alerts.alert_incidents(spark, folder),
        brute_force.expected_incidents(alert_rows),
    )


def test_smoothing(spark, folder):
    expected = brute_force.smoothed(brute_force.load(folder, "series"))
    assert_same_rows(sensors.smoothed_readings(spark, folder), expected)


def test_redundant_groups(spark, folder):
    expected = brute_force.expected_redundant_groups(brute_force.load(folder, "placed"))
    assert_same_rows(fleet.redundant_sensor_groups(spark, folder), expected)


def test_joint_anomalies(spark, folder):
    expected = list(
        brute_force.expected_joint_distances(brute_force.load(folder, "placed"))
    )
    assert expected
    assert_same_rows(fleet.location_joint_anomalies(spark, folder), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    readings = brute_force.load(
        folder, "finite WHERE sensor_type IS NOT NULL AND event_time IS NOT NULL"
    )
    groups = brute_force.group_by(
        readings, lambda r: (r.sensor_type, r.event_time.date())
    )
    groups |= brute_force.group_by(readings, lambda r: (r.sensor_type, None))
    result = collect_rows(fleet.approx_value_quantiles(spark, folder))
    assert len(result) == len(groups)
    for sensor_type, day, count, *estimates in result:
        values = np.array([reading.value for reading in groups[sensor_type, day]])
        assert count == len(values)
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_active_sensor_counts_are_within_tolerance(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(messages_sql.ACTIVE_SENSORS, folder))
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(messages.approx_active_sensors(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_encoded_readings_round_trip_through_json_loads(spark, folder):
    expected = run_sql(messages_sql.PUBLISH_READINGS, folder).drop_columns("topic")
    encoded = collect_rows(messages.encode_readings(spark, folder))
    assert list(json.loads(encoded[0][1])) == expected.column_names[1:]
    assert_same_rows(
        [(key, *json.loads(json_text).values()) for key, json_text in encoded],
        collect_rows(expected),
    )


def test_preview_prints_ten_stored_rows_without_truncation(spark, folder, capsys):
    stored_rows = set(
        map(repr, collect_rows(run_sql(f"WITH {STORED_STATS_CTE} FROM stored", folder)))
    )
    preview_rows = collect_rows(stats_tables.stats_preview(spark, folder))
    assert len(set(map(repr, preview_rows)) & stored_rows) == len(preview_rows) == 10
    stdout = capsys.readouterr().out
    assert all(row[3] in stdout for row in preview_rows if row[3])
