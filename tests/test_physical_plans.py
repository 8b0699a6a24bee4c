"""Physical plan regression tests: few shuffles, pruned scans and no per-row Python."""

import re

import pytest

from gaugeflow.operators import alerts, cluster, stats, words
from gaugeflow.operators.messages import decode_readings, usable_readings
from gaugeflow.plans.index import named_queries
from gaugeflow.runtime import session_settings
from gaugeflow.sources.dataset import Dataset
from tests.comparing import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def data(spark, recorded) -> Dataset:
    return Dataset(spark, recorded)


def test_window_stats_reads_only_payload_and_shuffles_partial_aggregates_once(data):
    plan = physical_plan(stats.window_stats(decode_readings(data.envelopes())))
    assert count_shuffles(plan) == 1
    assert "partial_avg" in plan and "ReadSchema: struct<payload:binary>" in plan


def test_alert_detection_does_not_shuffle_or_reparse_json_in_filters(data):
    plan = physical_plan(
        alerts.detect_alerts(usable_readings(data.envelopes()), data.rules())
    )
    assert count_shuffles(plan) == 0
    # One parse for all payloads, plus a fallback parse for the few with a non-numeric value.
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize(
    "view",
    [cluster.status_rows, cluster.worker_rows, cluster.app_rows, cluster.apps_by_id],
)
def test_snapshot_views_parse_once_and_do_not_shuffle(spark, data, view):
    plan = physical_plan(view(spark.read.parquet(data.path("cluster_snapshots"))))
    assert (count_shuffles(plan), plan.count("from_json(")) == (0, 1)


def test_top_n_queries_avoid_global_sort(data):
    assert "TakeOrderedAndProject" in physical_plan(
        stats.get_latest_windows(data.stored_stats())
    )
    assert "TakeOrderedAndProject" in physical_plan(
        words.get_top_words(words.count_words(data.texts()))
    )


@pytest.mark.parametrize(
    "name", ["rolling_spikes", "smoothed_readings", "time_in_range"]
)
def test_hot_sensors_are_split_across_window_partitions(
    spark, awkward, tight_limits, name
):
    plan = physical_plan(named_queries()[name](spark, awkward))
    # One shuffle partitions all rows by segment; another finds segment boundaries for hot keys only.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(sensor_id\S+ _is_hot\S+ _segment", plan
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["alert_episodes", "worker_state_history"])
def test_skew_handling_adds_one_scan_filtered_to_hot_keys(
    spark, awkward, tight_limits, name
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(named_queries()[name](spark, awkward))
    scans = re.findall(r"FileScan parquet \[(?:reading|snapshot)_id.*", plan)
    assert len(scans) == 2
    assert re.search(r"PushedFilters: .*(In|EqualTo)\((sensor|cluster)_id", scans[1])


def test_sensor_type_filter_is_pushed_down(data):
    assert "EqualTo(sensor_type,co2)" in physical_plan(
        stats.select_stats_newest_first(data.stored_stats(), "co2")
    )


@pytest.mark.parametrize(
    "name",
    ["stuck_sensors", "rolling_spikes", "alert_episodes", "temperature_humidity_asof"],
)
def test_time_series_queries_shuffle_once_without_python_udfs(spark, recorded, name):
    plan = physical_plan(named_queries()[name](spark, recorded))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
