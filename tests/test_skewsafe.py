"""Tests that skew-safe operations match their naive equivalents and split hot keys."""

import itertools
from random import Random

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, timestamp_seconds, when

from gaugeflow.functions.instants import MICROSECOND, MINUTE
from gaugeflow.operators.sensor_health import detect_stuck_runs
from gaugeflow.runtime import MAX_ROWS_PER_TASK, SEGMENT_ROWS, session_settings
from gaugeflow.skewsafe import segments
from gaugeflow.skewsafe.band_join import join_within_interval
from gaugeflow.skewsafe.components import connected_components
from gaugeflow.skewsafe.lookup import skew_safe_join
from gaugeflow.skewsafe.recurrence import exponential_smoothing
from gaugeflow.skewsafe.series import Series, at_end, at_start
from gaugeflow.skewsafe.throttle import throttle
from tests.brute_force import connected_sets, group_by
from tests.building import at, create_dataframe
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.measuring import measure_dataframe_metrics

POINT_SCHEMA = "key STRING, step BIGINT, value DOUBLE"


def reference_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate variable-length runs of equal values for a hot key, a hot null key and small keys."""
    rng, rows = Random(1), []
    for key, count in {"hot": 600, None: 200, "small": 5, "single": 1}.items():
        runs = (
            [float(rng.randrange(4))] * rng.choice([1, 1, 3, 90])
            for _ in itertools.count()
        )
        rows += [
            (key, *point)
            for point in enumerate(
                itertools.islice(itertools.chain.from_iterable(runs), count)
            )
        ]
    return rows


@pytest.fixture(params=[3, 40])
def series(request, spark, points):
    with session_settings(spark, {SEGMENT_ROWS.key: str(request.param)}):
        return Series.of(
            create_dataframe(spark, points, POINT_SCHEMA), ["key"], ["step"]
        )


def test_hot_keys_are_segmented(series):
    sizes_df = series.segmented.groupBy(*series.segment_key).count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 100


def test_small_input_is_not_segmented(spark, points):
    assert not Series.of(
        create_dataframe(spark, points, POINT_SCHEMA), ["key"], ["step"]
    ).has_hot_keys


def test_max_segments_limits_segment_count(spark, points, tight_limits, monkeypatch):
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 4)
    segmented_df = Series.of(
        create_dataframe(spark, points, POINT_SCHEMA), ["key"], ["step"]
    ).segmented
    assert 2 <= segmented_df.agg(F.max(segments.SEGMENT) + 1).first()[0] <= 6


def test_previous_and_next_match_lag_and_lead(series):
    expected_df = series.rows.select(
        "*",
        lag("step").over(reference_window()),
        lead("value").over(reference_window()),
    )
    assert_same_rows(
        series.with_previous(before="step").with_next(after="value").rows,
        collect_rows(expected_df),
    )


def test_trailing_aggregates_span_multiple_segments(series):
    expected_df = series.rows.select(
        "*", F.sum("value").over(reference_window().rowsBetween(-7, -1))
    )
    assert_same_rows(
        series.with_trailing(7, recent=F.sum("value")).rows, collect_rows(expected_df)
    )


def test_running_aggregates(series):
    total = F.sum("value").over(Window.partitionBy("key"))
    weighted_value = col("value") * col("step")
    expected_df = series.rows.select(
        "*",
        F.sum("value").over(reference_window()),
        total,
        F.max(weighted_value).over(reference_window()),
    )
    assert_same_rows(
        series.with_rank("value").with_running_max("peak", weighted_value).rows,
        collect_rows(expected_df),
    )


def test_runs_group_consecutive_equal_values(series, points):
    runs = (
        (*run_key, [row[1] for row in rows])
        for run_key, rows in itertools.groupby(points, lambda p: p[::2])
    )
    expected = [
        (key, value, len(steps), steps[0], steps[-1])
        for key, value, steps in runs
        if len(steps) > 2
    ]
    boundary_aggs = {"first": (at_start, "step"), "last": (at_end, "step")}
    assert_same_rows(
        series.runs(col("value"), boundary_aggs, keep=col("length") > 2), expected
    )


@pytest.mark.parametrize("min_length", [2, 4, 91])
def test_min_length_preserves_runs_across_segment_boundaries(
    series, points, min_length
):
    runs = [list(rows) for _, rows in itertools.groupby(points, lambda p: p[::2])]
    expected = [
        (*run[0][::2], len(run), run[0][1], run[-1][1])
        for run in runs
        if len(run) >= min_length
    ]
    assert expected
    boundary_aggs = {"first": (at_start, "step"), "last": (at_end, "step")}
    assert_same_rows(
        series.runs(col("value"), boundary_aggs, min_length=min_length), expected
    )


@pytest.mark.parametrize("run_length", [1, 5])
def test_stuck_detection_on_short_runs_uses_little_memory_beyond_sort(
    spark, run_length
):
    row_id = col("id")
    readings_df = spark.range(40_000).select(
        row_id.alias("reading_id"),
        floor(row_id / 10_000).cast("string").alias("sensor_id"),
        timestamp_seconds(row_id).alias("event_time"),
        floor(row_id / run_length).cast("double").alias("value"),
    )
    sort_metrics = measure_dataframe_metrics(
        readings_df.repartition("sensor_id").sortWithinPartitions("event_time")
    )
    assert (
        measure_dataframe_metrics(detect_stuck_runs(readings_df)).task_memory
        < 1.5 * sort_metrics.task_memory
    )


def test_with_previous_handles_empty_segments(spark, points, tight_limits):
    df = create_dataframe(spark, points, POINT_SCHEMA)
    sparse_df = df.filter(~col("step").between(100, 400))
    actual = Series.of(sparse_df, ["key"], ["step"], shaped_like=df).with_previous(
        before="step"
    )
    assert_same_rows(
        actual.rows,
        collect_rows(sparse_df.select("*", lag("step").over(reference_window()))),
    )


@pytest.mark.parametrize("copies", [1, 400])
def test_deduplicates_and_combines_frequent_duplicates_map_side(
    spark, points, tight_limits, copies
):
    df = create_dataframe(
        spark, points + points[::7] + [points[50]] * copies, POINT_SCHEMA
    )
    distinct_df = Series.of_distinct(df, ["key"], ["step"]).rows
    assert_same_rows(distinct_df, points)
    assert ("HashAggregate" in physical_plan(distinct_df)) == (copies > 1)


def test_smoothing_carries_state_across_segments_and_arrow_batches(
    spark, series, points
):
    expected = []
    for rows in group_by(points, lambda point: point[0]).values():
        levels = itertools.accumulate(
            (row[2] for row in rows), lambda level, value: 0.1 * value + 0.9 * level
        )
        expected += [(*row, level) for row, level in zip(rows, levels, strict=True)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(exponential_smoothing(series, "value", 0.1, "level"), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(150)] + [(500, n) for n in range(400, 600)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)]
    with session_settings(spark, {MAX_ROWS_PER_TASK.key: "20"}):
        labels = collect_rows(
            connected_components(create_dataframe(spark, edges, "a BIGINT, b BIGINT"))
        )
    actual = {
        frozenset(node for node, _ in rows)
        for rows in group_by(labels, lambda row: row[1]).values()
    }
    assert actual == {
        nodes
        for nodes in connected_sets(itertools.chain(*edges), edges)
        if len(nodes) > 1
    }


def test_throttle_matches_sequential_result_for_hot_keys(spark, tight_limits):
    rng, period = Random(3), 100
    times_by_key = {
        "hot": rng.sample(range(3000), 1200),
        "bursty": [*range(-50, 90), *range(700, 950)],
        "rare": [5],
    }
    last_emitted = {"hot": 37, "rare": -90, "idle": 1}
    expected = []
    for key in times_by_key | last_emitted:
        emitted = [last_emitted[key]] if key in last_emitted else []
        for time in sorted(times_by_key.get(key, [])):
            if not emitted or time >= emitted[-1] + period:
                emitted.append(time)
        expected += [(key, time) for time in emitted]
    events = [
        (key, time, False) for key, times in times_by_key.items() for time in times
    ]
    events += [(key, time, True) for key, time in last_emitted.items()]
    actual_df = throttle(
        create_dataframe(spark, events, "key STRING, at BIGINT, resumes BOOLEAN"),
        ["key"],
        period * MICROSECOND,
    )
    assert_same_rows(actual_df, expected)


def test_skew_safe_join_with_aggregate_splits_skewed_partition(spark):
    key = when(col("id") < 20_000, 0).otherwise(col("id")).alias("key")
    df = spark.range(21_000, numPartitions=8).select("id", key)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 21_000
        assert "skew=true" in physical_plan(joined_df)


def test_band_join_returns_each_pair_within_interval_once(spark, tight_limits):
    rng, start = Random(4), at("1969-12-31T23:00")
    left, right = (
        [(rng.choice("aab"), start + rng.randrange(120) * MINUTE, n) for n in range(60)]
        for _ in "lr"
    )
    joined_df = join_within_interval(
        create_dataframe(spark, left, "key STRING, left_at TIMESTAMP, left_id INT"),
        create_dataframe(spark, right, "key STRING, right_at TIMESTAMP, right_id INT"),
        ["key"],
        ("left_at", "right_at"),
        10 * MINUTE,
    )
    expected = [
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] == b[0] and abs(a[1] - b[1]) <= 10 * MINUTE
    ]
    assert_same_rows(joined_df.select("left_id", "right_id"), expected)
