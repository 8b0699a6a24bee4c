"""Tests that the models generalize to unseen data and have no look-ahead leakage."""

from datetime import date
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gaugeflow.functions.instants import MINUTE
from gaugeflow.models import faults
from gaugeflow.models.forecast import forecast_day
from gaugeflow.schemas import MESSAGE_ID_COLUMNS, READING_SCHEMA
from gaugeflow.sources.dataset import Dataset
from tests.building import at, parse_utc
from tests.comparing import assert_same_rows, collect_rows


def test_forecast_does_not_leak_target_day(spark, awkward):
    readings_df = Dataset(spark, awkward).readings()
    start = parse_utc("2025-03-08T00:00")
    expected_df = forecast_day(readings_df.filter(col("event_time") < start), start)
    assert_same_rows(
        forecast_day(readings_df, start).drop("actual"),
        collect_rows(expected_df.drop("actual")),
    )


def test_fault_features_do_not_leak_future_data(spark, awkward):
    readings_df = Dataset(spark, awkward).readings()
    expected_df = faults.compute_daily_features(
        readings_df.filter(col("event_time") < parse_utc("2025-03-06T00:00"))
    )
    assert_same_rows(
        faults.compute_daily_features(readings_df).filter(
            col("day") < date(2025, 3, 6)
        ),
        collect_rows(expected_df),
    )


def test_fault_model_returns_neutral_score_without_labels(spark):
    features = {name: lit(None).cast("double") for name in faults.FEATURE_DEFAULTS}
    unlabeled_df = spark.range(2).withColumns(
        {"faulty": lit(None).cast("boolean"), **features}
    )
    assert [
        row.fault_score
        for row in faults.score(faults.train(unlabeled_df), unlabeled_df).collect()
    ] == [0.5] * 2


def generate_day_of_readings(interval_minutes: list[int]) -> list[tuple]:
    """Generate a day of readings, with one sensor per sampling interval in ``interval_minutes``."""
    rng, start = Random(3), at("2025-03-09T00:00")
    readings = [
        (
            f"t-{sensor}",
            "temperature",
            f"hall-{sensor % 2}",
            rng.gauss(20, 2),
            "celsius",
            event_time,
        )
        for sensor, interval in enumerate(interval_minutes)
        for event_time in (
            start + minute * MINUTE for minute in range(sensor, 1440, interval)
        )
    ]
    return [(reading_id, *reading) for reading_id, reading in enumerate(readings)]
