"""A classifier that detects faulty sensors from their daily readings.

The features cover four failure modes: stuck values, reporting gaps, noise and drift.
All are independent of the measurement unit, and none uses data from after the end of its day.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    last,
    log,
    regr_slope,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
)

from gaugeflow.functions.instants import (
    DAY,
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.operators.readings import build_sensor_series, with_hour
from gaugeflow.runtime import materialize
from gaugeflow.schemas import SENSOR_COLUMNS
from gaugeflow.skewsafe.lookup import skew_safe_join

# Feature names and the defaults imputed when a feature cannot be computed for a day.
FEATURE_DEFAULTS = {
    "repeat_share": 0.0,
    "longest_pause": 24.0,
    "reversal_share": 0.5,
    "roughness": 0.0,
    "roughness_spread": 0.0,
    "roughness_rise": 0.0,
    "peer_offset_change": -1.0,
    "peer_drift": -1.0,
    "peer_scatter": -1.0,
}
_DAY_KEYS = ["sensor_id", "day"]
_EXAMPLES_PER_TASK = 100_000


def compute_daily_features(readings: DataFrame) -> DataFrame:
    """Compute the features in ``FEATURE_DEFAULTS`` per sensor and UTC ``day`` with readings."""
    hourly = materialize(_hourly_sums(readings), "hourly-sums")
    daily = _compute_step_features(hourly).join(
        _compute_peer_features(hourly), _DAY_KEYS, "left"
    )
    # Round so that Spark's nondeterministic summation order cannot change a tree split.
    return daily.withColumns(
        {name: F.round(finite_or_null(col(name)), 6) for name in FEATURE_DEFAULTS}
    )


def join_inspection_features(inspections: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join each inspection to its sensor's features for the inspection date."""
    daily_features = features.withColumnRenamed("day", "inspected_on")
    return materialize(
        inspections.join(daily_features, ["sensor_id", "inspected_on"], "left"),
        "examples",
    )


def train(examples: DataFrame, seed: int = 1) -> PipelineModel:
    """Fit a model on the labelled examples; the model adds ``fault_score`` to feature rows.

    The random forest regresses on 0/1 labels, so its output is a probability. If there are no
    labels, return a constant model that scores 0.5.
    """
    labelled = examples.withColumn("label", col("faulty").cast("double")).dropna(
        subset="label"
    )
    num_examples = labelled.count()
    if num_examples == 0:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS fault_score FROM __THIS__")]
        )
    forest = RandomForestRegressor(
        predictionCol="fault_score",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=2,
        seed=seed,
    )
    # Bagging samples per partition, so partitioning must depend only on the training examples.
    partitioned = labelled.repartition(
        num_examples // _EXAMPLES_PER_TASK + 1, "inspection_id"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_DEFAULTS), outputCol="features"),
            forest,
        ]
    )
    return pipeline.fit(
        partitioned.sortWithinPartitions("inspection_id").fillna(FEATURE_DEFAULTS)
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a ``fault_score`` between 0 and 1 to each feature row."""
    return model.transform(features.fillna(FEATURE_DEFAULTS)).select(
        *features.columns, "fault_score"
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts and the ROC AUC of ``fault_score`` (0.5 is chance)."""
    labelled = scored.select(
        "fault_score", col("faulty").cast("double").alias("label")
    ).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol="fault_score").evaluate(
        labelled
    )
    return labelled.agg(
        count_if(col("label") == 1).alias("faulty"),
        count_if(col("label") == 0).alias("sound"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def _hourly_sums(readings: DataFrame) -> DataFrame:
    """Aggregate readings and their consecutive deltas per sensor, type, location and hour."""
    series = build_sensor_series(readings, "sensor_type", "location").with_trailing(
        2, before_at=last("event_time"), before=last("value"), earlier=first("value")
    )
    day_start = floor_time("event_time", DAY)
    delta = col("value") - col("before")
    prev_delta = col("before") - col("earlier")
    # The log scale keeps isolated error codes from dominating; it is null for a delta of 0.
    log_delta = log(F.abs(delta))
    by_hour = with_hour(series.rows).groupBy(*SENSOR_COLUMNS, "window_start")
    return by_hour.agg(
        avg("value").alias("value"),
        count(delta).alias("steps"),
        count(log_delta).alias("moves"),
        count_if(delta * prev_delta < 0).alias("reversals"),
        F.sum(log_delta).alias("log_steps"),
        F.sum(log_delta * log_delta).alias("log_step_squares"),
        F.max(micros_between(greatest("before_at", day_start), "event_time")).alias(
            "pause"
        ),
        F.min(to_micros(DAY) - micros_between(day_start, "event_time")).alias(
            "rest_of_day"
        ),
    )


def _compute_step_features(hourly: DataFrame) -> DataFrame:
    """Compute daily features from the deltas between a sensor's consecutive readings."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(F.sum(numerator), F.sum(denominator))

    mean_log_delta = ratio("log_steps", "moves")
    daily = hourly.groupBy("sensor_id", utc_date("window_start").alias("day")).agg(
        (1 - ratio("moves", "steps")).alias("repeat_share"),
        (greatest(F.max("pause"), F.min("rest_of_day")) / to_micros(HOUR)).alias(
            "longest_pause"
        ),
        ratio("reversals", "steps").alias("reversal_share"),
        mean_log_delta.alias("log_step"),
        (mean_log_delta - log(stddev_pop("value"))).alias("roughness"),
        (ratio("log_step_squares", "moves") - mean_log_delta * mean_log_delta).alias(
            "roughness_spread"
        ),
    )
    return daily.withColumn("roughness_rise", _deviation_from_history("log_step")).drop(
        "log_step"
    )


def _compute_peer_features(hourly: DataFrame) -> DataFrame:
    """Compute daily features comparing hourly means with peers of the same type and location."""
    peer_keys = ["location", "sensor_type", "window_start"]
    group_totals = (
        hourly.groupBy(*peer_keys)
        .agg(F.sum("value").alias("total"), count("*").alias("sensors"))
        .filter(col("sensors") > 1)
    )
    peer_mean = (col("total") - col("value")) / (col("sensors") - 1)
    offset = col("value") - peer_mean
    daily = (
        skew_safe_join(hourly, group_totals, peer_keys)
        .groupBy("sensor_id", utc_date("window_start").alias("day"))
        .agg(
            avg(offset).alias("offset"),
            regr_slope(offset, unix_micros("window_start") / to_micros(DAY)).alias(
                "slope"
            ),
            stddev_pop(offset).alias("scatter"),
            stddev_pop(peer_mean).alias("swing"),
        )
    )
    return daily.select(
        *_DAY_KEYS,
        try_divide(F.abs(_deviation_from_history("offset")), "swing").alias(
            "peer_offset_change"
        ),
        try_divide(F.abs("slope"), "swing").alias("peer_drift"),
        try_divide("scatter", "swing").alias("peer_scatter"),
    )


def _deviation_from_history(column: str) -> Column:
    trailing_window = Window.partitionBy("sensor_id").orderBy("day").rowsBetween(-7, -1)
    return col(column) - avg(column).over(trailing_window)
