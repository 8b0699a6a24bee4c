"""Reading statistics per event-time window.

Aggregation has two phases. ``partial_stats`` reduces readings to moments, and ``combine_stats``
merges moments from any number of batches, so the result does not depend on batch boundaries.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_distinct,
    current_timestamp,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    var_pop,
    when,
)

from gaugeflow import schemas
from gaugeflow.functions.instants import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
)
from gaugeflow.functions.moments import (
    pooled_mean,
    pooled_sum_of_squares,
    sample_stddev,
    within,
)
from gaugeflow.functions.numbers import finite_or_null, floor_divide, is_finite
from gaugeflow.operators.readings import deduplicate_by_reading_id
from gaugeflow.schemas import SENSOR_COLUMNS

_MOMENT_COLUMNS = (
    "reading_count",
    "value_count",
    "avg_value",
    "squares",
    "min_value",
    "max_value",
)
# Each key's sliding windows are distributed across tasks in segments of this many window lengths.
_WINDOW_LENGTHS_PER_SEGMENT = 24


@dataclass(frozen=True)
class Grain:
    """Epoch-aligned time windows of ``length``, grouped by the string columns ``keys``.

    A window starts every ``slide``. Windows are tumbling if ``slide`` is not set.
    """

    length: timedelta = HOUR
    keys: tuple[str, ...] = SENSOR_COLUMNS
    slide: timedelta | None = None

    def __post_init__(self):
        if (
            self.pane <= timedelta(0)
            or self.length < self.pane
            or self.length % self.pane
        ):
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def pane(self) -> timedelta:
        """The duration of the non-overlapping panes that make up a window."""
        return self.slide or self.length

    @property
    def row_key(self) -> tuple[str, ...]:
        """The key columns of a statistics row."""
        return ("window_start", *self.keys)

    @property
    def schema(self) -> str:
        """The schema of the final statistics."""
        return schemas.stats_schema(self.keys)

    @property
    def partial_schema(self) -> str:
        """The partial aggregate schema; ``squares`` sums the squared deviations from the mean."""
        return (
            "pane_start TIMESTAMP, "
            + "".join(f"{key} STRING, " for key in self.keys)
            + "reading_count BIGINT, value_count BIGINT, avg_value DOUBLE, squares DOUBLE, "
            "min_value DOUBLE, max_value DOUBLE"
        )


HOURLY = Grain()


def window_stats(
    readings: DataFrame, grain: Grain = HOURLY, now: Column | None = None
) -> DataFrame:
    """Compute the mean, min, max, sample standard deviation and count per window of ``grain``.

    Null values contribute only to ``reading_count``. Readings with a null event time are dropped.
    ``processed_at`` is set to ``now``, which defaults to the current timestamp.
    """
    return finalize_stats(partial_stats(readings, grain), grain, now)


def history_stats(readings: DataFrame) -> DataFrame:
    """Compute hourly statistics and ``value_count`` for historical readings.

    Readings are deduplicated, and NaN and infinite values are treated as null.
    """
    timestamped = readings.dropna(subset="event_time")
    deduplicated = deduplicate_by_reading_id(
        timestamped, *SENSOR_COLUMNS, "event_time", "value"
    )
    partials = partial_stats(
        deduplicated.withColumn("value", finite_or_null(col("value")))
    )
    return accumulate_stats(None, partials).drop("added")


def partial_stats(readings: DataFrame, grain: Grain = HOURLY) -> DataFrame:
    """Compute moments per pane and key. Readings with a null event time go into a null pane."""
    pane_start = floor_time("event_time", grain.pane).alias("pane_start")
    return readings.groupBy(pane_start, *grain.keys).agg(
        F.count("*").alias("reading_count"),
        F.count("value").alias("value_count"),
        avg("value").alias("avg_value"),
        (var_pop("value") * F.count("value")).alias("squares"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def finalize_stats(
    partials: DataFrame, grain: Grain = HOURLY, now: Column | None = None
) -> DataFrame:
    """Finalize a single ``partial_stats`` result. Only sliding windows require a shuffle."""
    if grain.slide:
        return combine_stats(partials, grain, now)
    timestamped = partials.filter(isnotnull("pane_start"))
    return _moments_to_stats(
        timestamped.withColumnRenamed("pane_start", "window_start"), grain, now
    )


def combine_stats(
    partials: DataFrame, grain: Grain = HOURLY, now: Column | None = None
) -> DataFrame:
    """Merge partial aggregates into final statistics per window."""
    timestamped = partials.filter(isnotnull("pane_start"))
    moments = _aggregate_by_window(timestamped, grain)
    return _moments_to_stats(
        moments if grain.slide else _merge_moments(moments, grain), grain, now
    )


def select_window_keys(partials: DataFrame, grain: Grain = HOURLY) -> DataFrame:
    """Return the key of each window affected by a single ``partial_stats`` result."""
    timestamped = partials.filter(isnotnull("pane_start"))
    return _aggregate_by_window(timestamped, grain).select(*grain.row_key)


def accumulate_stats(
    stored: DataFrame | None, partials: DataFrame, grain: Grain = HOURLY
) -> DataFrame:
    """Aggregate a single ``partial_stats`` result by window and merge in any ``stored`` rows.

    The output includes ``value_count`` and the number of readings ``added``. Readings with a null
    event time produce rows with a null window. A null ``value_count`` in a stored row defaults to
    ``reading_count`` if the row's mean, min and max are finite, and to zero otherwise.
    """
    moments = _aggregate_by_window(partials, grain).withColumn(
        "added", col("reading_count")
    )
    if stored is not None:
        moments = moments.unionByName(
            _stats_to_moments(stored), allowMissingColumns=True
        )
        moments = _merge_moments(moments, grain, F.sum("added").alias("added"))
    return _moments_to_stats(moments, grain, None, "value_count", "added")


def daily_rollup(stats: DataFrame) -> DataFrame:
    """Roll up stored hourly rows by UTC day, weighting each by its ``reading_count``.

    Rows without a finite mean, min and max contribute only to ``hours`` and ``reading_count``.
    """
    hourly = _stats_to_moments(
        stats.withColumn("value_count", lit(None).cast("bigint"))
    )
    daily = hourly.groupBy(utc_date("window_start").alias("day"), *SENSOR_COLUMNS).agg(
        count_distinct("window_start").alias("hours"), *_merged_moment_columns()
    )
    return daily.withColumn("stddev_value", _stddev_from_moments()).drop(
        "value_count", "squares"
    )


def find_missing_hours(stats: DataFrame) -> DataFrame:
    """Find the gaps between each sensor's stored hourly windows."""
    prev_start = lag("window_start").over(
        Window.partitionBy("sensor_id").orderBy("window_start")
    )
    return (
        stats.select("sensor_id", "window_start")
        .dropna()
        .distinct()
        .select(
            "sensor_id",
            shift_time(prev_start, HOUR).alias("missing_from"),
            col("window_start").alias("missing_until"),
        )
        .withColumn(
            "hours",
            floor_divide(
                micros_between("missing_from", "missing_until"), to_micros(HOUR)
            ),
        )
        .filter(col("hours") > 0)
    )


def partition_summary(stats: DataFrame) -> DataFrame:
    """Return the row count, reading count and window range per UTC day and sensor type."""
    return stats.groupBy(
        utc_date("window_start").alias("window_date"), "sensor_type"
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("reading_count").alias("readings"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def table_summary(stats: DataFrame) -> DataFrame:
    """Return one row with the table's row, distinct key and reading counts and its window range."""
    return stats.agg(
        F.count("*").alias("row_count"),
        count_distinct(struct(*schemas.STATS_KEY)).alias("distinct_keys"),
        coalesce(F.sum("reading_count"), lit(0)).alias("readings"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def select_stats_newest_first(stats: DataFrame, sensor_type: str) -> DataFrame:
    """Return the main metrics for one sensor type, latest window first."""
    metric_columns = ("avg_value", "min_value", "max_value", "reading_count")
    return (
        stats.filter(col("sensor_type") == sensor_type)
        .select("window_start", "sensor_type", "location", *metric_columns)
        .orderBy(desc("window_start"))
    )


def get_latest_windows(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows, breaking ties by sensor columns, then by latest write."""
    sort_keys = (desc("window_start"), *SENSOR_COLUMNS, desc("processed_at"))
    return stats.orderBy(*sort_keys).limit(limit)


def _stddev_from_moments() -> Column:
    return sample_stddev(
        *map(col, ("value_count", "squares", "min_value", "max_value"))
    )


def _aggregate_by_window(partials: DataFrame, grain: Grain) -> DataFrame:
    """Key moments by ``window_start``, merging panes if windows slide. The null pane is preserved."""
    if grain.slide:
        return _aggregate_sliding_windows(partials, grain)
    return partials.withColumnRenamed("pane_start", "window_start")


def _aggregate_sliding_windows(partials: DataFrame, grain: Grain) -> DataFrame:
    """Merge panes over a sliding range frame to avoid duplicating each pane for every window."""
    pane_us = to_micros(grain.pane)
    overlap_us = to_micros(grain.length - grain.pane)
    pane_start_us = unix_micros("pane_start")
    window_start_us = col("_start")

    def floor_to_segment(time_us: Column) -> Column:
        return time_us - pmod(
            time_us, _WINDOW_LENGTHS_PER_SEGMENT * to_micros(grain.length)
        )

    # The first panes of a segment also belong to the last windows of the previous segment.
    segments = array_distinct(
        array(
            floor_to_segment(pane_start_us),
            floor_to_segment(pane_start_us - overlap_us),
        )
    )
    segment_window = Window.partitionBy(*grain.keys, "_stretch")
    panes = partials.withColumn("_stretch", explode(segments)).withColumn(
        "_first",
        greatest(
            pane_start_us - overlap_us,
            lag(pane_start_us).over(segment_window.orderBy("pane_start")) + pane_us,
        ),
    )

    # Emit one row per window whose earliest non-empty pane is this one, starting at _first.
    max_offset = greatest(floor_divide(pane_start_us - col("_first"), pane_us), lit(0))
    pane_offsets = explode(sequence(lit(0), max_offset))
    exploded = panes.withColumn("_back", pane_offsets).select(
        *grain.keys,
        "_stretch",
        (pane_start_us - col("_back") * pane_us).alias("_start"),
        coalesce(col("_first") <= pane_start_us, lit(True)).alias("_opens"),
        *(when(col("_back") == 0, col(name)).alias(name) for name in _MOMENT_COLUMNS),
    )
    frame = segment_window.orderBy("_start").rangeBetween(0, overlap_us)
    return (
        exploded.select(
            *grain.keys, "_stretch", "_start", "_opens", *_merged_moment_columns(frame)
        )
        .filter(
            col("_opens")
            & floor_to_segment(window_start_us).eqNullSafe(col("_stretch"))
        )
        .select(
            timestamp_micros(window_start_us).alias("window_start"),
            *grain.keys,
            *_MOMENT_COLUMNS,
        )
    )


def _merge_moments(moments: DataFrame, grain: Grain, *extra_aggs: Column) -> DataFrame:
    return moments.groupBy(*grain.row_key).agg(*_merged_moment_columns(), *extra_aggs)


def _merged_moment_columns(frame: WindowSpec | None = None) -> list[Column]:
    count = col("value_count")
    mean = col("avg_value")
    return [
        within(F.sum("reading_count"), frame).alias("reading_count"),
        within(F.sum(count), frame).alias("value_count"),
        pooled_mean(count, mean, frame).alias("avg_value"),
        pooled_sum_of_squares(count, mean, col("squares"), frame).alias("squares"),
        within(F.min("min_value"), frame).alias("min_value"),
        within(F.max("max_value"), frame).alias("max_value"),
    ]


def _stats_to_moments(stats: DataFrame) -> DataFrame:
    metric_columns = ("avg_value", "min_value", "max_value")
    has_finite_metrics = (
        is_finite("avg_value") & is_finite("min_value") & is_finite("max_value")
    )
    fallback_count = when(has_finite_metrics, col("reading_count"))
    count = coalesce("value_count", fallback_count, lit(0))
    stddev = coalesce(finite_or_null(col("stddev_value")), lit(0.0))
    moments = {name: col(name) for name in metric_columns}
    moments["squares"] = (count - 1) * stddev * stddev
    moments_or_null = {
        name: when(count > 0, moment) for name, moment in moments.items()
    }
    return stats.withColumns({**moments_or_null, "value_count": count})


def _moments_to_stats(
    moments: DataFrame, grain: Grain, now: Column | None, *extra_columns: str
) -> DataFrame:
    derived = {
        "window_end": shift_time("window_start", grain.length),
        "stddev_value": _stddev_from_moments(),
        "processed_at": current_timestamp() if now is None else now,
    }
    return moments.withColumns(derived).select(
        *schemas.column_names(grain.schema), *extra_columns
    )
