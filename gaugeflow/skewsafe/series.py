"""Skew-safe window functions over ordered rows per key.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``Series`` first splits hot keys
into consecutive segments, runs the window per segment, and propagates the small amount of state
that crosses a boundary (neighbouring rows, a running total, an open run) from each segment to the
next. Results match the plain window regardless of where the boundaries fall. If there are no hot
keys, the query plan is the plain window.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftleft,
    struct,
    when,
)

from gaugeflow.functions.keys import join_null_safe
from gaugeflow.runtime import SEGMENT_ROWS, session_settings
from gaugeflow.skewsafe.segments import IS_HOT, SEGMENT, Cuts

Aggregate = Callable[[Column | str], Column]

_PLACEMENT_COLUMN = "_place"
_SEGMENTS_PER_TASK = 10
_PRESERVE_PARTITIONING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false",
    # Otherwise a join reshuffles rows that are partitioned by a subset of its join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and ordered by ``order`` within each key."""

    _source: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_keys: bool = False
    _has_copies: bool = False
    _tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        shaped_like: DataFrame | None = None,
    ) -> Self:
        """Build a series from ``df``, whose ``order`` columns must be unique within a key.

        Planning the segments scans the input once. If ``df`` is expensive to compute, pass a
        cheaper DataFrame with the same keys and order as ``shaped_like``.
        """
        cuts = Cuts.plan(df if shaped_like is None else shaped_like, keys, order)
        return cls(
            cuts.assign(df) if cuts else df, tuple(keys), tuple(order), bool(cuts)
        )

    @classmethod
    def of_distinct(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Like ``of``, but treat rows of a key that tie on ``order`` as duplicates and keep one.

        Duplicates are adjacent once sorted, so deduplication needs no extra shuffle. They are
        only combined map-side first if a row has enough duplicates to fill a segment.
        """
        keys, order = tuple(keys), tuple(order)
        cuts = Cuts.plan(df, keys, order)
        if cuts and cuts.has_hot_position:
            return cls(cuts.assign(df.distinct()), keys, order, has_hot_keys=True)
        return cls(
            cuts.assign(df) if cuts else df, keys, order, bool(cuts), _has_copies=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with any columns added so far, excluding the internal segment columns."""
        return self.segmented.drop(SEGMENT, IS_HOT)

    @property
    def segmented(self) -> DataFrame:
        """The rows, including all ``segment_key`` columns."""
        return self._without_copies(self._source)

    @property
    def segment_key(self) -> tuple[str, ...]:
        """The columns that identify a segment. ``IS_HOT`` filters push down past their windows."""
        return (*self.keys, IS_HOT, SEGMENT) if self.has_hot_keys else self.keys

    def segment_window(self) -> WindowSpec:
        """Return a window partitioned by segment and ordered by ``order``."""
        return Window.partitionBy(*self.segment_key).orderBy(*self.order)

    @contextmanager
    def settled(self) -> Iterator[Self]:
        """Shuffle the rows once into bounded-size partitions and cache them within the context.

        Windows, aggregations and joins whose keys include ``segment_key`` do not reshuffle them.
        """
        spark = self._source.sparkSession
        min_partitions = math.ceil(
            self._source.count() / (_SEGMENTS_PER_TASK * SEGMENT_ROWS.of(spark))
        )
        num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
        shuffled_df = self._source.repartition(num_partitions, *self.segment_key)
        df = self._without_copies(
            shuffled_df.sortWithinPartitions(*self.segment_key, *self.order)
        )
        with session_settings(spark, _PRESERVE_PARTITIONING_SETTINGS):
            try:
                # The planner can only rely on a cache's partitioning once it is materialized.
                df.persist().count()
                yield replace(self._of_rows(df), _tasks=num_partitions)
            finally:
                df.unpersist()

    def deal(self, summary_df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition ``summary_df``, matching the series' partition count inside ``settled``."""
        if self._tasks is None:
            return summary_df.repartition(*partition_cols)
        return summary_df.repartition(self._tasks, *partition_cols)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func``, which must leave the ``segment_key`` and ``order`` columns unchanged."""
        return self._of_rows(func(self.segmented))

    def joined(self, lookup_df: DataFrame, *on: str) -> Self:
        """Left join ``lookup_df`` to the series.

        It must have at most one row per ``on`` value and key, or per ``on`` value and segment.
        """
        if not set(self.segment_key) <= set(lookup_df.columns):
            lookup_df = lookup_df.join(
                self.segmented.select(*self.segment_key).distinct(), list(self.keys)
            )
        shuffled_df = self.deal(lookup_df, *self.segment_key)
        return self._of_rows(
            self.segmented.join(shuffled_df, [*self.segment_key, *on], "left")
        )

    def with_previous(self, **columns: str) -> Self:
        """Add ``columns`` from the key's previous row (lag), or null if there is none."""
        return self._with_neighbour(columns, lag, nearest=F.max)

    def with_next(self, **columns: str) -> Self:
        """Add ``columns`` from the key's next row (lead), or null if there is none."""
        return self._with_neighbour(columns, lead, nearest=F.min)

    def with_trailing(self, window_size: int, **aggregates: Column) -> Self:
        """Add rolling ``aggregates`` over up to ``window_size`` rows preceding each row."""
        frame = self.segment_window().rowsBetween(-window_size, -1)
        df = self._source.withColumn("_is_own", lit(True))
        if self.has_hot_keys:
            df = df.unionByName(
                self._borrowed_rows(window_size).withColumn("_is_own", lit(False))
            )
        columns = {
            name: aggregate.over(frame) for name, aggregate in aggregates.items()
        }
        return self._of_rows(
            self._without_copies(df).withColumns(columns).filter("_is_own")
        )

    def with_running_max(self, name: str, value: Column | str) -> Self:
        """Add the running maximum of ``value`` per key, including the current row."""
        df = self._with_carry(
            F.max(value), _earlier=F.max("_own").over(_before(self._along()))
        )
        segment_max = F.max(value).over(cumulative_frame(self.segment_window()))
        return self._of_rows(df.withColumn(name, greatest(segment_max, "_earlier")))

    def with_rank(self, weight: Column | str | None = None, name: str = "rank") -> Self:
        """Add the cumulative sum of ``weight`` per key as ``name``, and its full sum as ``total``.

        The default weight is 1, which gives row numbers starting at 1.
        """
        weight_sum = F.sum(lit(1) if weight is None else weight)
        window = self.segment_window()
        df = self._with_carry(
            weight_sum,
            _earlier=F.sum("_own").over(_before(self._along())),
            _overall=F.sum("_own").over(_unbounded_frame(self._along())),
        )
        rank = weight_sum.over(cumulative_frame(window)) + coalesce("_earlier", lit(0))
        total = coalesce("_overall", weight_sum.over(_unbounded_frame(window)))
        return self._of_rows(df.withColumns({name: rank, "total": total}))

    def runs(
        self,
        label: Column,
        measures: Mapping[str, tuple[Aggregate, Column | str]],
        keep: Column | None = None,
        min_length: int = 1,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same non-null ``label``.

        Each measure pairs an aggregate that can merge its own partial results (``F.min``,
        ``F.max``, ``F.sum``, ``at_start`` or ``at_end``) with its argument. The result has the
        keys, ``label``, ``length`` and the measures of the runs that satisfy ``keep``. Runs shorter
        than ``min_length`` are filtered out before aggregation, so they use no memory.
        """
        keep = lit(True) if keep is None else keep
        keep &= F.col("length") >= min_length
        agg_specs = {
            "length": (F.sum, lit(1)),
            _PLACEMENT_COLUMN: (F.min, _PLACEMENT_COLUMN),
            **measures,
        }
        runs_df = self._pieces(
            label,
            [agg(col).alias(name) for name, (agg, col) in agg_specs.items()],
            min_length,
        )
        if self.has_hot_keys:
            merge_exprs = [
                agg(name).alias(name) for name, (agg, _) in agg_specs.items()
            ]
            runs_df = self._join_pieces(
                runs_df.filter(F.col("_at_cut") | keep), merge_exprs
            )
        return runs_df.filter(keep).select(*self.keys, "label", "length", *measures)

    def _of_rows(self, df: DataFrame) -> Self:
        cleaned_df = df.drop("_earlier", "_overall", "_beyond", "_is_own")
        return replace(self, _source=cleaned_df, _has_copies=False)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        if not self._has_copies:
            return df
        sort_key = struct(*self.order)
        is_first = ~sort_key.eqNullSafe(lag(sort_key).over(self.segment_window()))
        return (
            df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
        )

    def _along(self) -> WindowSpec:
        """Return a window partitioned by key and ordered by segment."""
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def _with_carry(self, agg_expr: Column, **carry_exprs: Column) -> DataFrame:
        """Add ``carry_exprs``: window expressions over ``_own``, each hot segment's ``agg_expr``.

        The added columns are null for keys that are not split.
        """
        if not self.has_hot_keys:
            return self.segmented.withColumns(dict.fromkeys(carry_exprs, lit(None)))
        agg_df = (
            self.segmented.filter(IS_HOT)
            .groupBy(*self.segment_key)
            .agg(agg_expr.alias("_own"))
        )
        carry_df = agg_df.withColumns(carry_exprs).drop("_own")
        return join_null_safe(
            self.segmented, broadcast(carry_df), self.segment_key, "left"
        )

    def _with_neighbour(
        self,
        columns: Mapping[str, str],
        offset_fn: Callable[..., Column],
        nearest: Aggregate,
    ) -> Self:
        row = struct(*dict.fromkeys([*self.order, *columns.values()]))
        df = self._with_carry(
            nearest(row), _beyond=offset_fn("_own").over(self._along())
        )
        neighbour = coalesce(offset_fn(row).over(self.segment_window()), "_beyond")
        fields = {name: F.col("_beyond")[source] for name, source in columns.items()}
        return self._of_rows(df.withColumn("_beyond", neighbour).withColumns(fields))

    def _borrowed_rows(self, lookback: int) -> DataFrame:
        """Return copies of the ``lookback`` rows before each hot segment, assigned to it."""
        reverse_window = Window.partitionBy(*self.segment_key).orderBy(
            *map(desc, self.order)
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        row = struct(*(name for name in self._source.columns if name != SEGMENT))
        return (
            self.segmented.filter(IS_HOT)
            .withColumn("_from_end", row_number().over(reverse_window))
            .filter(F.col("_from_end") <= lookback)
            .select(
                SEGMENT,
                (lag(SEGMENT).over(key_window) != F.col(SEGMENT)).alias("_follows_cut"),
                collect_list(row)
                .over(key_window.rowsBetween(-lookback, -1))
                .alias("_before"),
            )
            .filter("_follows_cut")
            .select(SEGMENT, inline("_before"))
        )

    def _pieces(
        self, label: Column, measures: Sequence[Column], min_length: int
    ) -> DataFrame:
        """Aggregate runs within each segment; ``_at_cut`` flags those that may cross a boundary."""
        window = self.segment_window()
        position = row_number().over(window)
        at_boundary = lit(False)
        if self.has_hot_keys:
            at_boundary = F.col(IS_HOT) & (
                (position == 1) | lead(SEGMENT).over(window).isNull()
            )
            position = shiftleft(F.col(SEGMENT).cast("bigint"), 32) + position
        is_run_start = ~label.eqNullSafe(lag(label).over(window))
        columns = {
            "label": label,
            "_starts": is_run_start,
            "_at_cut": at_boundary,
            _PLACEMENT_COLUMN: position,
        }
        df = self.segmented.withColumns(columns)
        df = df.withColumn("_piece", count_if("_starts").over(cumulative_frame(window)))
        return (
            (self._without_short_pieces(df, min_length) if min_length > 1 else df)
            .groupBy(*self.segment_key, "_piece", "label")
            .agg(F.max("_at_cut").alias("_at_cut"), *measures)
        )

    def _without_short_pieces(self, df: DataFrame, min_length: int) -> DataFrame:
        """Keep the rows of runs that reach ``min_length``, or may do so across a boundary."""
        window = self.segment_window()
        run_id = F.col("_piece")
        lookahead = window.rowsBetween(Window.unboundedPreceding, min_length - 1)
        has_enough_rows = (
            lead(_PLACEMENT_COLUMN, min_length - 1).over(window).isNotNull()
        )
        if self.has_hot_keys:
            has_enough_rows |= F.col(IS_HOT)
        is_long_enough = has_enough_rows & (
            count_if("_starts").over(lookahead) == run_id
        )
        # The first row of a run determines whether the whole run is kept.
        last_valid_run = F.max(when(F.col("_lasts") | F.col("_at_cut"), run_id)).over(
            cumulative_frame(window)
        )
        flagged_df = df.withColumn("_lasts", is_long_enough).withColumn(
            "_stays", last_valid_run == run_id
        )
        return flagged_df.filter("_stays")

    def _join_pieces(self, runs_df: DataFrame, measures: Sequence[Column]) -> DataFrame:
        """Merge partial runs across segment boundaries.

        Only the first and last run of each segment are grouped per key. The others are already
        complete and stay grouped by segment.
        """
        grouped_df = runs_df.withColumn(
            "_group", when(~F.col("_at_cut"), F.col(SEGMENT))
        )
        window = Window.partitionBy(*self.keys, "_group").orderBy(_PLACEMENT_COLUMN)
        follows_boundary = lag(SEGMENT).over(window) != F.col(SEGMENT)
        continues_run = follows_boundary & (lag("label").over(window) == F.col("label"))
        return (
            grouped_df.withColumn("_starts", ~continues_run.eqNullSafe(True))
            .withColumn("_run", count_if("_starts").over(cumulative_frame(window)))
            .groupBy(*self.keys, "_group", "_run", "label")
            .agg(*measures)
        )


def at_start(value: Column | str) -> Column:
    """Return a ``Series.runs`` aggregate that takes ``value`` from a run's first row."""
    return min_by(value, _PLACEMENT_COLUMN)


def at_end(value: Column | str) -> Column:
    """Return a ``Series.runs`` aggregate that takes ``value`` from a run's last row."""
    return max_by(value, _PLACEMENT_COLUMN)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Frame ``window`` from its first row up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
