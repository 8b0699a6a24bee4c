"""Split the rows of hot keys into contiguous segments.

As in range partitioning, split points are chosen from a random sample. Sampling only affects how
the work is distributed; every row is still processed. The split points are fixed before any row is
assigned, so a retried task assigns its rows to the same segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from gaugeflow.functions.keys import join_null_safe
from gaugeflow.runtime import SEGMENT_ROWS, cached

SEGMENT = "_segment"
IS_HOT = "_is_hot"

# Above this limit, segments grow in size rather than in number. This bounds the per-segment data
# that is collected, broadcast or merged, regardless of input size.
MAX_SEGMENTS = 50_000
_PROBES_PER_SEGMENT = 20
# An IN filter with more values than this would not help with data skipping.
_MOST_LISTED_KEYS = 200


@dataclass(frozen=True)
class Cuts:
    """Sorted split points on the ``order`` columns for each hot value of ``keys``."""

    keys: Sequence[str]
    order: Sequence[str]
    table: pa.Table
    # Whether enough rows tie on one sort position to fill a segment. Tied rows cannot be split.
    has_hot_position: bool

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Cuts | None":
        """Sample ``df`` in one scan to choose split points; return None if no key is hot."""
        segment_rows = SEGMENT_ROWS.of(df.sparkSession)
        stride = min(_PROBES_PER_SEGMENT, segment_rows)
        positions = df.select(*keys, struct(*order_cols).alias("_position"))
        with cached(positions.sample(stride / segment_rows, seed=0)) as samples:
            estimated_segments = samples.count() / stride
            if estimated_segments < 1:
                return None
            downsampled = samples.sample(
                min(1.0, MAX_SEGMENTS / estimated_segments), seed=1
            )
            split_points = _select_split_points(downsampled, keys, stride).toArrow()
        if split_points.num_rows == 0:
            return None
        return cls(
            keys,
            order_cols,
            split_points.drop_columns("_repeats"),
            pc.any(split_points["_repeats"]).as_py(),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``IS_HOT`` and ``SEGMENT``, the count of the key's split points at or before the row.

        The segment is found by a binary search that is unrolled into the query plan.
        """
        lookup = broadcast(df.sparkSession.createDataFrame(self.table))
        segmented = join_null_safe(df, lookup, self.keys, "left").withColumns(
            {IS_HOT: isnotnull("_cuts") & self._may_be_hot(), SEGMENT: lit(0)}
        )
        max_split_points = pc.max(pc.list_value_length(self.table["_cuts"])).as_py()
        segment = col(SEGMENT)
        position = struct(*self.order)
        for bit in reversed(range(max_split_points.bit_length())):
            step = 1 << bit
            is_at_or_after_split = get("_cuts", segment + (step - 1)) <= position
            segmented = segmented.withColumn(
                SEGMENT, segment + when(is_at_or_after_split, step).otherwise(0)
            )
        return segmented.drop("_cuts")

    def _may_be_hot(self) -> Column:
        """Build a key-only predicate so a filter on ``IS_HOT`` can be pushed down to the scan."""
        predicate = lit(True)
        for key in self.keys:
            hot_values = pc.unique(self.table[key])
            if len(hot_values) <= _MOST_LISTED_KEYS and not hot_values.null_count:
                predicate &= col(key).isin(hot_values.to_pylist())
        return predicate


def _select_split_points(
    samples: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Collect every ``stride``-th sampled position per key as ``_cuts`` and flag duplicates."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    split_points = sort_array(collect_set("_position"))
    return (
        samples.withColumn("_is_cut", pmod(row_number, stride) == 0)
        .filter("_is_cut")
        .groupBy(*keys)
        .agg(
            split_points.alias("_cuts"),
            (count("*") > size(split_points)).alias("_repeats"),
        )
    )
