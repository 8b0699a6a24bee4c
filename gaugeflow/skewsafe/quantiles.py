"""Exact percentiles from the ranks of a ``Series``.

Spark's exact ``percentile`` buffers all of a group's values in one task. Ranking them with
``Series.with_rank`` avoids this, and each percentile is then read from one row (nearest rank).
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from gaugeflow.functions.numbers import floor_divide


def contains_percentile(percentile: int, weight_col: str | None = None) -> Column:
    """Return whether a ranked row covers the target rank ``ceil(total * percentile / 100)``.

    ``weight_col`` is the weight column used to rank the rows, if any.
    """
    target_rank = floor_divide(col("total") * percentile + 99, 100)
    rank = col("rank")
    if weight_col is None:
        return rank == target_rank
    return (rank >= target_rank) & (rank - col(weight_col) < target_rank)
