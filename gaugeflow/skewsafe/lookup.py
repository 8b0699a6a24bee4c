"""Skew-safe joins to a lookup table with one row per key, such as per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeflow.functions.keys import join_null_safe


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` in a way that lets adaptive query execution (AQE) split hot keys.

    AQE optimizes a skewed join only if both sides come directly from a shuffle and nothing relies
    on the join's partitioning. A plain join shares its shuffle with an aggregation on the same
    keys, so it is not split. A null-safe join hashes its keys differently and never shares that
    shuffle.
    """
    non_null_lookup = lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return join_null_safe(df, non_null_lookup, keys, how)
