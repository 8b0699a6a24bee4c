"""Separate groups that fit in a single task from oversized groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeflow.runtime import MAX_ROWS_PER_TASK, broadcast_if_small, materialize


def split_by_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups within ``MAX_ROWS_PER_TASK`` and larger groups (None if absent).

    An iterative algorithm can process a small group in one task and one pass. Only the large groups
    need a Spark job for every iteration.
    """
    df = materialize(df, "groups")
    max_rows = MAX_ROWS_PER_TASK.of(df.sparkSession)
    large_keys = df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    if df.count() <= max_rows or large_keys.isEmpty():
        return df, None
    large_keys = broadcast_if_small(materialize(large_keys, "large-keys"))
    large_group_rows = materialize(
        df.join(large_keys, list(keys), "left_semi"), "large-groups"
    )
    return df.join(large_keys, list(keys), "left_anti"), large_group_rows
