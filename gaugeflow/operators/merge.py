"""Key-based upserts and merges of two DataFrames with the same columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    isnull,
    lit,
    max_by,
    struct,
)

from gaugeflow.functions.keys import join_null_safe
from gaugeflow.skewsafe.lookup import skew_safe_join


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key (null-safe).

    The operation is idempotent.
    """
    return join_null_safe(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` like a SQL ``MERGE`` that compares keys with ``=``.

    Every matching row is overwritten, so duplicate keys are preserved. A key containing a null
    never matches and is inserted on every merge.
    """
    value_columns = [name for name in target.columns if name not in keys]
    packed_updates = updates.select(*keys, struct(*value_columns).alias("_update"))
    updated_target = (
        skew_safe_join(target, packed_updates, keys, "left")
        .select(*keys, coalesce("_update", struct(*value_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )
    inserts = updates.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return updated_target.unionByName(inserts).select(*target.columns)


def merge_once(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    stamp: str = "processed_at",
) -> DataFrame:
    """Merge like ``merge_rows``, but add no rows for updates replayed with the same ``stamp``."""
    null_key_updates = updates.filter(array_contains(array(*map(isnull, keys)), True))
    dedup_keys = [*keys, stamp]
    retained_target = join_null_safe(
        target, null_key_updates.select(*dedup_keys), dedup_keys, "left_anti"
    )
    return merge_rows(retained_target, updates, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], by: str = "processed_at"
) -> DataFrame:
    """Return the row with the highest ``by`` value for each key, treating null keys as equal."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(max_by(struct(*value_columns), by).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def flag_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key is in ``lookup`` (null-safe)."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_column, lit(True))
    return join_null_safe(df, lookup_keys, keys, "left").fillna({flag_column: False})
