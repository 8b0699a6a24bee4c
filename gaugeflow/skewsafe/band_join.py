"""A band join on timestamps, implemented as an equi-join on time buckets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaugeflow.functions.instants import (
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from gaugeflow.runtime import Setting
from gaugeflow.skewsafe.lookup import skew_safe_join

SHARD_ROWS = Setting("spark.gaugeflow.shardRows", 1_000)


def join_within_interval(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """Join rows on ``keys`` where the left and right ``time_cols`` are at most ``tolerance`` apart.

    Rows are joined in time buckets of width ``tolerance``, so the cost scales with the number of
    matches. Skewed buckets are salted on both sides into a grid of shards. Both inputs are read
    twice.
    """
    left_time_col, right_time_col = time_cols
    bucket = floor_time(left_time_col, tolerance)
    candidate_buckets = array(
        shift_time(bucket, -tolerance), bucket, shift_time(bucket, tolerance)
    )
    left = left.withColumn("_period", explode(candidate_buckets))
    right = right.withColumn("_period", floor_time(right_time_col, tolerance))
    bucket_keys = [*keys, "_period"]
    shard_counts = _compute_shard_counts(left, bucket_keys, "_rows").join(
        _compute_shard_counts(right, bucket_keys, "_columns"), bucket_keys
    )
    left = _placed(left, shard_counts, bucket_keys, own="_rows", across="_columns")
    right = _placed(right, shard_counts, bucket_keys, own="_columns", across="_rows")
    return (
        left.join(right, [*bucket_keys, "_rows", "_columns"])
        .filter(
            F.abs(micros_between(left_time_col, right_time_col)) <= to_micros(tolerance)
        )
        .drop("_period", "_rows", "_columns")
    )


def _compute_shard_counts(
    df: DataFrame, bucket_keys: Sequence[str], output_col: str
) -> DataFrame:
    num_shards = ceil(count("*") / SHARD_ROWS.of(df.sparkSession))
    return df.groupBy(*bucket_keys).agg(num_shards.alias(output_col))


def _placed(
    df: DataFrame,
    shard_counts: DataFrame,
    bucket_keys: list[str],
    own: str,
    across: str,
) -> DataFrame:
    """Salt each row: hash it to one ``own`` shard and replicate it to every ``across`` shard."""
    return (
        skew_safe_join(df, shard_counts, bucket_keys)
        .withColumn(own, pmod(xxhash64(*df.columns), col(own)) + 1)
        .withColumn(across, explode(sequence(lit(1), across)))
    )
