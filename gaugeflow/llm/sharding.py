"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in functions.

Each key seeds a PRNG that determines the shard counts at which the key moves to the newest shard.
This needs no hash ring or lookup table. Adding a shard to ``n`` existing ones moves one in
``n + 1`` keys to the new shard and leaves all other keys in place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gaugeflow.llm.numbering import with_group_row_number

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) < 22 times. The probability of more than 128 is below 1e-50.
_MAX_JUMPS = 128
_LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit ``seed`` to a shard ID from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(seed.alias("seed"), shard.alias("shard"), target.alias("target"))

    def jump(acc: Column, _: Column) -> Column:
        seed = _next_seed(acc.seed)
        target = floor(
            (acc.target + 1) * (2.0**31 / (shiftrightunsigned(seed, 33) + 1))
        )
        return when(
            acc.target < num_shards, make_state(seed, acc.target, target)
        ).otherwise(acc)

    zero = lit(0).cast("bigint")
    steps = array_repeat(zero, min(num_shards, _MAX_JUMPS))
    return aggregate(
        steps, make_state(seed, zero, zero), jump, lambda acc: acc.shard
    ).cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard ID for a ``key`` of any type. All null keys map to the same shard."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, key: str, num_shards: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    The shard depends only on ``key`` and ``num_shards``; null is treated as a regular key. For
    skewed keys, pass tie-breaker columns in ``ties`` to distribute the row numbering across tasks.
    Duplicate rows each get their own slot. Existing ``shard`` and ``slot`` columns are replaced,
    and all other columns pass through unchanged. Empty input produces empty output.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    return with_group_row_number(sharded_df, "shard", [key, *ties], "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard.

    Within a shard, ``part=<n>`` holds the ``n``-th range of ``rows_per_file`` rows, sorted by slot.
    """
    (
        sharded_df.withColumn("part", expr(f"slot DIV {int(rows_per_file)}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * _LCG_MULTIPLIER + 1`` mod 2**64 in 32-bit halves to avoid ANSI overflow."""
    # Treat the multiplier's low half as negative to keep every product within 63 bits.
    mult_high = (_LCG_MULTIPLIER >> 32) + 1
    mult_low = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    seed_high = shiftrightunsigned(seed, 32)
    seed_low = seed.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = seed_low * mult_low + 1
    result_high = (
        seed_high * mult_low + seed_low * mult_high + shiftright(result_low, 32)
    )
    return shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )
