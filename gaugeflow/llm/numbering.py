"""Gapless numbers within groups of any size, from built-in functions alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

# A group is cut into this many stripes, which different tasks sort.
NUM_STRIPES = 1024


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``rows`` has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_group_row_number(
    rows: DataFrame, group: str, identity: Sequence[str], number: str
) -> DataFrame:
    """``rows`` with the column ``number``, which counts from 0 within each non-null ``group``.

    The order is a shuffle that depends only on the ``identity`` columns. Rows are hashed into
    stripes, and each stripe counts on from the total of those before it, so no task holds a group.
    """
    stripe, of_group, of_stripe, first = (
        unique_column_name(rows, name)
        for name in ("stripe", "of_group", "of_stripe", "first_number")
    )
    draw = xxhash64(lit("stripe"), *identity)
    striped = rows.withColumn(stripe, pmod(draw, lit(NUM_STRIPES)))
    so_far = F.sum("count").over(Window.partitionBy(of_group).orderBy(of_stripe))
    firsts = (
        striped.groupBy(col(group).alias(of_group), col(stripe).alias(of_stripe))
        .count()
        .select(of_group, of_stripe, (so_far - col("count")).alias(first))
    )
    place = row_number().over(Window.partitionBy(group, stripe).orderBy(*identity))
    return (
        striped.join(
            firsts, [col(group) == col(of_group), col(stripe) == col(of_stripe)]
        )
        .withColumn(number, col(first) + place - 1)
        .drop(stripe, of_group, of_stripe, first)
    )
