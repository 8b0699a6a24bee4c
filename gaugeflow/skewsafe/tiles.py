"""Pairwise comparison of group members in tiles of bounded size.

A group's members are ranked and split into blocks, and each pair of blocks forms a tile. A task
compares the two blocks as matrices and emits only what the caller needs, so individual pairs are
never shuffled, and a large group becomes many tiles instead of one large task.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from gaugeflow.functions.numbers import floor_divide
from gaugeflow.runtime import Setting
from gaugeflow.skewsafe.series import Series

BLOCK_MEMBERS = Setting("spark.gaugeflow.blockMembers", 1024)
# A member larger than this counts as several, which also bounds a block's size in bytes.
_MEMBER_BYTES = 32 << 10


def map_tiles(
    members_df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    member_bytes: Column | None = None,
) -> DataFrame:
    """Apply ``compare(left, right)`` to every tile of every group in ``members_df``.

    Both tables hold member rows with a ``rank`` ordered by ``member_col``. Each pair of members in
    a group appears exactly once with the lower rank on the left.
    """
    block_size = BLOCK_MEMBERS.of(members_df.sparkSession)
    weight = (
        None if member_bytes is None else floor_divide(member_bytes, _MEMBER_BYTES) + 1
    )
    block, last_block = (
        floor_divide(col(name) - 1, block_size) for name in ("rank", "total")
    )
    replicated_df = (
        Series.of(members_df, keys, [member_col])
        .with_rank(weight)
        .rows.withColumn("_block", block)
        .withColumn("_other", explode(sequence(lit(0), last_block)))
        .withColumns(
            {"_left": least("_block", "_other"), "_right": greatest("_block", "_other")}
        )
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["_block"], tile[side]))
            for side in ("_left", "_right")
        )
        return compare(left, right)

    return replicated_df.groupBy(*keys, "_left", "_right").applyInArrow(
        compare_blocks, schema
    )
