"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each ``group`` is hash-partitioned into chunks. A tile is a pair of its chunks, ``low`` and ``high``.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gaugeflow.llm.arrays import run_offsets

TILE_KEYS = ("group", "low", "high")


def assign_tiles(members: DataFrame, *columns: str) -> DataFrame:
    """Replicate members across tiles, pairing each inner member with every other exactly once.

    ``members`` must have the columns ``group``, ``node`` and ``is_inner``, plus the group's chunk
    counts ``inner_chunks`` and ``outer_chunks``. Outer members are never paired with each other.
    """
    n_inner = col("inner_chunks")
    n_outer = col("outer_chunks")
    is_inner = col("is_inner")
    node_hash = xxhash64("group", "node")
    chunk = when(is_inner, pmod(node_hash, n_inner)).otherwise(
        n_inner + pmod(node_hash, n_outer)
    )
    partner_chunks = sequence(
        lit(0), when(is_inner, n_inner + n_outer).otherwise(n_inner) - 1
    )
    return (
        members.filter(n_inner > 0)
        .select(
            "group",
            chunk.alias("chunk"),
            explode(partner_chunks).alias("partner"),
            *columns,
        )
        .select(
            "group",
            least("chunk", "partner").alias("low"),
            greatest("chunk", "partner").alias("high"),
            (col("chunk") > col("partner")).alias("is_high"),
            *columns,
        )
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch, int], Sequence[np.ndarray]],
    *output_cols: str,
) -> DataFrame:
    """Apply ``compare(tile, split)`` to each tile and return the results as BIGINT columns.

    ``compare`` should pair ``tile[:split]`` with ``tile[split:]``, or all rows if ``split`` is 0.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (compare(tile, split) for tile, split in _iter_tiles(batches))
        while buffered := list(islice(results, 256)):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*buffered, strict=True))),
                names=output_cols,
            )

    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "is_high"
    )
    return sorted_tiles.mapInArrow(
        process_partition, ", ".join(f"{name} BIGINT" for name in output_cols)
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in _rebatch_at_tile_boundaries(batches):
        group, low, high = (batch[key].to_numpy() for key in TILE_KEYS)
        is_high = batch["is_high"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_offsets(group, low, high).tolist()):
            split = int(is_high[start:end].argmax())
            if split or low[start] == high[start]:
                yield batch.slice(start, end - start), split


def _rebatch_at_tile_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch]) if carryover else batch
        last_tile_start = run_offsets(*(batch[key].to_numpy() for key in TILE_KEYS))[-2]
        yield batch.slice(0, last_tile_start)
        carryover = [batch.slice(last_tile_start)]
    yield from carryover
