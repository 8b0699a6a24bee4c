"""Shuffle large numbers of small records as compressed payloads, one per destination shard.

Each record is a column of an integer matrix, and its first field is the shard id. Using one Spark
row per record would take several times as much space and time.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.llm.arrays import run_offsets

PACKED_RECORDS_SCHEMA = "shard INT, n_records INT, data BINARY"


def deliver(
    packed_df: DataFrame,
    num_fields: int,
    shard_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by shard and apply ``shard_fn`` to each shard's ``num_fields``-field records."""

    def process_shard(shard_table: pa.Table) -> pa.Table:
        return pa.table(shard_fn(unpack_records(shard_table, num_fields)))

    # Shards are few and equally sized, so hash partitioning would skew tasks through collisions.
    num_partitions = int(
        packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        packed_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def pack_records(shard_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Compress the records into one ``PACKED_RECORDS_SCHEMA`` row per shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shard_ids[order])
    # Group bytes by significance to improve compression, since most high bytes are identical.
    byte_planes = (
        records.take(order, axis=1)
        .view(np.uint8)
        .reshape(*records.shape, 8)
        .swapaxes(1, 2)
    )
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(byte_planes[..., a:b].flatten(), asbytes=True)
        for a, b in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
            "n_records": np.diff(offsets).astype(np.int32),
            "data": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed_table: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress all rows of ``packed_table`` into a single record matrix."""
    counts = packed_table["n_records"].to_numpy().tolist()
    records = np.empty((num_fields, sum(counts), 8), np.uint8)
    start = 0
    codec = pa.Codec("zstd")
    for count, payload in zip(counts, packed_table["data"], strict=True):
        byte_planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), num_fields * 8 * count), np.uint8
        )
        records[:, start : start + count] = byte_planes.reshape(
            num_fields, 8, count
        ).swapaxes(1, 2)
        start += count
    return records.view(np.int64)[..., 0]
