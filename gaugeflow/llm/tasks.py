"""Helpers for running NumPy code in Spark tasks with bounded memory and aggregating the results."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Maximum input size a task processes at once. Only a single-row slice can exceed it.
SLICE_BYTES = 4 << 20


def iter_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``limit`` bytes (or one row), preserving row order."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > limit:
            mid = batch.num_rows // 2
            yield from iter_slices([batch.slice(0, mid), batch.slice(mid)], limit)
        elif batch.num_rows:
            yield batch


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of its input columns."""

    def apply(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in input_batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            batch = pa.record_batch(
                list(columns), names=list(map(str, range(len(columns))))
            )
            for batch_slice in iter_slices([batch], limit):
                yield func(*batch_slice.columns)

    # Mark as nondeterministic so that filtering on the result does not evaluate the UDF twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``partition_func`` computes from each partition's slices.

    Each reducer sums one segment of the vector, so the driver collects only the final totals.
    """
    num_reducers = min(
        size, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.ravel(partition_func(iter_slices(batches))).astype(np.float64)
        if partial_sums.any():
            segments = [
                segment.tobytes()
                for segment in np.array_split(partial_sums, num_reducers)
            ]
            yield pa.record_batch(
                {"stretch": np.arange(num_reducers), "numbers": segments}
            )

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += sum(
                np.frombuffer(segment.as_buffer()) for segment in batch["numbers"]
            )
        yield pa.record_batch(
            {"stretch": batch["stretch"][:1], "numbers": [total.tobytes()]}
        )

    schema = "stretch BIGINT, numbers BINARY"
    sums = (
        df.mapInArrow(scatter, schema)
        .groupBy("stretch")
        .applyInArrow(sum_segments, schema)
        .collect()
    )
    if not sums:
        return np.zeros(size)
    return np.concatenate([np.frombuffer(row.numbers) for row in sorted(sums)])
