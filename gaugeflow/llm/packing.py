"""Padded training batches from optimal length buckets.

Every sequence is padded to the upper boundary of its bucket. Dynamic programming over the length
histogram finds the boundaries that minimize padding, and each bucket is then split into batches of
as many sequences as fit in the token budget.
"""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
)

from gaugeflow.llm.numbering import with_group_row_number
from gaugeflow.runtime import materialize


def pack_batches(
    documents_df: DataFrame,
    token_count: Column,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign all tokens to batches, given the ``token_count`` of each document.

    A document longer than ``max_length`` is split into pieces. Returns one row per piece:
    ``doc_id``, ``piece``, ``first_token``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and its ``slot`` in the batch. Batch ids are consecutive, and only the last batch
    of a bucket can be partially filled.

    A document with a null or zero length yields one row with 0 tokens and a null bucket and batch.
    Null ids and duplicate rows are packed like any other. Equal lengths share a bucket, which is
    ordered by a hash of the id. Other columns are ignored. Empty input produces empty output.
    """
    if buckets < 1 or not 0 < max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and the budget must hold the longest sequence"
        )
    lengths_df = documents_df.select(
        "doc_id", greatest(token_count, lit(0)).alias("length")
    )
    pieces_df = _pieces(materialize(lengths_df, "lengths"), max_length)
    non_empty_df = pieces_df.filter("n_tokens > 0")
    # Collects at most ``max_length`` rows to the driver.
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets)

    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_counts = [
        -(
            -sum(count for length, count in histogram.items() if low < length <= high)
            // batch_size
        )
        for low, high, batch_size in zip(
            [0, *boundaries], boundaries, batch_sizes, strict=False
        )
    ]
    bucket = size(
        F.filter(_bigint_array(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    bucketed_df = non_empty_df.withColumn("bucket", bucket)
    numbered_df = with_group_row_number(
        bucketed_df, "bucket", ["doc_id", "piece"], "row"
    )
    padded_length, batch_size, first_batch_id = (
        _bigint_array(values)[col("bucket")]
        for values in (boundaries, batch_sizes, [0, *accumulate(batch_counts)])
    )
    return numbered_df.select(
        *pieces_df.columns,
        "bucket",
        padded_length.alias("padded_length"),
        (first_batch_id + call_function("div", col("row"), batch_size)).alias(
            "batch_id"
        ),
        (col("row") % batch_size).alias("slot"),
    ).unionByName(pieces_df.filter("n_tokens = 0"), allowMissingColumns=True)


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper boundaries that minimize padding for a length histogram.

    ``cost[j]`` is the minimum token count, including padding, for the ``j`` shortest lengths. Each
    additional bucket takes time linear in the number of distinct lengths.
    """
    lengths = sorted(histogram)
    prefix_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [
        length * count
        for length, count in zip([0, *lengths], prefix_counts, strict=True)
    ]
    backpointers = [[0] * len(cost)]
    for _ in range(min(buckets, len(lengths)) - 1):
        cost, bucket_starts = _add_bucket(cost, lengths, prefix_counts)
        backpointers.append(bucket_starts)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    cost: list[int], lengths: list[int], prefix_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the costs with one more bucket, and the start index of the last bucket for each.

    Uses the convex hull trick: each start ``i`` defines the line
    ``cost[i] - prefix_counts[i] * length``, and only starts on the lower envelope are kept.
    """

    def evaluate_line(start: int, length: int) -> int:
        return cost[start] - prefix_counts[start] * length

    def is_dominated(a: int, b: int, c: int) -> bool:
        dx_ab = prefix_counts[b] - prefix_counts[a]
        dx_ac = prefix_counts[c] - prefix_counts[a]
        return (cost[c] - cost[a]) * dx_ab <= (cost[b] - cost[a]) * dx_ac

    hull, new_cost, starts = deque([0]), [0], [0]
    for end, length in enumerate(lengths, 1):
        while len(hull) > 1 and evaluate_line(hull[1], length) < evaluate_line(
            hull[0], length
        ):
            hull.popleft()
        new_cost.append(evaluate_line(hull[0], length) + prefix_counts[end] * length)
        starts.append(hull[0])
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return new_cost, starts


def _pieces(lengths_df: DataFrame, max_length: int) -> DataFrame:
    last_piece = expr(f"greatest(length - 1, 0) DIV {int(max_length)}")
    first_token = col("piece") * max_length
    return lengths_df.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        "doc_id",
        "piece",
        first_token.alias("first_token"),
        least(col("length") - first_token, lit(max_length)).alias("n_tokens"),
    )


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")
