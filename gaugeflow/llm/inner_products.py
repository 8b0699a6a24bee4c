"""Exact top-k inner products, after LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017).

Candidates are scanned by descending norm, so a query can stop early once the product of the norms
falls below its k-th best score. Vectors are first projected onto the singular vectors of the
candidates. The inner product of the leading coordinates, plus the Cauchy-Schwarz bound on the
rest, prunes most pairs, and only the remaining pairs are scored exactly in integer arithmetic.

Candidates are range-partitioned into blocks. Every query searches the first block to get a score
threshold, which determines how many more blocks it must scan; these are searched in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeflow.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    lengths_to_offsets,
    ranges,
)
from gaugeflow.llm.tasks import sum_over_partitions
from gaugeflow.runtime import Setting, materialize

# Target number of candidates per block. Each task handles about a quarter as many queries.
BLOCK_VECTORS = Setting("spark.gaugeflow.llm.blockVectors", 8192)
# Fraction of the candidates' total squared norm captured by the leading coordinates.
_LEADING_ENERGY_RATIO = 0.9
# Bounds are relaxed by this fraction of the product of the norms, well above float64 error.
_TOLERANCE = 1e-9
# Doubles represent integers exactly up to this value.
_MAX_NORM = 2.0**53
# Maximum number of early termination points across the blocks.
_MAX_STOPS = 4096
_STRIP, _PAIRS_AT_ONCE = 512, 8192
_MAX_SCORE = 2**63 - 1
_SEARCH_RESULT_SCHEMA = (
    "query_id BIGINT, floor BIGINT, stops BIGINT, "
    "best ARRAY<STRUCT<vec_id: BIGINT, score: BIGINT>>"
)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is NaN or exceeds 53 bits."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < _MAX_NORM, floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``. Self-matches are excluded, ties go
    to the smaller id, and scores that overflow 64 bits are clamped. A row is dropped if its id, its
    vector or any component is null, or if its norm is 2**53 or more. Shorter arrays, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the maximum vector. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    block_size = BLOCK_VECTORS.of(candidates.sparkSession)
    queries = materialize(_select_valid_vectors(queries), "queries")
    candidates = _select_valid_vectors(candidates)
    (n_queries, query_dim), (n_candidates, candidate_dim) = map(
        _get_count_and_dimension, (queries, candidates)
    )
    dim = max(query_dim, candidate_dim)
    n_blocks = n_candidates // block_size + 1
    by_norm = candidates.repartitionByRange(n_blocks, desc("length"), "vec_id")
    block_id = spark_partition_id().cast("bigint")
    blocks = materialize(by_norm.withColumn("block", block_id), "blocks")
    stride = n_blocks // _MAX_STOPS + 1
    search = _Search(
        k,
        *_compute_svd_rotation(blocks, dim),
        _compute_suffix_max_norms(blocks, stride),
    )
    run_search = partial(_search_blocks, search, 4 * n_queries // block_size + 1)

    queries = queries.withColumnRenamed("vec_id", "query_id")
    initial_cols = {"block": lit(0).cast("bigint"), "floor": lit(-_MAX_SCORE)}
    first_pass = materialize(
        run_search(queries.withColumns(initial_cols), blocks.filter("block = 0")),
        "floors",
    )
    remaining_blocks = explode(sequence(lit(1), col("stops") * stride - 1)).alias(
        "block"
    )
    pending = first_pass.filter(col("stops") * stride > 1).join(queries, "query_id")
    pending = pending.select(*queries.columns, "floor", remaining_blocks)
    results = first_pass.unionByName(run_search(pending, blocks.filter("block > 0")))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        results.select("query_id", inline("best"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _search_blocks(
    search: "_Search", bundles: int, visitors: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Search each block for its assigned queries, which are hashed into ``bundles`` buckets."""
    query_bucket = pmod(xxhash64("query_id"), lit(bundles))
    all_buckets = explode(sequence(lit(0).cast("bigint"), lit(bundles - 1)))
    queries = visitors.withColumn("bundle", query_bucket).groupBy("block", "bundle")
    candidates = blocks.withColumn("bundle", all_buckets).groupBy("block", "bundle")
    return queries.cogroup(candidates).applyInArrow(
        lambda a, b: search.within(a, b), _SEARCH_RESULT_SCHEMA
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<bigint>")
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))
    return (
        df.select(
            col("vec_id").cast("bigint"), vector.alias("vector"), norm.alias("length")
        )
        .filter(col("vec_id").isNotNull() & (col("length") < _MAX_NORM))
        .groupBy("vec_id")
        .agg(F.max(struct("vector", "length")).alias("greatest"))
        .select("vec_id", "greatest.*")
    )


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(count("*"), greatest(F.max(size("vector")), lit(1))).first()


def _compute_svd_rotation(candidates: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and the number of leading components."""

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (
            to_padded_matrix(batch["vector"], dim).astype(np.float64)
            for batch in batches
        )
        return sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))

    gram_matrix = sum_over_partitions(
        candidates.select("vector"), compute_gram_matrix, dim * dim
    )
    rotation, energies, _ = np.linalg.svd(gram_matrix.reshape(dim, dim))
    return (
        rotation,
        int(
            np.searchsorted(np.cumsum(energies), _LEADING_ENERGY_RATIO * energies.sum())
        )
        + 1,
    )


def _compute_suffix_max_norms(blocks: DataFrame, stride: int) -> np.ndarray:
    """For every ``stride``-th block, return the maximum norm in that block or any later one."""
    max_norms = dict(
        blocks.groupBy(expr(f"block DIV {stride}")).max("length").collect()
    )
    reversed_norms = [
        max_norms.get(i, 0.0) for i in range(max(max_norms, default=0), -1, -1)
    ]
    return np.maximum.accumulate(reversed_norms)[::-1]


@dataclass(frozen=True)
class _Search:
    """The parameters a task needs to search one block."""

    k: int
    rotation: np.ndarray
    leading: int
    longest_from: np.ndarray

    def within(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        """Return each query's top matches that meet its threshold, new threshold and scan limit."""
        block = block.sort_by([("length", "descending"), ("vec_id", "ascending")])
        query_ids, query_norms = (
            queries[name].to_numpy() for name in ("query_id", "length")
        )
        block_ids, block_norms = (
            block[name].to_numpy() for name in ("vec_id", "length")
        )
        dim = len(self.rotation)
        query_matrix = to_padded_matrix(queries["vector"], dim)
        block_matrix = to_padded_matrix(block["vector"], dim)
        reduced_queries = self._outline(query_matrix)
        reduced_block = self._outline(block_matrix)
        thresholds = queries["floor"].to_numpy().copy()
        top_k = np.zeros((3, 0), np.int64)

        end = 0
        while end < len(block_ids):
            # Start with small batches so that thresholds rise before most pairs are evaluated.
            start = end
            end = end + min(end + 4 * self.k, _STRIP)
            norm_bounds = query_norms * block_norms[start]
            cutoffs = np.where(
                thresholds > -_MAX_SCORE, thresholds - _TOLERANCE * norm_bounds, -np.inf
            )
            if not len(active := np.flatnonzero(norm_bounds >= cutoffs)):
                break
            upper_bounds = reduced_queries[active] @ reduced_block[start:end].T
            query_idx, candidate_idx = np.nonzero(upper_bounds >= cutoffs[active, None])
            query_idx = active[query_idx]
            candidate_idx = start + candidate_idx
            scores = _compute_inner_products(
                query_matrix, query_idx, block_matrix, candidate_idx
            )
            is_match = (scores >= thresholds[query_idx]) & (
                query_ids[query_idx] != block_ids[candidate_idx]
            )
            matches = np.stack([query_idx, block_ids[candidate_idx], scores])[
                :, is_match
            ]
            top_k = self._keep_best(top_k, matches, thresholds)

        min_norms = (
            np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - _TOLERANCE)
        )
        query_idx, *columns = np.ascontiguousarray(top_k)
        entries = pa.StructArray.from_arrays(columns, ["vec_id", "score"])
        return pa.table(
            {
                "query_id": query_ids,
                "floor": thresholds,
                "stops": np.searchsorted(-self.longest_from, -min_norms, "right"),
                "best": to_list_array(
                    entries,
                    lengths_to_offsets(
                        np.bincount(query_idx, minlength=len(thresholds))
                    ),
                ),
            }
        )

    def _outline(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates and the residual norm, used to bound scores."""
        leading, residual = np.split(vectors @ self.rotation, [self.leading], axis=1)
        return np.column_stack([leading, np.linalg.norm(residual, axis=1)])

    def _keep_best(
        self, top_k: np.ndarray, matches: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Keep each query's top k (query, id, score) entries and update ``thresholds`` in place."""
        query_idx, ids, scores = entries = np.concatenate([top_k, matches], axis=1)
        entries = entries[:, np.lexsort((ids, -scores, query_idx))]
        rank = ranges(1, np.bincount(query_idx))
        thresholds[entries[0, rank == self.k]] = entries[2, rank == self.k]
        return entries[:, rank <= self.k]


def _compute_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_idx), np.int64)
    for start in range(0, len(left_idx), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        pairs = left[left_idx[batch]], right[right_idx[batch]]
        exact, approx = (
            np.einsum("ij,ij->i", *pairs, dtype=dtype) for dtype in (np.int64, float)
        )
        overflowed = np.abs(approx - exact) > 2.0**63
        scores[batch] = np.where(
            overflowed, np.where(approx > 0, 1, -1) * _MAX_SCORE, exact
        )
    return scores
