"""Near-duplicate embeddings by an exact metric range join (Das Sarma, He and Chaudhuri, 2014).

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance. Each vector is
assigned to the cell of its nearest pivot (its home cell) and replicated to the cells where the
triangle inequality cannot rule out a match. Cells are then joined independently, in tiles of
bounded size. A tile emits match counts and one edge per vector, never the full list of pairs.

Pivots only partition the work: the result does not depend on which are sampled. The less clustered
the vectors are, the more cells each one is replicated to.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from gaugeflow.llm.arrays import to_list_array, to_padded_matrix, lengths_to_offsets
from gaugeflow.llm.linking import compute_components, relabel_by_min_node
from gaugeflow.llm.tiles import map_tiles, assign_tiles
from gaugeflow.runtime import Setting, materialize
from gaugeflow.skewsafe.components import find_component_roots
from gaugeflow.skewsafe.lookup import skew_safe_join

# Number of vectors on each side of a tile. One pivot is selected per half this many vectors.
TILE_VECTORS = Setting("spark.gaugeflow.llm.tileVectors", 8192)
_SAMPLES_PER_PIVOT = 8
# Slack added to distance bounds, well above double-precision rounding error.
_TOLERANCE = 1e-5
_STRIP_SIZE = 256


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.9, max_pivots: int = 2048
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
    connected component) and ``kept``. The pivots are fitted on at most ``8 * max_pivots`` vectors.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Shorter
    arrays are zero-padded. Rows are deduplicated by id, keeping the greatest valid vector, and rows
    with a null id are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vector = when(
        is_finite & exists("embedding", lambda x: x != 0), col("embedding")
    )
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    by_id = embeddings_df.filter("vec_id IS NOT NULL").groupBy(vec_id)
    vectors_df = by_id.agg(F.max(valid_vector).alias("vector"))
    by_vector = vectors_df.dropna().groupBy("vector")
    distinct_df = by_vector.agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")

    links_df = materialize(_join_cells(distinct_df, threshold, max_pivots), "links")
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = relabel_by_min_node(
        compute_components(links_df.select("node", "root").toDF("a", "b"))
    )
    enriched_df = distinct_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    component_id = coalesce("component", "node", "vec_id")
    return skew_safe_join(vectors_df, enriched_df, ["vector"], "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _join_cells(distinct_df: DataFrame, threshold: float, max_pivots: int) -> DataFrame:
    """Return one row per tile and matched ``node``: its ``links`` count and component ``root``."""
    tile_size = TILE_VECTORS.of(distinct_df.sparkSession)
    num_vectors, dim = distinct_df.agg(count("*"), F.max(size("vector"))).first()
    if not num_vectors:
        return distinct_df.select(
            "node", col("copies").alias("links"), col("node").alias("root")
        )
    num_pivots = min(2 * num_vectors // tile_size + 2, max_pivots)
    sample = (
        distinct_df.orderBy(xxhash64("node"))
        .limit(_SAMPLES_PER_PIVOT * num_pivots)
        .toArrow()
    )
    cell_index = _CellIndex(
        _select_pivots(_normalize_vectors(sample["vector"], dim), num_pivots), threshold
    )

    schema = f"{distinct_df.schema.toDDL()}, home BIGINT, cells ARRAY<BIGINT>"
    routed_df = distinct_df.mapInArrow(cell_index.route, schema)
    members_df = materialize(routed_df, "cells").withColumn("group", explode("cells"))
    members_df = members_df.withColumn("is_inner", col("group") == col("home"))
    # One row per pivot, so this is small enough to broadcast.
    chunk_counts_df = members_df.groupBy("group").agg(
        ceil(count_if("is_inner") / tile_size).alias("inner_chunks"),
        ceil(count_if(~col("is_inner")) / tile_size).alias("outer_chunks"),
    )
    tiles_df = assign_tiles(
        members_df.join(broadcast(chunk_counts_df), "group"), "node", "copies", "vector"
    )
    return map_tiles(tiles_df, cell_index.join, "node", "links", "root")


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = to_padded_matrix(vectors, dim).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` vectors from the sample by farthest-first traversal."""
    pivot_indices = [0]
    max_similarity = sample @ sample[0]
    while len(pivot_indices) < max_pivots and max_similarity.min() < 1 - _TOLERANCE:
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[pivot_indices[-1]])
    return sample[pivot_indices]


@dataclass(frozen=True)
class _CellIndex:
    """Pivots and similarity threshold that tasks use to route vectors to cells and join tiles."""

    pivots: np.ndarray
    threshold: float

    @property
    def radius(self) -> float:
        return _cosine_to_euclidean(self.threshold) + _TOLERANCE

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's ``home`` cell and the list of all ``cells`` it is assigned to."""
        cell_ids = np.arange(len(self.pivots))
        for batch in (
            b.slice(i, _STRIP_SIZE)
            for b in batches
            for i in range(0, len(b), _STRIP_SIZE)
        ):
            distances = _cosine_to_euclidean(
                _normalize_vectors(batch["vector"], self.pivots.shape[1])
                @ self.pivots.T
            )
            home_cell = distances.argmin(axis=1, keepdims=True)
            home_distance = distances.min(axis=1, keepdims=True)
            # A matching vector is no closer to this vector's pivot than to its own, so by the
            # triangle inequality the two distances differ by at most twice the radius.
            is_candidate = distances - home_distance <= 2 * self.radius
            # In Euclidean space, the pivots' bisecting hyperplane must also be within the radius.
            pivot_distances = _cosine_to_euclidean(
                self.pivots[home_cell[:, 0]] @ self.pivots.T
            )
            is_candidate &= (
                distances**2 - home_distance**2
                <= 2 * self.radius * pivot_distances + _TOLERANCE
            )
            # For each pair of cells, replicate vectors in one direction only.
            is_target = (cell_ids == home_cell) | (
                is_candidate
                & ((cell_ids > home_cell) == ((cell_ids + home_cell) % 2 == 1))
            )
            target_cells = to_list_array(
                np.nonzero(is_target)[1].copy(),
                lengths_to_offsets(is_target.sum(axis=1)),
            )
            yield batch.append_column("home", pa.array(home_cell[:, 0])).append_column(
                "cells", target_cells
            )

    def join(
        self, tile: pa.RecordBatch, split: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tile's matched nodes, their link counts and their component roots."""
        vectors = _normalize_vectors(tile["vector"], self.pivots.shape[1])
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        distances = _cosine_to_euclidean(
            vectors @ self.pivots[tile["group"][0].as_py()]
        )
        left_indices = np.argsort(distances[: split or None])
        right_indices = split + np.argsort(distances[split:])
        right_vectors = vectors[right_indices]
        right_distances = distances[right_indices]
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left_start in range(0, len(left_indices), _STRIP_SIZE):
            strip = left_indices[left_start : left_start + _STRIP_SIZE]
            # The pivot distances of two matching vectors differ by at most the radius.
            distance_bounds = (
                distances[strip[0]] - self.radius,
                distances[strip[-1]] + self.radius,
            )
            right_start, right_end = np.searchsorted(right_distances, distance_bounds)
            right_start = right_start if split else left_start
            is_match = (
                vectors[strip] @ right_vectors[right_start:right_end].T
                >= self.threshold
            )
            matched_rows = np.flatnonzero(is_match.any(axis=1))
            row, column = np.nonzero(is_match[matched_rows])
            is_unique_pair = slice(None) if split else matched_rows[row] < column
            src = strip[matched_rows[row[is_unique_pair]]]
            dst = right_indices[right_start + column[is_unique_pair]]
            np.add.at(link_counts, src, copy_counts[dst])
            np.add.at(link_counts, dst, copy_counts[src])
            if (needs_merge := roots[src] != roots[dst]).any():
                roots = find_component_roots(
                    len(nodes), roots[src[needs_merge]], roots[dst[needs_merge]]
                )[roots]
        return (
            nodes[link_counts > 0],
            link_counts[link_counts > 0],
            nodes[roots[link_counts > 0]],
        )
