"""Near-duplicate detection with DartMinHash (Christiani, 2020).

Each text is represented as a set of word shingles weighted by frequency. For each element, a
hash-seeded Poisson process generates points ("darts") in the weight-rank plane. Darts below the
element's weight are accepted, and each signature position keeps the one with the lowest rank.
Two signatures match at a position with probability equal to the weighted Jaccard similarity. A
signature costs about one hash per element plus ``k log k`` darts, not ``k`` hashes per element.

Texts with identical shingle sets are deduplicated first. Texts that share an LSH band and most of
their signature form candidate clusters, within which every match is verified on the full texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    substring,
    when,
    xxhash64,
)

from gaugeflow.llm.arrays import (
    to_ragged_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
    splitmix64,
    to_python_strings,
)
from gaugeflow.llm.linking import find_linked_components, relabel_by_min_node
from gaugeflow.llm.tasks import sliced_udf
from gaugeflow.llm.words import TokenizedTexts
from gaugeflow.runtime import broadcast_if_small, materialize
from gaugeflow.skewsafe.lookup import skew_safe_join

# CDF of the number of darts per unit area, which is Poisson(1), scaled to 2 ** 16.
_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(9)])
_DARTS_BY_DRAW = np.searchsorted(_POISSON_CDF, np.arange(2**16) + 0.5).astype(np.uint8)
_SETS_PER_BATCH = 32


@dataclass(frozen=True)
class WeightedSets:
    """Sets of distinct 64-bit ``elements`` with positive ``weights``, stored as ragged arrays."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "WeightedSets":
        """Count the lowercased shingles of ``shingle_size`` words in each text."""
        lowercased = pa.array(
            [text.lower() for text in to_python_strings(texts)], pa.string()
        )
        shingles, counts = TokenizedTexts(lowercased).windows(
            shingle_size, keep_short=True
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        runs = run_offsets(shingles, lengths_to_row_indices(counts))
        return cls(shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "WeightedSets":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = ranges(self.offsets[rows], sizes)
        return WeightedSets(
            self.elements[indices], self.weights[indices], lengths_to_offsets(sizes)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-element ``values`` within each set."""
        return row_sums(values, np.diff(self.offsets))


def signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a 16-bit hash of the lowest-ranked dart at each position; zeros for empty sets."""
    result = np.zeros((len(sets), num_hashes), np.uint16)
    pending = np.flatnonzero(np.diff(sets.offsets))
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        incomplete = []
        for rows in np.array_split(pending, -(-len(pending) // _SETS_PER_BATCH)):
            set_idx, ranks, hashes = _throw_darts(sets.take(rows), expected_darts)
            slots = set_idx * num_hashes + (((hashes >> 32) * num_hashes) >> 32).view(
                np.int64
            )
            min_ranks = np.full(len(rows) * num_hashes, np.inf)
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks[slots])
            result[rows[set_idx[min_idx]], slots[min_idx] % num_hashes] = (
                hashes[min_idx] & 0xFFFF
            )
            incomplete.append(
                rows[np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)]
            )
        pending = np.concatenate(incomplete)
        expected_darts = 2 * expected_darts
    return result


def _throw_darts(
    sets: WeightedSets, expected_darts: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, rank and hash of about ``expected_darts`` lowest-ranked darts per set.

    Region ``r`` of an element spans the weights from ``2**r - 1`` to ``2**(r + 1) - 1``. It is
    split along the rank axis into unit areas, each with a Poisson-distributed number of darts.
    """
    region_counts = np.ceil(np.log2(sets.weights + 1.0)).astype(np.int64)
    element_idx = lengths_to_row_indices(region_counts)
    region = ranges(0, region_counts)
    set_idx = lengths_to_row_indices(np.diff(sets.offsets))[element_idx]
    width = (1 << region).astype(np.float64)
    rank_limit = (expected_darts / sets.sums(sets.weights))[set_idx] * width
    weight_limit = (sets.weights[element_idx] + 1) / width - 1
    seeds = splitmix64(sets.elements[element_idx] + region.view(np.uint64))

    area_counts = np.ceil(rank_limit).astype(np.int64)
    region_idx = lengths_to_row_indices(area_counts)
    area = ranges(0, area_counts)
    seeds = splitmix64(seeds[region_idx] + area.view(np.uint64))
    dart_counts = _DARTS_BY_DRAW[(seeds >> 48).view(np.int64)]

    area_idx = lengths_to_row_indices(dart_counts)
    darts = splitmix64(seeds[area_idx] + ranges(1, dart_counts).view(np.uint64))
    region_idx = region_idx[area_idx]
    weight_pos, rank_pos = darts.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    rank_pos = rank_pos + area[area_idx]
    hits = np.flatnonzero(
        (rank_pos < rank_limit[region_idx]) & (weight_pos < weight_limit[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        set_idx[region_idx],
        rank_pos[hits] / width[region_idx],
        splitmix64(darts[hits]),
    )


@dataclass(frozen=True)
class DartMinHash:
    """Matches texts whose shingles have a weighted Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair with similarity ``s`` is missed with a probability of about
    ``(1 - s**band_rows)**bands + 1e-7``, which is below one in a million with the defaults.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``kept`` per row.

        Texts are never truncated, and a text shorter than a shingle counts as one shingle. Null and
        blank texts match nothing. Rows with a null id also match nothing; they are kept and get a
        null ``class_id``. Duplicate rows produce duplicate results. Other columns are ignored.
        Empty input returns an empty result.
        """
        texts = documents.select(col("doc_id").cast("bigint"), "text")
        signature_udf = sliced_udf(self._sign, "digest BINARY, signature BINARY")
        hashed = texts.select(
            "doc_id", signature_udf(when(isnotnull("doc_id"), texts.text)).alias("s")
        )
        hashed = materialize(hashed.select("doc_id", "s.*"), "signatures")
        unique_docs = (
            hashed.dropna()
            .groupBy("digest", "signature")
            .agg(F.min("doc_id").alias("node"))
        )
        unique_docs = materialize(unique_docs, "distinct-texts")

        candidates = find_linked_components(
            self._shared_buckets(unique_docs), self._signature_comparer
        )
        candidates = broadcast_if_small(candidates.toDF("node", "group"))
        candidate_texts = candidates.join(texts.toDF("node", "payload"), "node")
        clusters = relabel_by_min_node(
            find_linked_components(candidate_texts.distinct(), self._text_comparer)
        )

        by_digest = unique_docs.join(clusters, "node", "left").select(
            "digest", "node", "component"
        )
        class_id = coalesce("component", "node", "doc_id")
        return skew_safe_join(
            hashed.select("doc_id", "digest"), by_digest, ["digest"], "left"
        ).select(
            "doc_id",
            class_id.alias("class_id"),
            class_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return one full row for each id that ``classes`` keeps, plus all rows with a null id.

        Among rows with the same id, one with the maximum text is kept. Only ids with rows to remove
        are joined to the documents, which avoids a shuffle when they are few enough to broadcast.
        """
        by_id = self.classes(documents).dropna().groupBy("doc_id")
        id_stats = by_id.agg(F.max("kept").alias("kept"), count("*").alias("copies"))
        affected_ids = materialize(
            id_stats.filter("NOT kept OR copies > 1"), "losing-ids"
        )
        rows = documents.select("doc_id", "text", struct("*").alias("row"))
        deduplicated = rows.join(
            broadcast_if_small(affected_ids), "doc_id", "left_anti"
        ).select("row")
        if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
            duplicates = rows.join(
                broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
            )
            max_text_row = max_by("row", struct("text")).alias("row")
            deduplicated = deduplicated.union(
                duplicates.groupBy("doc_id").agg(max_text_row).select("row")
            )
        return deduplicated.select("row.*")

    def _sign(self, texts: pa.Array) -> pa.Array:
        sets = WeightedSets.of_shingles(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(
                sets.elements[a:b].tobytes() + sets.weights[a:b].tobytes()
            )
            for a, b in pairwise(sets.offsets.tolist())
        ]
        signature_bytes = [
            row.tobytes() for row in signatures(sets, self.bands * self.band_rows)
        ]
        is_blank = pa.array(np.diff(sets.offsets) == 0)
        return pa.StructArray.from_arrays(
            [digests, signature_bytes], ["digest", "signature"], mask=is_blank
        )

    def _shared_buckets(self, unique_docs: DataFrame) -> DataFrame:
        """Return the signatures in each multi-text LSH bucket, deduplicating buckets by members."""
        band_bytes = 2 * self.band_rows
        bucket_keys = [
            xxhash64(
                lit(band), substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.bands)
        ]
        entries = unique_docs.select(
            explode(array(*bucket_keys)).alias("group"), "node"
        )
        checksum = bit_xor(xxhash64("node"))
        buckets = (
            entries.groupBy("group")
            .agg(
                F.min("node").alias("first"),
                F.max("node").alias("last"),
                checksum.alias("roll"),
            )
            .filter("first < last")
            .groupBy("first", "last", "roll")
            .agg(F.min("group").alias("group"))
            .select("group")
        )
        buckets = broadcast_if_small(materialize(buckets, "buckets"))
        payloads = unique_docs.select("node", col("signature").alias("payload"))
        return entries.join(buckets, "group", "left_semi").join(payloads, "node")

    def _signature_comparer(
        self, payloads: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        matrix = to_ragged_bytes(payloads)[0].view(np.uint16).reshape(len(payloads), -1)
        min_matches = self._least_agreement
        return (
            lambda row, other_rows: (matrix[other_rows] == matrix[row]).sum(axis=1)
            >= min_matches
        )

    @cached_property
    def _least_agreement(self) -> int:
        """Minimum number of matching signature positions, for a false negative rate below 1e-7."""
        n, p = self.bands * self.band_rows, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf < 1e-7 for cdf in accumulate(binomial_pmf))

    def _text_comparer(
        self, texts: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = WeightedSets.of_shingles(texts, self.shingle_words)
        _, codes, doc_freqs = np.unique(
            sets.elements, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[codes] > 1
        shared_offsets = lengths_to_offsets(is_shared)[sets.offsets]
        shared = WeightedSets(codes[is_shared], sets.weights[is_shared], shared_offsets)
        totals = sets.sums(sets.weights)
        max_overlap = shared.sums(shared.weights)
        weight_by_code = np.zeros(len(doc_freqs), np.int64)

        def meets_threshold(
            overlap: np.ndarray, row: int, other_rows: np.ndarray
        ) -> np.ndarray:
            return (
                overlap / np.maximum(totals[row] + totals[other_rows] - overlap, 1)
                >= self.threshold
            )

        def is_near_duplicate(row: int, other_rows: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(max_overlap[row], max_overlap[other_rows]), row, other_rows
            )
            if len(candidate_rows := other_rows[is_match]):
                row_slice = slice(*shared.offsets[row : row + 2])
                candidates = shared.take(candidate_rows)
                weight_by_code[shared.elements[row_slice]] = shared.weights[row_slice]
                overlap = candidates.sums(
                    np.minimum(candidates.weights, weight_by_code[candidates.elements])
                )
                weight_by_code[shared.elements[row_slice]] = 0
                is_match[is_match] = meets_threshold(overlap, row, candidate_rows)
            return is_match

        return is_near_duplicate
