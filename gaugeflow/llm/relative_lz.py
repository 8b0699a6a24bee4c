"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The whole corpus is the reference. It is split into blocks that overlap by ``window - 1`` words, so
that every window lies within one block. A document is factorized greedily against the blocks of
earlier documents, and factors at least one window long are its duplicate spans.

A block that shares no window with a document can only produce short factors. A sharded index of all
windows therefore first identifies the blocks each document requires, and only those are shuffled to
it. The index compares fingerprints, while the parser compares the actual words.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
)

from gaugeflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    run_offsets,
    splitmix64,
)
from gaugeflow.llm.numbering import unique_column_name
from gaugeflow.llm.parcels import PACKED_RECORDS_SCHEMA, deliver, pack_records
from gaugeflow.llm.tasks import sliced_udf, iter_slices
from gaugeflow.llm.words import TokenizedTexts
from gaugeflow.runtime import broadcast_if_small, materialize

# The number of windows that start in one reference block.
BLOCK_WINDOWS = 64
# Bytes of input text per shard of the window index.
SHARD_TEXT_BYTES = 6 << 20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
_PARSE_RESULT_SCHEMA = (
    "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, length: BIGINT>>, rest BINARY"
)


def remove_repeated_spans(documents_df: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Every row is returned with ``n_words``, its duplicate ``spans`` (``start`` and ``length``, in
    words), ``n_removed`` and ``kept_text``, which preserves the whitespace of the remaining text.
    Duplicates are detected against the original input, and texts are never truncated.

    Null, empty and short texts are unchanged. Rows with the same id are not deduplicated against
    each other, and rows with a null id are neither modified nor used as a reference. Other columns
    pass through unless an output column has the same name. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window must have a word, not {window}")
    texts = documents_df.select(col("doc_id").cast("bigint"), "text").dropna()
    join_key, blocks_col, parse_col = (
        unique_column_name(documents_df, name) for name in ("target", "blocks", "parse")
    )
    requests_df = _find_required_blocks(texts, window)
    references_df = _fetch_reference_blocks(texts, requests_df, window).toDF(
        join_key, blocks_col
    )
    parsed = col(parse_col)
    num_removed = aggregate(
        parsed.spans, lit(0).cast("bigint"), lambda acc, span: acc + span.length
    )
    return (
        documents_df.join(references_df, col("doc_id") == col(join_key), "left")
        .withColumn(
            parse_col,
            sliced_udf(partial(_parse_slice, window), _PARSE_RESULT_SCHEMA)(
                "text", blocks_col
            ),
        )
        .withColumns(
            {
                "n_words": parsed.n_words,
                "spans": parsed.spans,
                "n_removed": num_removed,
                "kept_text": coalesce(parsed.rest.cast("string"), "text"),
            }
        )
        .drop(join_key, blocks_col, parse_col)
    )


def _find_required_blocks(texts: DataFrame, window: int) -> DataFrame:
    """For each duplicate window in ``doc_id``, find its ``block`` in an earlier ``source``."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        total_bytes // SHARD_TEXT_BYTES + 1, 2 * spark.sparkContext.defaultParallelism
    )

    def hash_to_shard(keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys.view(np.uint64)) % num_shards).view(np.int64)

    def emit_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            words = TokenizedTexts(batch["text"])
            fingerprints, window_counts = words.windows(window)
            # Mixing in the first word's hash makes the shard id act as extra fingerprint bits.
            shard_ids = hash_to_shard(
                fingerprints + words.hashes[ranges(words.offsets[:-1], window_counts)]
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
            block_ids = ranges(0, window_counts) // BLOCK_WINDOWS
            deduplicated = _deduplicate_windows(
                np.stack([shard_ids, doc_ids, fingerprints.view(np.int64), block_ids])
            )
            yield pack_records(deduplicated[0], deduplicated)

    def shard_requests_by_document(records: np.ndarray) -> pa.RecordBatch:
        deduplicated = _deduplicate_windows(records)
        _, doc_ids, source_ids, inverted_block_ids = deduplicated.compress(
            deduplicated[3] < 0, axis=1
        )
        requests = np.stack(
            [hash_to_shard(doc_ids), doc_ids, source_ids, ~inverted_block_ids]
        )
        return pack_records(requests[0], requests)

    def deduplicate_requests(requests: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(_deduplicate_records(requests)[1:]),
            names=["doc_id", "source", "block"],
        )

    packed_df = deliver(
        texts.mapInArrow(emit_index_entries, PACKED_RECORDS_SCHEMA),
        4,
        shard_requests_by_document,
        PACKED_RECORDS_SCHEMA,
    )
    requests_df = deliver(
        packed_df, 4, deduplicate_requests, "doc_id BIGINT, source BIGINT, block BIGINT"
    )
    return materialize(requests_df, "needed-blocks")


def _deduplicate_windows(records: np.ndarray) -> np.ndarray:
    """Keep one index entry per window, and convert those of later documents to block requests.

    An entry is (shard, document, fingerprint, block) and a request is (shard, document, source,
    ~block). A request stays in its window's shard, so each shard is complete regardless of how a
    task sliced its texts.
    """
    entry_indices = np.flatnonzero(records[3] >= 0)
    entry_indices = entry_indices[np.argsort(records[2].take(entry_indices))]
    group_sizes = np.diff(run_offsets(records[2].take(entry_indices)))
    duplicate_indices = entry_indices[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    group_starts = lengths_to_offsets(group_sizes)[:-1]
    doc_ids = records[1, duplicate_indices]
    is_later = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    canonical_indices = np.maximum.reduceat(
        np.where(is_later, -1, duplicate_indices), group_starts
    )
    keep_mask = np.ones(records.shape[1], bool)
    keep_mask[duplicate_indices] = False
    keep_mask[canonical_indices] = True
    source_indices = np.repeat(canonical_indices, group_sizes)[is_later]
    requests = np.vstack(
        [
            records[:2, duplicate_indices[is_later]],
            records[1, source_indices],
            ~records[3, source_indices],
        ]
    )
    return np.hstack(
        [records.compress(keep_mask, axis=1), _deduplicate_records(requests)]
    )


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    sorted_records = records.take(np.lexsort(records[::-1]), axis=1)
    return sorted_records.take(run_offsets(*sorted_records)[:-1], axis=1)


def _fetch_reference_blocks(
    texts: DataFrame, requests_df: DataFrame, window: int
) -> DataFrame:
    """Return each document's reference blocks as an array of texts, at most one per window."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            words = TokenizedTexts(batch["text"])
            block_ids = batch["blocks"].flatten().to_numpy()
            rows = lengths_to_row_indices(batch["blocks"].value_lengths().to_numpy())
            # With duplicate ids, a block may start past the end of the shorter text.
            in_bounds = block_ids * BLOCK_WINDOWS < words.counts[rows]
            rows = rows[in_bounds]
            block_ids = block_ids[in_bounds]
            first_word = words.offsets[rows] + block_ids * BLOCK_WINDOWS
            last_word = (
                np.minimum(
                    first_word + BLOCK_WINDOWS + window - 1, words.offsets[rows + 1]
                )
                - 1
            )
            byte_lengths = words.ends[last_word] - words.starts[first_word]
            data = words.data[ranges(words.starts[first_word], byte_lengths)]
            passages = to_binary_array(data, lengths_to_offsets(byte_lengths))
            yield pa.record_batch(
                {
                    "source": batch["source"].take(rows),
                    "block": block_ids,
                    "passage": passages,
                }
            )

    blocks_by_source_df = requests_df.groupBy("source").agg(
        collect_set("block").alias("blocks")
    )
    passages_df = (
        texts.toDF("source", "text")
        .join(
            broadcast_if_small(blocks_by_source_df.select("source")),
            "source",
            "left_semi",
        )
        .join(blocks_by_source_df, "source")
        .mapInArrow(extract_blocks, "source BIGINT, block BIGINT, passage BINARY")
    )
    joined_df = requests_df.join(passages_df, ["source", "block"])
    blocks_by_document_df = joined_df.groupBy("doc_id").agg(
        collect_set("passage").alias("blocks")
    )
    return materialize(blocks_by_document_df, "blocks")


def _parse_slice(window: int, texts: pa.Array, blocks: pa.ListArray) -> pa.Array:
    """Return each text's word count, duplicate spans and remaining text (null without blocks)."""
    block_offsets = len(texts) + lengths_to_offsets(
        blocks.value_lengths().fill_null(0).to_numpy()
    )
    words = TokenizedTexts(
        pa.concat_arrays([texts.cast(pa.binary()), blocks.flatten().cast(pa.binary())])
    )
    fingerprints, window_counts = words.windows(window)
    window_offsets = lengths_to_offsets(window_counts)
    # Texts and blocks end in different sentinels, so a factor cannot run past the end of either.
    word_ids, text_starts = words.spaced(words.ids, 1, -1)
    word_ids[text_starts[len(texts) :] + words.counts[len(texts) :]] = -2
    positions = ranges(text_starts, window_counts)

    spans = [[]] * len(texts)
    remaining_texts = [None] * len(texts)
    for row in np.flatnonzero(np.diff(block_offsets)):
        text_windows = slice(*window_offsets[row : row + 2])
        reference_windows = slice(*window_offsets[block_offsets[row : row + 2]])
        reference_index = _ReferenceIndex(
            word_ids,
            fingerprints[reference_windows],
            positions[reference_windows],
            window,
        )
        spans[row] = _merge_factors(
            reference_index.long_factors(text_starts[row], fingerprints[text_windows])
        )
        remaining_texts[row] = _remove_spans(words, row, spans[row])
    return pa.StructArray.from_arrays(
        [
            words.counts[: len(texts)],
            pa.array(spans, _SPANS_TYPE),
            pa.array(remaining_texts, pa.binary()),
        ],
        ["n_words", "spans", "rest"],
    )


class _ReferenceIndex:
    """Maps the window fingerprints of one document's blocks to their positions in ``word_ids``."""

    def __init__(
        self,
        word_ids: np.ndarray,
        fingerprints: np.ndarray,
        positions: np.ndarray,
        window: int,
    ):
        order = np.argsort(fingerprints)
        self._fingerprints = fingerprints[order]
        self._places = positions[order]
        self._line, self._window = word_ids, window
        self._steps = np.arange(BLOCK_WINDOWS + window)

    def long_factors(
        self, text_start: int, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, end) of each factor at least a window long in the text at ``text_start``.

        Each factor is the longest match from the end of the previous one. A window spanning that
        boundary may match elsewhere, so if no long factor follows, the parser backtracks through
        those windows.
        """
        low = np.searchsorted(self._fingerprints, fingerprints, "left")
        high = np.searchsorted(self._fingerprints, fingerprints, "right")
        seeds = np.flatnonzero(low < high).tolist()
        next_seed = 0
        end = 0
        while next_seed < len(seeds):
            seed_limit = max(bisect_right(seeds, end), next_seed + 1)
            for start in reversed(seeds[next_seed:seed_limit]):
                length = self._longest_match(
                    text_start + start, self._places[low[start] : high[start]]
                )
                if length >= self._window:
                    end = start + length
                    yield start, end
                    break
            next_seed = max(seed_limit, bisect_right(seeds, end - self._window))

    def _longest_match(self, position: int, candidates: np.ndarray) -> int:
        lookahead = self._line.take(position + self._steps, mode="clip")
        is_equal = (
            self._line.take(candidates[:, None] + self._steps, mode="clip") == lookahead
        )
        return int(is_equal.argmin(axis=1).max())


def _merge_factors(factors: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping factors into (start, length) spans."""
    spans = []
    for start, end in factors:
        if spans and start <= sum(spans[-1]):
            start = spans.pop()[0]
        spans.append((start, end - start))
    return spans


def _remove_spans(
    words: TokenizedTexts, row: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
    segments, cursor = [], words.text_offsets[row]
    for start, length in spans:
        segments.append(words.data[cursor : word_starts[start]])
        if start + length == len(word_starts):
            return b"".join(segments).rstrip()
        cursor = word_starts[start + length]
    return b"".join([*segments, words.data[cursor : words.text_offsets[row + 1]]])
