"""Vectorized byte-level BPE that applies merges to a whole batch of text at once.

Each task deduplicates the words in its texts and stores them in a single linked list of tokens. An
inverted index holds the positions of every mergeable adjacent pair. Merges are applied in rank
order, each once across all words, and only the neighbours of merged positions are reindexed. No
shuffle is required. Token IDs match those of ``tiktoken``.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from gaugeflow.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    ranges,
    row_sums,
    run_offsets,
    to_python_strings,
)
from gaugeflow.llm.tasks import sliced_udf

# Pre-tokenization regex that splits text into words, which are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text processed together in one pass over the merges.
MERGE_BATCH_BYTES = 8 << 20

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Letters and digits added after Unicode 16, which ``tiktoken`` does not classify as either.
_POST_UNICODE_16_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_NONE = -1


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer that stores each token ID's bytes and its merge pair, if any."""

    tokens: pa.Array
    halves: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Tokenizer":
        """Load a rank file containing one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Tokenizer":
        """Build a tokenizer by recovering the merges from token ranks, which also serve as IDs."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens = [None] * (max(ranks.values()) + 1)
        merge_pairs = np.full((len(tokens), 2), _NONE)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(parts := _find_merge_pair(token, ranks)) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"{token!r} ranks before a token that it is made of"
                    )
                merge_pairs[rank] = [ranks[part] for part in parts]
        return cls(pa.array(tokens, pa.binary()), merge_pairs)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token IDs, without truncation or special tokens.

        Null and empty texts yield no IDs, and invalid UTF-8 is read as the replacement character.
        Merges of equal rank are applied left to right. The result is independent of other rows
        and columns.
        """
        return sliced_udf(self.encode_all, "ARRAY<INT>", MERGE_BATCH_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes; null if the array is null or any ID is null or unknown."""
        return sliced_udf(self.decode_all, "BINARY")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in one Python worker, returning ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_all(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_all(ids)], ["ids", "decoded"]
            )

        return sliced_udf(
            encode_and_decode, "ids ARRAY<INT>, decoded BINARY", MERGE_BATCH_BYTES
        )(text)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch of texts within a task. See ``encode``."""
        data, offsets = to_ragged_bytes(texts)
        # The pattern always splits at a space followed by non-whitespace, so it only needs to run
        # once per distinct segment between these boundaries.
        is_non_whitespace = np.isin(
            np.arange(256), list(_WHITESPACE_LEAD_BYTES), invert=True
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & is_non_whitespace[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()

        matches = pa.array(
            _pretokenize(to_python_strings(segments.dictionary)), pa.list_(pa.binary())
        )
        words = matches.flatten().dictionary_encode()
        ids_by_match = self._encode_words(words.dictionary).take(words.indices)
        ids_by_segment = _concat_lists(ids_by_match, matches.offsets.to_numpy()).take(
            segments.indices
        )
        return _concat_lists(ids_by_segment, np.searchsorted(boundaries, offsets))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Decode an Arrow batch of token ID arrays within a task. See ``decode``."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        data, offsets = to_ragged_bytes(tokens)
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_valid &= (
                row_sums(tokens.is_null().to_numpy(zero_copy_only=False), counts) == 0
            )
        return pc.if_else(
            is_valid, to_binary_array(data, offsets[lengths_to_offsets(counts)]), None
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair of IDs, or -1 if the pair has no merge."""
        pairs, ids = self._merges
        return ids[pairs.get_indexer((left.astype(np.int64) << 32) + right)]

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        ids = np.flatnonzero(self.halves[:, 0] != _NONE)
        return pd.Index((self.halves[ids, 0] << 32) + self.halves[ids, 1]), np.append(
            ids, _NONE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words by direct lookup and the rest by merging their bytes."""
        vocab_ids = pc.index_in(words, self.tokens).fill_null(_NONE).to_numpy()
        byte_ids = pc.index_in(
            [bytes([byte]) for byte in range(256)], self.tokens
        ).to_numpy()
        data, offsets = to_ragged_bytes(words)
        lengths = np.where(vocab_ids == _NONE, np.diff(offsets), 1)
        ids = byte_ids[data[ranges(offsets[:-1], lengths)]]
        ids[lengths_to_offsets(lengths)[:-1][vocab_ids != _NONE]] = vocab_ids[
            vocab_ids != _NONE
        ]
        return _LinkedTokenList(self, ids, lengths).run()


class _LinkedTokenList:
    """Doubly linked list of tokens for a batch of words, separated by empty sentinel nodes."""

    def __init__(self, tokenizer: Tokenizer, ids: np.ndarray, lengths: np.ndarray):
        self._tokenizer = tokenizer
        self._gaps = lengths_to_offsets(lengths + 1)
        positions = ranges(self._gaps[:-1] + 1, lengths)
        self._ids = np.full(self._gaps[-1] + 1, _NONE, np.int32)
        self._ids[positions] = ids
        self._next = np.arange(1, len(self._ids) + 1, dtype=np.int32)
        self._previous = self._next - 2
        # Inverted index from merge rank to the start positions of matching pairs.
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        for chunk in np.array_split(positions, 1 + len(positions) // 500_000):
            self._index_pairs(chunk)

    def run(self) -> pa.ListArray:
        """Apply all applicable merges in rank order and return each word's token IDs."""
        while self._waiting:
            self._merge(heapq.heappop(self._waiting))
        token_positions = np.flatnonzero(self._ids != _NONE)
        return to_list_array(
            self._ids[token_positions], np.searchsorted(token_positions, self._gaps)
        )

    def _merge(self, rank: int) -> None:
        left, right = self._tokenizer.halves[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank), dtype=np.int64)
        # Skip stale entries: an earlier merge may have consumed either token since it was indexed.
        positions = positions[self._ids[positions] == left]
        positions = positions[self._ids[self._next[positions]] == right]
        if not len(positions):
            return
        if left == right:
            positions = np.unique(positions)
            run_ids = np.cumsum(
                np.append(False, self._next[positions[:-1]] != positions[1:])
            )
            positions = positions[ranges(0, np.bincount(run_ids)) % 2 == 0]
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._ids[positions], self._ids[right_positions] = rank, _NONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._index_pairs(np.concatenate([self._previous[positions], positions]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self._tokenizer.merged(
            self._ids[positions], self._ids[self._next[positions]]
        )
        entries = np.sort(((ranks << 32) + positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks)
        unique_ranks = ranks[offsets[:-1]].tolist()
        spans = pairwise(offsets.tolist())
        for rank, (start, end) in zip(unique_ranks, spans, strict=True):
            if rank not in self._positions:
                heapq.heappush(self._waiting, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])


def _pretokenize(texts: Iterable[str]) -> Iterator[list[str]]:
    """Split each text into words using Unicode 16 character classes, with an ASCII fast path."""
    unicode16_pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{_POST_UNICODE_16_RANGES}]]",
        SPLIT_PATTERN,
    )
    ascii_regex = regex.compile(SPLIT_PATTERN)
    unicode_regex = regex.compile(unicode16_pattern, regex.VERSION1)
    return (
        (ascii_regex if text.isascii() else unicode_regex).findall(text)
        for text in texts
    )


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes until two parts remain or no merge applies.

    A token is always produced by the same sequence of merges, so its merge pair is unique.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) == np.inf:
            break
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
