"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from gaugeflow.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    lengths_to_offsets,
    ranges,
    splitmix64,
)
from gaugeflow.llm.tasks import sliced_udf

_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of texts split into words, in order. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_ragged_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    def shapes(self) -> np.ndarray:
        """Hash each word's shape: leading and trailing case, digits and punctuation, plus length."""
        data, offsets = to_ragged_bytes(self.distinct)
        first, last = offsets[:-1], offsets[1:] - 1
        char_classes = np.arange(256, dtype=np.uint64)
        for low, high in (b"09", b"AZ", b"az", b"\x80\xff"):
            char_classes[low : high + 1] = low
        shape = np.log2(np.diff(offsets)).astype(np.uint64)
        for pos in (first, np.maximum(last - 1, first), last):
            shape = (shape << 8) | char_classes[data[pos]]
        return splitmix64(shape)[self.ids]

    def spaced(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word ``values`` with padding around each text, and each text's offset."""
        text_starts = self.offsets[:-1] + pad_width * np.arange(1, len(self.offsets))
        padded = np.full(
            len(values) + pad_width * len(self.offsets), pad_value, values.dtype
        )
        padded[ranges(text_starts, self.counts)] = values
        return padded, text_starts

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a rolling hash of each ``width``-word window and the number of windows per text.

        With ``keep_short``, a shorter non-empty text produces a single window of all its words.
        """
        padded, text_starts = self.spaced(self.hashes, width - 1, 0)
        window_hashes = padded[: len(padded) - width + 1].copy()
        for shift in range(1, width):
            window_hashes *= _ROLLING_HASH_MULTIPLIER
            window_hashes += padded[shift : shift + len(window_hashes)]
        window_counts = np.maximum(
            self.counts - width + 1, keep_short & (self.counts > 0)
        )
        return window_hashes[ranges(text_starts, window_counts)], window_counts


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return sliced_udf(lambda texts: pa.array(TokenizedTexts(texts).counts), "BIGINT")(
        text
    )
