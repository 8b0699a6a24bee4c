"""An open vocabulary: corpus word counts plus a byte bigram model for out-of-vocabulary words.

The most frequent words each get their own symbol. All other words map to the symbol of their
frequency class, and their counts determine their probability within that class (Goodman, 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from gaugeflow.llm.arrays import (
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    row_sums,
)
from gaugeflow.llm.numbering import unique_column_name
from gaugeflow.llm.tasks import sliced_udf, iter_slices, sum_over_partitions
from gaugeflow.llm.words import TokenizedTexts
from gaugeflow.runtime import MAX_ROWS_PER_TASK, materialize

# Symbol ID of the lowest frequency class, which also covers out-of-vocabulary words.
RARE_ID = 0


@dataclass(frozen=True)
class Vocabulary:
    """Corpus frequencies per ``word`` (the ``uses`` column of ``table``) and symbol (``counts``).

    Frequency class ``i + 1`` starts above a count of ``ceilings[i]``, and the symbol IDs of
    ``words`` follow the class IDs. Tasks keep the most frequent words in memory (``held``) and look
    up the rest with a join. Unseen words share the pseudo-count ``unseen_uses`` according to
    ``spelling``, a matrix of byte bigram log-probabilities in which a space ends the word.
    """

    table: DataFrame
    held: pa.Table
    words: pa.Array
    ceilings: np.ndarray
    counts: np.ndarray
    unseen_uses: int
    spelling: np.ndarray

    def __getstate__(self) -> dict:
        """Exclude ``table`` when pickling, since a DataFrame cannot be serialized to executors."""
        return {**self.__dict__, "table": None}

    @classmethod
    def count(
        cls, documents: DataFrame, num_symbols: int, num_classes: int = 0
    ) -> "Vocabulary":
        """Build a vocabulary from exact word counts over ``text``, breaking ties lexicographically.

        ``RARE_ID`` and ``num_classes`` more symbols are reserved for classes of similar total count.
        """

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_slices(batches, 8 << 20):
                tokens = TokenizedTexts(batch["text"])
                yield pa.record_batch(
                    {"word": tokens.distinct, "uses": np.bincount(tokens.ids)}
                )

        def count_byte_pairs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            pair_batches = (_extract_byte_pairs(batch["word"])[0] for batch in batches)
            return sum(
                (np.bincount(pairs, minlength=1 << 16) for pairs in pair_batches),
                np.zeros(1 << 16),
            )

        counts_df = documents.select("text").mapInArrow(
            count_words, "word BINARY, uses BIGINT"
        )
        counts_df = materialize(
            counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts"
        )
        # Safe to collect: a corpus of n words has fewer than sqrt(2 n) distinct counts.
        histogram = counts_df.groupBy("uses").count().toArrow().sort_by("uses")
        freqs = histogram["uses"].to_numpy()
        n_words = histogram["count"].to_numpy()
        needs_join = np.cumsum(n_words[::-1])[::-1] > MAX_ROWS_PER_TASK.of(
            counts_df.sparkSession
        )
        local_counts = counts_df.filter(
            col("uses") > int(freqs[needs_join].max(initial=0))
        ).toArrow()

        top_rows = counts_df.orderBy(desc("uses"), "word").take(
            num_symbols - num_classes - 1
        )
        top_words = pa.array([bytes(row.word) for row in top_rows], pa.binary())
        top_counts = np.array([row.uses for row in top_rows], np.int64)
        tail_masses = freqs * (
            n_words - np.bincount(freqs.searchsorted(top_counts), minlength=len(freqs))
        )
        upper_bounds = _compute_class_upper_bounds(freqs, tail_masses, num_classes)
        symbol_counts = np.bincount(
            upper_bounds.searchsorted(freqs), tail_masses, num_symbols
        )
        symbol_counts[num_classes + 1 :][: len(top_words)] = top_counts

        # Good-Turing estimate: unseen words are about as likely as words seen once (Good, 1953).
        unseen_count = int(n_words[freqs == 1].sum()) + 1
        pair_counts = sum_over_partitions(
            counts_df.select("word"), count_byte_pairs, 1 << 16
        )
        pair_counts = pair_counts.reshape(256, 256) + 0.1
        log_probs = np.log(pair_counts / pair_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            counts_df,
            local_counts.combine_chunks(),
            top_words,
            upper_bounds,
            symbol_counts,
            unseen_count,
            log_probs,
        )

    def with_joined_uses(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the corpus counts of the words in ``text`` missing from ``held``.

        Counts are in text order, with 0 for unseen words. The array is null if no word is missing.
        """

        def find_missing_words(texts: pa.Array) -> pa.Array:
            tokens = TokenizedTexts(texts)
            is_missing = _lookup_word_counts(self.held, tokens) == 0
            missing_words = tokens.distinct.take(tokens.ids[is_missing])
            return to_list_array(
                missing_words, lengths_to_offsets(is_missing)[tokens.offsets]
            )

        join_key = unique_column_name(documents, "digest")
        digest = unhex(sha2("text", 256)).substr(1, 16)
        missing_words = sliced_udf(find_missing_words, "ARRAY<BINARY>")("text")
        pos_and_count = struct("place", coalesce("uses", lit(0)).alias("uses"))
        counts_by_text = (
            documents.select(digest.alias(join_key), missing_words.alias("missing"))
            .select(join_key, posexplode("missing").alias("place", "word"))
            .join(self.table, "word", "left")
            .groupBy(join_key)
            .agg(sort_array(collect_set(pos_and_count))["uses"].alias(output_col))
        )
        counts_by_text = materialize(counts_by_text, "joined-uses")
        return (
            documents.withColumn(join_key, digest)
            .join(counts_by_text, join_key, "left")
            .drop(join_key)
        )

    def uses(
        self, tokens: TokenizedTexts, joined_counts: pa.Array | None = None
    ) -> np.ndarray:
        """Return the corpus count of each word.

        Tasks must pass ``joined_counts`` from ``with_joined_uses``; otherwise ``table`` is queried.
        """
        word_counts = _lookup_word_counts(self.held, tokens)
        is_missing = word_counts == 0
        if joined_counts is not None:
            word_counts[is_missing] = joined_counts.flatten().to_numpy()
        elif is_missing.any():
            words_df = self.table.sparkSession.createDataFrame(
                pa.table({"word": tokens.distinct})
            )
            lookup_table = self.table.join(words_df, "word", "left_semi").toArrow()
            word_counts = _lookup_word_counts(lookup_table, tokens)
        return word_counts

    def symbols(self, tokens: TokenizedTexts, word_counts: np.ndarray) -> np.ndarray:
        """Return the symbol ID of each word, given its corpus count."""
        rank = pc.index_in(tokens.distinct, self.words).fill_null(-1).to_numpy()
        counts_by_id = np.zeros(len(rank), np.int64)
        counts_by_id[tokens.ids] = word_counts
        class_ids = self.ceilings.searchsorted(counts_by_id).astype(np.int32)
        return np.where(rank < 0, class_ids, len(self.ceilings) + 1 + rank)[tokens.ids]

    def log_shares(
        self, tokens: TokenizedTexts, word_counts: np.ndarray, symbol_ids: np.ndarray
    ) -> np.ndarray:
        """Return the conditional log-probability of each word given its symbol."""
        totals = self.counts + self.unseen_uses * (
            np.arange(len(self.counts)) == RARE_ID
        )
        is_unseen = word_counts == 0
        log_probs = np.log(
            np.where(is_unseen, self.unseen_uses, word_counts) / totals[symbol_ids]
        )
        pairs, lengths = _extract_byte_pairs(
            tokens.distinct.take(tokens.ids[is_unseen])
        )
        log_probs[is_unseen] += row_sums(self.spelling.ravel()[pairs], lengths)
        return log_probs


def _lookup_word_counts(lookup_table: pa.Table, tokens: TokenizedTexts) -> np.ndarray:
    """Return each word's count from ``lookup_table``, or 0 if it is missing."""
    indices = pc.index_in(
        tokens.distinct, lookup_table["word"].combine_chunks().cast(pa.binary())
    )
    return lookup_table["uses"].take(indices).fill_null(0).to_numpy()[tokens.ids]


def _compute_class_upper_bounds(
    freqs: np.ndarray, masses: np.ndarray, num_classes: int
) -> np.ndarray:
    """Bin the ascending ``freqs`` so each class gets an equal share of the remaining ``masses``."""
    cum_mass = lengths_to_offsets(masses)
    upper_bounds = np.zeros(num_classes, np.int64)
    end = 0
    for i in range(num_classes):
        end = cum_mass.searchsorted(
            cum_mass[end] + (cum_mass[-1] - cum_mass[end]) / (num_classes + 1 - i)
        )
        upper_bounds[i] = freqs[:end].max(initial=0)
    return upper_bounds


def _extract_byte_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of the space-padded words and the number of bigrams per word."""
    data, offsets = to_ragged_bytes(words)
    padded = np.insert(data, offsets, 0x20).astype(np.int32)
    return padded[:-1] * 256 + padded[1:], np.diff(offsets) + 1
