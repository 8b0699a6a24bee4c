"""A quality classifier on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector, and its context vector is the sum of its neighbors'
index vectors over the whole corpus. Word shapes are embedded the same way, as a fallback for rare
words. The word vectors of each text are pooled, and a two-layer network scores the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from gaugeflow.llm.arrays import to_list_array, to_padded_matrix, ranges
from gaugeflow.llm.learning import Adam, split_into_layers, init_zero_parameters
from gaugeflow.llm.tasks import sliced_udf, sum_over_partitions
from gaugeflow.llm.words import TokenizedTexts

# Minimum score for a text to pass the quality filter.
QUALITY_THRESHOLD = 0.7

_SHAPE_ROWS = 4096
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding table of L2-normalized context vectors: hashed shapes first, then hashed words."""

    table: np.ndarray

    @classmethod
    def learn(
        cls, documents_df: DataFrame, num_word_rows: int = 32_768, dim: int = 32
    ) -> "WordVectors":
        """Build context vectors for all words in the ``text`` column in a single pass."""
        table_size = (_SHAPE_ROWS + num_word_rows) * dim

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(table_size, np.int64)
            for batch in batches:
                words = TokenizedTexts(batch["text"])
                left = ranges(words.offsets[:-1], np.maximum(words.counts - 1, 0))
                for hashes, rows in _hash_word_features(words, num_word_rows):
                    # An index vector has one +1 and one -1, at separate positions for each side.
                    positions = hashes.view(np.uint16).reshape(-1, 4).T % np.uint16(dim)
                    for word, neighbor, side in (
                        (left, left + 1, 0),
                        (left + 1, left, 2),
                    ):
                        row_offsets = rows[word] * dim
                        np.add.at(sums, row_offsets + positions[side][neighbor], 1)
                        np.add.at(sums, row_offsets + positions[side + 1][neighbor], -1)
            return sums

        sums = sum_over_partitions(
            documents_df.select("text"), sum_contexts, table_size
        ).reshape(-1, dim)
        # Square-root damping keeps the most frequent neighbors from dominating.
        damped = np.sign(sums) * np.sqrt(np.abs(sums))
        norms = np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
        return cls((damped / norms).astype(np.float32))

    @property
    def pooled_width(self) -> int:
        return 4 * self.table.shape[1]

    def pool(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's mean word vector and mean absolute difference of adjacent vectors."""
        rows = np.stack(
            [
                rows
                for _, rows in _hash_word_features(words, len(self.table) - _SHAPE_ROWS)
            ],
            axis=1,
        )
        pooled = np.zeros((len(words.counts), 2, self.pooled_width // 2), np.float32)
        text_bounds = pairwise(words.offsets.tolist())
        for (mean, mean_abs_diff), (text_start, text_end) in zip(
            pooled, text_bounds, strict=True
        ):
            for start in range(text_start, text_end, _WORDS_PER_BATCH):
                batch_rows = rows[start : min(start + _WORDS_PER_BATCH + 1, text_end)]
                vectors = self.table.take(batch_rows, axis=0).reshape(
                    len(batch_rows), -1
                )
                mean += vectors[:_WORDS_PER_BATCH].sum(axis=0)
                mean_abs_diff += np.abs(vectors[1:] - vectors[:-1]).sum(axis=0)
        pooled /= np.maximum(words.counts[:, None] - [0, 1], 1)[..., None]
        return pooled.reshape(-1, self.pooled_width)


def _hash_word_features(
    words: TokenizedTexts, num_word_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and embedding table rows, first for the word shapes and then for the words."""
    feature_specs = (words.shapes(), 0, _SHAPE_ROWS), (
        words.hashes,
        _SHAPE_ROWS,
        num_word_rows,
    )
    for hashes, first_row, num_rows in feature_specs:
        yield hashes, first_row + (
            ((hashes * 0x9E3779B97F4A7C15 >> 32) * num_rows) >> 32
        ).view(np.int64)


class QualityNetwork:
    """Binary classifier with a ReLU hidden layer, standardized input and cross-entropy loss."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int
    ):
        self._centre = features.mean(axis=0)
        self._scale = features.std(axis=0) + 1e-3
        shapes = [
            (features.shape[1], hidden_units),
            (hidden_units,),
            (hidden_units,),
            (1,),
        ]
        parameters = init_zero_parameters(shapes)
        gradient = init_zero_parameters(shapes)
        rng = np.random.default_rng(0)
        self._first, self._first_bias, self._second, self._second_bias = (
            split_into_layers(parameters, shapes)
        )
        for weights in (self._first, self._second):
            weights[:] = rng.normal(0, len(weights) ** -0.5, weights.shape)

        inputs = (features - self._centre) / self._scale
        optimizer = Adam(parameters, rate=0.005)
        grad_w1, grad_b1, grad_w2, grad_b2 = split_into_layers(gradient, shapes)
        for batch in rng.integers(len(labels), size=(steps, 128)):
            hidden, logits = self._forward(inputs[batch])
            grad_logits = (_sigmoid(logits) - labels[batch]) / len(batch)
            grad_hidden = np.outer(grad_logits, self._second) * (hidden > 0)
            grad_w2[:], grad_b2[:] = grad_logits @ hidden, grad_logits.sum()
            grad_w1[:], grad_b1[:] = inputs[batch].T @ grad_hidden, grad_hidden.sum(
                axis=0
            )
            optimizer.step(gradient)
            parameters *= 0.998

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(
            (features.astype(np.float64) - self._centre) / self._scale
        )[1]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self._first + self._first_bias, 0)
        return hidden, hidden @ self._second + self._second_bias


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, a classifier trained on them, and the temperature that scales its logits."""

    vectors: WordVectors
    network: QualityNetwork | None
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        vectors: WordVectors,
        examples_df: DataFrame,
        hidden_units: int = 32,
        steps: int = 1500,
    ) -> "QualityModel":
        """Train on the output of ``sample_training_examples``, which caps the rows collected here.

        Every fifth example of each label is held out for temperature calibration. Without negative
        examples no classifier can be trained, and every text that has words scores 1.
        """

        def pool_texts(texts: pa.Array) -> pa.Array:
            pooled = vectors.pool(TokenizedTexts(texts))
            return to_list_array(
                pooled.ravel(), np.arange(len(texts) + 1) * vectors.pooled_width
            )

        pooled = sliced_udf(pool_texts, "ARRAY<FLOAT>")("text").alias("pooled")
        feature_table = examples_df.select(
            "label", xxhash64("text").alias("draw"), pooled
        ).toArrow()
        feature_table = feature_table.sort_by(
            [("label", "ascending"), ("draw", "ascending")]
        )
        labels = feature_table["label"].to_numpy().astype(np.float32)
        if labels.all():
            return cls(vectors, None)
        features = to_padded_matrix(feature_table["pooled"], vectors.pooled_width)
        is_holdout = np.arange(len(labels)) % 5 == 4
        network = QualityNetwork(
            features[~is_holdout], labels[~is_holdout], hidden_units, steps
        )
        temperature = fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
        return cls(vectors, network, temperature)

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that ``text`` is high quality, without truncating it.

        A null or blank text scores 0. The score does not depend on any other row or column.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            words, scores = TokenizedTexts(texts), 1.0
            if self.network:
                scores = _sigmoid(
                    self.network.logits(self.vectors.pool(words)) / self.temperature
                )
            return pa.array(np.where(words.counts > 0, np.round(scores, 12), 0.0))

        return sliced_udf(score_batch, "DOUBLE")(text)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that maximizes the likelihood of held-out ``labels`` (Guo et al., 2017).

    Platt's label smoothing prevents overconfidence on a small, perfectly classified sample.
    """
    if len(set(labels)) < 2:
        return 1.0
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return min((2 ** (step / 16) for step in range(-64, 65)), key=loss)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
