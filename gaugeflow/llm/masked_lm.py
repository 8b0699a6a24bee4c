"""Score texts by masked pseudo-likelihood (Salazar et al., 2020).

A fixed-window network predicts a masked word from the context on both sides. A text's score is
the sum of these conditional log-probabilities over all its words. The network is trained on every
word of the corpus: each task trains a replica on its own partition, and the parameters are averaged
after each round. Less common words are predicted in two steps: the network predicts the frequency
class, and word counts give the probability within that class.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, pmod, try_divide, xxhash64

from gaugeflow.llm.arrays import lengths_to_offsets, ranges, row_sums
from gaugeflow.llm.learning import Adam, split_into_layers, init_zero_parameters
from gaugeflow.llm.numbering import unique_column_name
from gaugeflow.llm.tasks import sliced_udf, sum_over_partitions
from gaugeflow.llm.vocabulary import RARE_ID, Vocabulary
from gaugeflow.llm.words import TokenizedTexts
from gaugeflow.runtime import materialize, repartition_small_scan

# Boundaries of the training rounds in an epoch, in sixteenths of the corpus. The first rounds
# are short because replicas of a newly initialized network diverge quickly.
_ROTATIONS = (0, 1, 4, 16)
_NUM_WORD_SHAPES = 255
_SCORING_BATCH_SIZE = 3000


@dataclass(frozen=True)
class Architecture:
    """Layer sizes for a network with a context window of ``reach`` words on each side.

    The top-level softmax covers the frequency ``classes``, ``head_symbols`` common tokens and
    ``groups`` of less common ones. Each group has its own softmax over ``group_symbols`` tokens.
    """

    reach: int = 2
    embedding_width: int = 12
    hidden_units: int = 32
    head_symbols: int = 48
    groups: int = 16
    group_symbols: int = 128
    classes: int = 16

    @property
    def ungrouped_symbols(self) -> int:
        return self.classes + self.head_symbols

    @property
    def symbols(self) -> int:
        return self.ungrouped_symbols + self.groups * self.group_symbols

    @property
    def inputs(self) -> int:
        """Number of input ids: all tokens, each word shape per frequency class, and padding."""
        return self.symbols + (self.classes + 1) * _NUM_WORD_SHAPES + 1

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings, the hidden weights and biases, and both softmax levels."""
        return [
            (self.inputs, self.embedding_width),
            (2 * self.reach * self.embedding_width, self.hidden_units),
            (self.hidden_units,),
            (1, self.ungrouped_symbols + self.groups, self.hidden_units),
            (self.groups, self.group_symbols, self.hidden_units),
        ]


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model, consisting of a vocabulary and the network ``parameters``.

    ``corpus`` holds the training documents' ``doc_id``, ``text`` and word frequencies (``uses``).
    """

    architecture: Architecture
    vocabulary: Vocabulary
    parameters: np.ndarray
    corpus: DataFrame

    def __getstate__(self) -> dict:
        """Exclude the corpus when pickling, since a DataFrame cannot be sent to executors."""
        return {**self.__dict__, "corpus": None}

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        architecture: Architecture = Architecture(),
        epochs: int = 1,
        batch_words: int = 3000,
        learning_rate: float = 0.01,
    ) -> "MaskedModel":
        """Initialize from word frequencies, then train on each word of ``text`` once per epoch.

        Null and blank texts are ignored, and duplicates are not removed. The result depends on the
        input partitioning. If the corpus has no words, every word is scored by its spelling.
        """
        vocabulary = Vocabulary.count(
            documents, architecture.symbols, architecture.classes
        )
        corpus = vocabulary.with_joined_uses(documents.select("doc_id", "text"), "uses")
        corpus = repartition_small_scan(materialize(corpus, "counted-texts"), "doc_id")
        parameters = _init_parameters(architecture, vocabulary.counts)
        model = cls(architecture, vocabulary, parameters, corpus)
        for epoch in range(epochs):
            bucket = pmod(xxhash64("doc_id", lit(epoch)), lit(_ROTATIONS[-1]))
            for start, end in pairwise(_ROTATIONS):
                texts = corpus.filter(bucket.between(start, end - 1)).select(
                    "text", "uses"
                )
                model = model._trained_on(texts, batch_words, learning_rate)
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` to every row.

        Texts are never truncated. A null or blank text has no tokens, a log-likelihood of 0 and a
        null perplexity. Rows are scored independently, regardless of id. Other columns pass through
        unless an output column has the same name. Empty input returns an empty result.
        """
        freqs_col = unique_column_name(documents, "uses")
        return self._scored(
            self.vocabulary.with_joined_uses(documents, freqs_col), freqs_col
        )

    def score_corpus(self) -> DataFrame:
        """Score the training corpus like ``score``, reusing its word frequencies to skip a join."""
        return self._scored(self.corpus, "uses")

    def log_probabilities(
        self, words: TokenizedTexts, joined_freqs: pa.Array | None = None
    ) -> np.ndarray:
        """Return the log-probability of each word given its context. See ``Vocabulary.uses``."""
        network = WindowNetwork(self.architecture, self.parameters)
        freqs = self.vocabulary.uses(words, joined_freqs)
        input_ids, positions, token_ids = self._encode(words, freqs)
        log_probs = self.vocabulary.log_shares(words, freqs, token_ids)
        for start in range(0, len(token_ids), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            log_probs[batch] += network.predict(
                input_ids, positions[batch], token_ids[batch]
            )
        return log_probs

    def _scored(self, documents: DataFrame, freqs_col: str) -> DataFrame:
        temp_col = unique_column_name(documents, "scored")
        scores = col(temp_col)
        score_udf = sliced_udf(self._score_all, "n_tokens BIGINT, total DOUBLE")
        output_cols = {
            "n_tokens": scores.n_tokens,
            "pseudo_log_likelihood": scores.total,
            "pseudo_perplexity": exp(-try_divide(scores.total, scores.n_tokens)),
        }
        return (
            documents.withColumn(temp_col, score_udf("text", freqs_col))
            .withColumns(output_cols)
            .drop(temp_col, freqs_col)
        )

    def _score_all(self, texts: pa.Array, joined_freqs: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        totals = row_sums(self.log_probabilities(words, joined_freqs), words.counts)
        return pa.StructArray.from_arrays([words.counts, totals], ["n_tokens", "total"])

    def _encode(
        self, words: TokenizedTexts, freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return input ids, positions and token ids. Frequency-class inputs include word shape."""
        arch = self.architecture
        token_ids = self.vocabulary.symbols(words, freqs)
        shape_ids = arch.symbols + (
            words.shapes().astype(np.uint16) % _NUM_WORD_SHAPES
        ).astype(np.int32)
        unpadded_ids = np.where(
            token_ids <= arch.classes,
            shape_ids + token_ids * _NUM_WORD_SHAPES,
            token_ids,
        )
        input_ids, start_offsets = words.spaced(
            unpadded_ids, arch.reach, arch.inputs - 1
        )
        return input_ids, ranges(start_offsets, words.counts), token_ids

    def _trained_on(
        self, texts: DataFrame, batch_words: int, learning_rate: float
    ) -> "MaskedModel":
        """Train one replica per task and average their parameters, weighted by token count."""

        def train_replica(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            parameters = self.parameters.copy()
            n_tokens = 0
            rng = np.random.default_rng(0)
            network = WindowNetwork(self.architecture, parameters)
            optimizer = Adam(parameters, learning_rate)
            for record_batch in record_batches:
                words = TokenizedTexts(record_batch["text"])
                freqs = self.vocabulary.uses(words, record_batch["uses"])
                input_ids, positions, token_ids = self._encode(words, freqs)
                order = rng.permutation(len(token_ids))
                n_tokens = n_tokens + len(token_ids)
                for start in range(0, len(order), batch_words):
                    batch = order[start : start + batch_words]
                    optimizer.step(
                        network.gradient(input_ids, positions[batch], token_ids[batch])
                    )
            return np.append(parameters, 1.0) * n_tokens

        sums = sum_over_partitions(texts, train_replica, len(self.parameters) + 1)
        weighted_sum, n_tokens = sums[:-1], sums[-1]
        return (
            replace(self, parameters=(weighted_sum / n_tokens).astype(np.float32))
            if n_tokens
            else self
        )


class WindowNetwork:
    """Context embeddings, one ReLU hidden layer and a two-level hierarchical softmax.

    The first hidden unit is fixed at 1, so its outgoing weights act as the softmax biases.
    """

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self._sizes = architecture
        self._gradient = np.zeros_like(parameters)
        self._layers = split_into_layers(parameters, architecture.shapes)
        self._slopes = split_into_layers(self._gradient, architecture.shapes)
        self._around = np.r_[-architecture.reach : 0, 1 : architecture.reach + 1]

    def predict(
        self, input_ids: np.ndarray, positions: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log-probabilities of ``token_ids`` at the masked ``positions``."""
        order, levels = self._route(token_ids)
        *_, hidden = self._encode(input_ids, positions[order])
        log_probs = np.zeros(len(positions))
        for weights, (targets, offsets) in zip(self._layers[3:], levels, strict=True):
            log_probs[order[: len(targets)]] += _softmax(
                weights, hidden, targets, offsets
            )[0]
        return log_probs

    def gradient(
        self, input_ids: np.ndarray, positions: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the parameter gradient of the negative log-likelihood, summed over the batch."""
        order, levels = self._route(token_ids)
        context_ids, inputs, hidden = self._encode(input_ids, positions[order])
        grad_embeddings, grad_hidden_weights, grad_hidden_bias, *grad_outputs = (
            self._slopes
        )
        grad_hidden = np.zeros_like(hidden)
        for weights, grad_weights, level in zip(
            self._layers[3:], grad_outputs, levels, strict=True
        ):
            targets, offsets = level
            _, grad_logits = _softmax(weights, hidden, targets, offsets)
            grad_logits[targets, np.arange(len(targets))] -= 1
            for group, (a, b) in enumerate(pairwise(offsets)):
                grad_weights[group] = grad_logits[:, a:b] @ hidden[a:b]
                grad_hidden[a:b] += grad_logits[:, a:b].T @ weights[group]

        grad_hidden *= hidden > 0
        grad_hidden[:, 0] = 0
        grad_hidden_weights[:], grad_hidden_bias[:] = (
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
        )
        grad_inputs = (self._layers[1] @ grad_hidden.T).reshape(
            len(self._around), -1, len(positions)
        )
        rows = context_ids.T.ravel().astype(np.intp)
        for column, grads in enumerate(grad_inputs.swapaxes(0, 1)):
            grad_embeddings[:, column] = np.bincount(
                rows, grads.ravel(), len(grad_embeddings)
            )
        return self._gradient

    def _encode(
        self, input_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embeddings, hidden_weights, hidden_bias = self._layers[:3]
        context_ids = input_ids.take(positions + self._around[:, None]).T
        inputs = embeddings.take(context_ids, axis=0).reshape(len(positions), -1)
        hidden = inputs @ hidden_weights
        hidden += hidden_bias
        hidden[:, 0] = 1
        return context_ids, inputs, np.maximum(hidden, 0, out=hidden)

    def _route(
        self, token_ids: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, list[int]]]]:
        """Return the sort order by group, and each softmax level's targets and group offsets."""
        n_common = self._sizes.ungrouped_symbols
        n_groups = self._sizes.groups
        idx_in_group, group = np.divmod(token_ids - n_common, n_groups)
        is_common = idx_in_group < 0
        order = np.argsort(
            np.where(is_common, n_groups, group).astype(np.uint16), kind="stable"
        )
        offsets = lengths_to_offsets(
            np.bincount(group[~is_common], minlength=n_groups)
        ).tolist()
        head_targets = np.where(is_common, token_ids, n_common + group)[order]
        return order, [
            (head_targets, [0, len(order)]),
            (idx_in_group[order[: offsets[-1]]], offsets),
        ]


def _softmax(
    weights: np.ndarray, hidden: np.ndarray, targets: np.ndarray, offsets: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target log-probabilities and the full distributions, one column per target."""
    scores = np.empty((weights.shape[1], len(targets)), hidden.dtype)
    for group, (a, b) in enumerate(pairwise(offsets)):
        np.matmul(weights[group], hidden[a:b].T, out=scores[:, a:b])
    scores -= scores.max(axis=0)
    target_logits = scores[targets, np.arange(len(targets))]
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    scores *= 1 / sum_exp
    return target_logits - np.log(sum_exp), scores


def _init_parameters(architecture: Architecture, counts: np.ndarray) -> np.ndarray:
    """Initialize the lower layers randomly and the softmax biases from token frequencies."""
    parameters = init_zero_parameters(architecture.shapes)
    rng = np.random.default_rng(0)
    embeddings, hidden_weights, _, head_weights, group_weights = split_into_layers(
        parameters, architecture.shapes
    )
    embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
    # Give each word shape the same initial embedding in every frequency class.
    shape_embeddings = embeddings[architecture.symbols : -1].reshape(
        architecture.classes + 1, _NUM_WORD_SHAPES, -1
    )
    shape_embeddings[1:] = shape_embeddings[0]
    hidden_weights[:] = rng.normal(0, len(hidden_weights) ** -0.5, hidden_weights.shape)
    # Add a pseudocount of 1 for rare words, and an epsilon so unused ids get near-zero probability.
    counts = counts + np.where(np.arange(len(counts)) == RARE_ID, 1, 1e-6)
    head_counts, tail_counts = np.split(counts, [architecture.ungrouped_symbols])
    group_counts = tail_counts.reshape(
        architecture.group_symbols, architecture.groups
    ).T
    head_weights[..., 0] = np.log(
        np.append(head_counts, group_counts.sum(axis=1)) / counts.sum()
    )
    group_weights[..., 0] = np.log(
        group_counts / group_counts.sum(axis=1, keepdims=True)
    )
    return parameters
