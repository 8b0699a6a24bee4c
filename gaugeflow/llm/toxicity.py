"""Toxicity scoring with a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts and terms share the same normalization, so homoglyphs and digit substitutions do not evade
matching. A lexicon can be written by hand or learned from labelled examples.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, left, lit, log, xxhash64

from gaugeflow.llm.arrays import (
    to_list_array,
    lengths_to_row_indices,
    splitmix64,
    to_python_strings,
)
from gaugeflow.llm.dart_minhash import WeightedSets
from gaugeflow.llm.folding import normalize_words
from gaugeflow.llm.tasks import sliced_udf, iter_slices
from gaugeflow.runtime import broadcast_if_small, materialize

# Allowlist of common phrases that contain an otherwise insulting word.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)
# The density at which a text scores 0.5: about one weight-1 term in 75 words, or ten in 10,000.
DEFAULT_MIDPOINT = 0.1
# Texts scoring at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3

_STEEPNESS = 4
_STEM_LENGTHS = range(3, 9)
# Decay factor and its floor for term selection: each word already matched in a toxic text
# discounts the gain from the next match.
_NOVELTY, _LEAST_NOVELTY = 0.6, 0.22
_CLEAN_MATCH_COST = 0.5
_MIN_GAIN = 1.5
_SKETCH_HASHES = 4
_TERM_FEATURES_SCHEMA = "n_words BIGINT, entries ARRAY<ARRAY<INT>>"


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and phrases with their ``weights``, where 1 means certainly toxic.

    A term ending in ``*`` matches any longer word with that prefix. Matches inside ``exceptions``
    are ignored. If several terms match starting at the same word, only the highest weight counts.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    midpoint: float = DEFAULT_MIDPOINT

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 that increases with matched weight / sqrt(text length).

        Texts are never truncated. Texts with no matches, including null and empty ones, score 0.
        The score is independent of other rows and columns, so identical texts get the same score.
        """
        matcher = _Matcher(list(self.weights), self.exceptions)
        weights = list(self.weights.values())

        def compute_density(text: str) -> float:
            words = normalize_words(text)
            weight = sum(
                max(weights[i] for i in term_ids) for _, term_ids in matcher.find(words)
            )
            return _density(max(weight, 0), len(words))

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _score(
                    np.array(list(map(compute_density, to_python_strings(texts)))),
                    self.midpoint,
                )
            )

        return sliced_udf(score_batch, "DOUBLE")(text)


class _Matcher:
    """Matches all terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := normalize_words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word that starts a match, with the matching term IDs, shortest term first."""
        text = f" {' '.join(words)} "
        matches = []
        exception_ends = {}
        for end, (term_id, length) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start = end - length + 1
            if term_id is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            elif text[end] == " " or text[end + 1] != " ":
                matches.append((start, end, term_id))
        term_ids_by_pos: dict[int, list[int]] = {}
        for start, end, term_id in matches:
            if end > exception_ends.get(start, -1):
                term_ids_by_pos.setdefault(start + 1, []).append(term_id)
        return (
            (text[pos : text.index(" ", pos)], ids)
            for pos, ids in term_ids_by_pos.items()
        )


def learn_lexicon(
    examples: DataFrame, exceptions: Sequence[str] = HARMLESS_PHRASES
) -> Lexicon:
    """Learn a lexicon from ``sample_training_examples`` output, where ``label`` 1 means toxic.

    Words and stems are counted in Spark, with each group of near-duplicates sharing one vote.
    Terms associated with toxic texts are selected if they cover texts that better terms do not,
    and the midpoint is then fitted to the selection. If either class has no examples, the lexicon
    is empty and every text scores 0.
    """
    examples = _with_vote_weights(examples)
    candidates = _find_candidate_terms(examples)
    if not candidates:
        return Lexicon({}, exceptions)
    terms = list(candidates)
    term_index = _TermOccurrenceIndex(examples, terms, exceptions)
    weights = np.array(list(candidates.values())) * term_index.choose_terms()
    selected = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight
    }
    return Lexicon(selected, exceptions, term_index.fit_midpoint(weights))


def _with_vote_weights(examples: DataFrame) -> DataFrame:
    """Split one ``vote`` among same-label near-duplicates so their words do not dominate."""
    hashed_df = examples.select("text", "label", xxhash64("text").alias("draw"))
    sketch = sliced_udf(_compute_minhash_sketches, "ARRAY<BIGINT>")("text")
    sketches = materialize(
        hashed_df.select("label", "draw", sketch.alias("sketch")), "sketches"
    )
    minhashes = sketches.select("label", "draw", explode("sketch").alias("mark"))
    votes = (
        minhashes.join(minhashes.groupBy("label", "mark").count(), ["label", "mark"])
        .groupBy("label", "draw")
        .agg((1 / F.max("count")).alias("vote"))
    )
    return hashed_df.join(
        broadcast_if_small(materialize(votes, "votes")), ["label", "draw"]
    )


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Compute a MinHash sketch per text, using 64-bit hashes to avoid accidental collisions."""
    shingles = WeightedSets.of_shingles(texts, 5)
    seeds = splitmix64(np.arange(_SKETCH_HASHES, dtype=np.uint64))
    minhashes = np.tile(seeds, (len(shingles), 1))
    has_words = np.diff(shingles.offsets) > 0
    starts = shingles.offsets[:-1][has_words]
    for i, seed in enumerate(seeds):
        minhashes[has_words, i] = np.minimum.reduceat(
            splitmix64(shingles.elements ^ seed), starts
        )
    return to_list_array(
        minhashes.view(np.int64).ravel(), np.arange(len(shingles) + 1) * _SKETCH_HASHES
    )


def _find_candidate_terms(examples: DataFrame) -> dict[str, float]:
    """Map terms associated with toxic texts to their smoothed toxic vote rate, strongest first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            doc_freq, toxic_doc_freq = Counter(), Counter()
            texts = to_python_strings(batch["text"])
            labels = batch["label"].to_numpy()
            for text, label, vote in zip(
                texts, labels, batch["vote"].to_pylist(), strict=True
            ):
                word_votes = dict.fromkeys(normalize_words(text), vote)
                doc_freq.update(word_votes)
                toxic_doc_freq.update(word_votes if label else ())
            if doc_freq:
                toxic_votes = [toxic_doc_freq.get(word, 0.0) for word in doc_freq]
                yield pa.record_batch(
                    {
                        "word": list(doc_freq),
                        "uses": list(doc_freq.values()),
                        "toxic": toxic_votes,
                    }
                )

    # Round so that floating-point summation order does not affect tie-breaking.
    sum_exprs = [F.round(F.sum(name), 9).alias(name) for name in ("uses", "toxic")]
    word_counts = examples.mapInArrow(
        count_words, "word STRING, uses DOUBLE, toxic DOUBLE"
    )
    word_counts = materialize(word_counts.groupBy("word").agg(*sum_exprs), "word-uses")
    total_votes, total_toxic_votes = word_counts.agg(*sum_exprs).first()
    if not total_toxic_votes or total_toxic_votes == total_votes:
        return {}

    votes = col("uses")
    toxic_votes = col("toxic")
    base_rate = total_toxic_votes / total_votes
    # Keep only stems that branch: if one next letter dominates toxic votes, a longer term suffices.
    stems = (
        word_counts.withColumn("letters", explode(lit(list(_STEM_LENGTHS))))
        .filter(F.length("word") > col("letters"))
        .groupBy("letters", left("word", col("letters") + 1).alias("branch"))
        .agg(*sum_exprs)
        .groupBy(concat(left("branch", "letters"), lit("*")).alias("term"))
        .agg(*sum_exprs, F.max("toxic").alias("main_branch"))
        .filter(col("main_branch") <= 0.75 * toxic_votes)
    )
    rate = (toxic_votes + base_rate) / (votes + 1)
    log_likelihood_ratio = toxic_votes * log(rate / base_rate) + (
        votes - toxic_votes
    ) * log((1 - rate) / (1 - base_rate))
    # A term's gain is bounded by its toxic votes, so terms below _MIN_GAIN can be pruned early.
    ranked_terms = (
        word_counts.withColumnRenamed("word", "term")
        .unionByName(stems.drop("main_branch"))
        .filter((toxic_votes >= _MIN_GAIN) & (rate > (1 + base_rate) / 2))
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return dict(ranked_terms.select("term", rate).collect())


class _TermOccurrenceIndex:
    """Sparse index of candidate term occurrences, with at most one entry per example and term.

    Each word is indexed under its longest matching term. ``_covering[i]`` matches everything that
    ``_covered[i]`` does, where the covered term is either the same term or a longer one.
    """

    def __init__(
        self, examples: DataFrame, terms: list[str], exceptions: Sequence[str]
    ):
        matcher = _Matcher(terms, exceptions)

        def featurize(text: str) -> tuple[int, list[list[int]]]:
            words = normalize_words(text)
            matches = [(term_ids[-1], word) for word, term_ids in matcher.find(words)]
            counts, n_variants = (
                Counter(term_id for term_id, _ in pairs)
                for pairs in (matches, set(matches))
            )
            return len(words), [
                [term_id, n_variants[term_id], counts[term_id]] for term_id in counts
            ]

        def featurize_batch(texts: pa.Array) -> pa.Array:
            n_words, entries = zip(
                *map(featurize, to_python_strings(texts)), strict=True
            )
            columns = [n_words, pa.array(entries, pa.list_(pa.list_(pa.int32())))]
            return pa.StructArray.from_arrays(columns, ["n_words", "entries"])

        featurize_udf = sliced_udf(featurize_batch, _TERM_FEATURES_SCHEMA)
        features = examples.select(
            "label", "draw", "vote", featurize_udf("text").alias("d")
        )
        features = (
            features.select("label", "draw", "vote", "d.*").toArrow().sort_by("draw")
        )
        entries = features["entries"].combine_chunks()
        self._is_toxic = features["label"].to_numpy() == 1
        self._n_words = features["n_words"].to_numpy()
        self._example = lengths_to_row_indices(entries.value_lengths().to_numpy())
        triples = entries.flatten().flatten().to_numpy().reshape(-1, 3)
        self._term, self._spellings, self._uses = triples.T
        self._vote = features["vote"].to_numpy()

        term_to_id = {term: term_id for term_id, term in enumerate(terms)}
        pairs = []
        for term, term_id in term_to_id.items():
            stems = (f"{term[:n]}*" for n in _STEM_LENGTHS if n < len(term))
            pairs += [
                (term_to_id[pattern], term_id)
                for pattern in {term, *stems}
                if pattern in term_to_id
            ]
        self._n_terms, (self._covering, self._covered) = len(terms), np.array(pairs).T

    def choose_terms(self) -> np.ndarray:
        """Select terms by greedy set cover of toxic examples, skipping words that only co-occur."""
        is_selected = np.zeros(self._n_terms, bool)
        is_uncovered = np.ones(len(self._term), bool)
        base_gains = (1 - _NOVELTY**self._spellings) / (1 - _NOVELTY)
        is_eligible = np.ones(self._n_terms, bool)
        toxic_votes = self._vote * self._is_toxic
        while True:
            match_counts = np.bincount(
                self._example, self._spellings * ~is_uncovered, len(self._is_toxic)
            )
            novelty = np.maximum(_NOVELTY**match_counts, _LEAST_NOVELTY)
            novelty[~self._is_toxic] = -_CLEAN_MATCH_COST
            entry_gains = (
                base_gains * is_uncovered * (self._vote * novelty)[self._example]
            )
            direct_gains = np.bincount(self._term, entry_gains, len(is_selected))
            gains = np.bincount(self._covering, direct_gains[self._covered]).astype(
                np.float32
            )
            gains *= is_eligible
            if gains[best := gains.argmax()] < _MIN_GAIN:
                return is_selected
            is_matched = np.isin(self._term, self._covered[self._covering == best])
            # Like a word, a stem needs support from several texts, even if one has many variants.
            if (
                round(toxic_votes[np.unique(self._example[is_matched])].sum(), 9)
                < _MIN_GAIN
            ):
                is_eligible[best] = False
            else:
                is_selected[best] = True
                is_uncovered &= ~is_matched

    def fit_midpoint(self, weights: np.ndarray) -> float:
        """Grid-search the MAP midpoint, allowing for label noise, with a prior at the default."""
        max_weights = np.zeros(self._n_terms)
        np.maximum.at(max_weights, self._covered, weights[self._covering])
        matched_weights = np.bincount(
            self._example, max_weights[self._term] * self._uses, len(self._is_toxic)
        )
        densities = _density(matched_weights, self._n_words)

        def loss(midpoint: float) -> float:
            scores = 0.01 + 0.98 * _score(densities, midpoint)
            prior = math.log(midpoint / DEFAULT_MIDPOINT) ** 2 * math.sqrt(
                self._vote.sum()
            )
            return prior - self._vote @ np.log(
                np.where(self._is_toxic, scores, 1 - scores)
            )

        return min(
            (DEFAULT_MIDPOINT * 2 ** (step / 8) for step in range(-32, 33)), key=loss
        )


def _density(
    weight: float | np.ndarray, n_words: int | np.ndarray
) -> float | np.ndarray:
    """Normalize by sqrt(length), so long texts are flagged for repeated abuse but not one match."""
    return weight / (n_words + 25) ** 0.5


def _score(densities: np.ndarray, midpoint: float) -> np.ndarray:
    odds = (densities / midpoint) ** _STEEPNESS
    return odds / (1 + odds)
