import math
import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.learning import init_zero_parameters
from gaugeflow.llm.masked_lm import Architecture, MaskedModel, WindowNetwork
from gaugeflow.llm.queries import pseudo_likelihoods
from gaugeflow.llm.vocabulary import Vocabulary
from gaugeflow.llm.words import TokenizedTexts
from gaugeflow.runtime import MAX_ROWS_PER_TASK, session_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
    preserves_conflicting_columns,
    split_words,
)

TINY_ARCHITECTURE = Architecture(
    embedding_width=6, hidden_units=16, head_symbols=4, groups=3, group_symbols=5
)


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic text where predicting a middle word requires both of its neighbours."""
    rng = random.Random(seed)
    contexts = [(rng.randrange(3), rng.randrange(3)) for _ in range(count)]
    return " ".join(f"left{a} middle{(a + b) % 3} right{b}" for a, b in contexts)


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, [(seed, generate_sentences(seed, 60)) for seed in range(300)]
    )
    return MaskedModel.train(corpus, TINY_ARCHITECTURE, epochs=2, batch_words=64)


@pytest.fixture
def parameters():
    return np.random.default_rng(0).normal(
        0, 0.5, len(init_zero_parameters(TINY_ARCHITECTURE.shapes))
    )


def test_probabilities_sum_to_one_and_ignore_masked_token(parameters):
    network = WindowNetwork(TINY_ARCHITECTURE, parameters)
    symbols = np.arange(TINY_ARCHITECTURE.symbols)
    log_probs, other_log_probs = (
        network.predict(np.array([1, 2, masked, 4, 5]), symbols * 0 + 2, symbols)
        for masked in (3, 9)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)
    assert (log_probs == other_log_probs).all()


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    network = WindowNetwork(TINY_ARCHITECTURE, parameters)
    token_ids = rng.integers(TINY_ARCHITECTURE.symbols, size=50)
    positions = np.arange(2, 48)
    step = rng.normal(0, 1e-7, len(parameters))
    expected_delta = network.gradient(token_ids, positions, token_ids[positions]) @ step
    before = network.predict(token_ids, positions, token_ids[positions]).sum()
    parameters += step
    after = network.predict(token_ids, positions, token_ids[positions]).sum()
    assert before - after == pytest.approx(expected_delta, rel=1e-3)


def test_predicts_held_out_words_from_bidirectional_context(model):
    log_probs = model.log_probabilities(
        TokenizedTexts(pa.array([generate_sentences(1000, 200)]))
    )
    assert np.exp(log_probs[1::3].mean()) > 0.9


def test_reordered_and_misspelled_texts_have_higher_perplexity(spark, model):
    fluent = generate_sentences(1000, 30)
    texts = [fluent, " ".join(sorted(fluent.split())), fluent.replace("e", "qz")]
    scored_df = model.score(documents(spark, enumerate(texts))).orderBy(
        "pseudo_perplexity"
    )
    assert [row.doc_id for row in scored_df.collect()] == [0, 1, 2]


def test_vocabulary_counts_every_word(spark):
    vocabulary = Vocabulary.count(
        documents(spark, [(1, "b a c b"), (2, None), (3, "c d b a")]), 3
    )
    assert vocabulary.words.to_pylist() == [b"b", b"a"]
    assert vocabulary.counts.tolist() == [3, 3, 2]
    assert np.exp(vocabulary.spelling).sum(axis=1) == pytest.approx(
        np.ones(256), abs=1e-4
    )


@pytest.mark.parametrize("held_rows", [0, 30, 1000])
def test_untrained_model_predicts_unigram_frequencies(spark, held_rows):
    word_counts = {f"w{n}": n for n in range(2, 102)}
    words = [word for word, n in word_counts.items() for _ in range(n)]
    random.Random(0).shuffle(words)
    corpus = documents(spark, [(n, " ".join(words[n::20])) for n in range(20)])
    with session_settings(spark, {MAX_ROWS_PER_TASK.key: str(held_rows)}):
        model = MaskedModel.train(corpus, TINY_ARCHITECTURE, epochs=0)
    scored_df = model.score(documents(spark, enumerate(word_counts))).select(
        "text", "pseudo_log_likelihood"
    )
    expected = {word: math.log(n / len(words)) for word, n in word_counts.items()}
    assert dict(scored_df.collect()) == pytest.approx(expected, abs=1e-3)


def test_predicts_words_with_shared_symbols_from_context(spark):
    rng = random.Random(0)

    def generate_phrase():
        cue, prefix, num_variants = rng.choice([("few", "a", 30), ("many", "b", 300)])
        return (
            f"{cue} {prefix}{rng.randrange(num_variants):03} filler{rng.randrange(20)}"
        )

    corpus = documents(
        spark, [(n, " ".join(generate_phrase() for _ in range(60))) for n in range(200)]
    )
    with session_settings(spark, {MAX_ROWS_PER_TASK.key: "40"}):
        model = MaskedModel.train(corpus, TINY_ARCHITECTURE, batch_words=64)
    texts = [
        "few a007 filler1",
        "many a007 filler1",
        "many b007 filler1",
        "few b007 filler1",
    ]
    log_probs = model.log_probabilities(TokenizedTexts(pa.array(texts)))[1::3]
    assert log_probs[0] > log_probs[1] + 2 and log_probs[2] > log_probs[3] + 2

    texts = [
        "b001 unseen few b002 a003 b001",
        None,
        "few",
        "b001 unseen few b002 a003 b001",
    ]
    scored_rows = (
        model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    expected = [
        model.log_probabilities(TokenizedTexts(pa.array([text or ""]))).sum()
        for text in texts
    ]
    assert [row.pseudo_log_likelihood for row in scored_rows] == pytest.approx(
        expected, rel=1e-5
    )


def test_trains_on_and_scores_edge_case_documents(spark):
    scored_df = MaskedModel.train(
        create_edge_case_documents(spark), TINY_ARCHITECTURE
    ).score(create_edge_case_documents(spark))
    assert preserves_conflicting_columns(scored_df, replaced=["n_tokens"])
    rows = collect_rows(
        scored_df.select(
            "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
        )
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(n, len(split_words(text))) for n, text in EDGE_CASE_DOCUMENTS],
    )
    for _, n_tokens, log_likelihood, perplexity in rows:
        assert (log_likelihood < 0) == (n_tokens > 0)
        assert perplexity == (
            pytest.approx(math.exp(-log_likelihood / n_tokens)) if n_tokens else None
        )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = MaskedModel.train(documents(spark, []), TINY_ARCHITECTURE)
    assert model.score(documents(spark, [])).count() == 0
    log_likelihood = (
        model.score(documents(spark, [(1, "ab")])).first().pseudo_log_likelihood
    )
    assert log_likelihood == pytest.approx(3 * math.log(1 / 256), abs=1e-3)


def test_trained_model_beats_unigram_baseline_on_held_out_documents(spark, recorded):
    corpus = spark.read.parquet(f"{recorded}/documents.parquet")
    train_df = corpus.filter("doc_id % 4 > 0")
    test_df = corpus.filter("doc_id % 4 = 0")
    untrained, trained = (
        MaskedModel.train(train_df, epochs=epochs)
        .score(test_df)
        .groupBy()
        .sum("pseudo_log_likelihood")
        for epochs in (0, 1)
    )
    assert trained.first()[0] > untrained.first()[0]


def test_query_scores_every_word(spark, recorded):
    texts = collect_rows(
        spark.read.parquet(f"{recorded}/documents.parquet").select("doc_id", "text")
    )
    scored_df = pseudo_likelihoods(spark, recorded).filter(
        "pseudo_log_likelihood BETWEEN -1e9 AND 0"
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens"),
        [(n, len(split_words(t))) for n, t in texts],
    )
