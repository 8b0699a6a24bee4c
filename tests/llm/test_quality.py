"""Tests for document quality scoring. The low-quality texts here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    WordVectors,
    fit_temperature,
)
from gaugeflow.llm.queries import quality_scores
from gaugeflow.llm.words import TokenizedTexts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    examples,
    create_edge_case_documents,
    generate_words,
    split_words,
)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        f"{a} {b} {c}"
        for a in ("my", "your")
        for b in ("cat", "dog")
        for c in ("naps", "eats")
    ]
    corpus = documents(spark, enumerate([*texts, "pay tax now", "evade tax later"]))
    vectors = WordVectors.learn(corpus)
    cat, dog, tax = vectors.pool(TokenizedTexts(pa.array(["cat", "dog", "tax"])))[
        :, 32:64
    ]
    assert cat @ dog == pytest.approx(1) and cat @ tax < 0.5
    assert (WordVectors.learn(corpus.coalesce(1)).table == vectors.table).all()


def test_pooling_does_not_truncate_long_text():
    vectors = WordVectors(
        np.random.default_rng(0).normal(size=(5000, 4)).astype(np.float32)
    )
    words = TokenizedTexts(pa.array(["a", "B!", "a " * 8192 + "B! " * 8192]))
    a, b, combined = vectors.pool(words).reshape(3, 2, -1)
    assert combined[0] == pytest.approx((a[0] + b[0]) / 2, abs=1e-3)
    assert combined[1] == pytest.approx(np.abs(a[0] - b[0]) / 16_383)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_edge_case_document_scores_depend_only_on_text(spark):
    rng = random.Random(0)
    rows = [
        (" ".join(generate_words(seed, rng.randint(20, 200))), 1)
        for seed in range(10, 90)
    ]
    rows += [
        ("$$$ ".join(generate_words(seed, rng.randint(20, 200))), 0)
        for seed in range(90, 130)
    ]
    corpus = create_edge_case_documents(spark).unionByName(
        examples(spark, rows).drop("label"), True
    )
    model = QualityModel.fit(
        WordVectors.learn(corpus), examples(spark, rows), steps=300
    )
    scored_rows = collect_rows(
        create_edge_case_documents(spark).select("text", model.score("text"))
    )
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and len(
        set(scored_rows)
    ) == len(dict(scored_rows))
    assert all(
        QUALITY_THRESHOLD < score < 1 if split_words(text) else score == 0
        for text, score in scored_rows
    )


def test_nonempty_text_scores_one_without_negative_examples(spark):
    model = QualityModel.fit(
        WordVectors.learn(documents(spark, [])), examples(spark, [])
    )
    assert_same_rows(
        documents(spark, [(1, "any"), (2, None)]).select(model.score("text")),
        [(1.0,), (0.0,)],
    )
    assert documents(spark, []).select(model.score("text")).collect() == []


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, recorded_fleet):
    labels_df = spark.read.parquet(f"{recorded_fleet}/labels.parquet")
    held_out_df = quality_scores(spark, recorded_fleet).where("held_out")
    predictions_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    positive_rates = predictions_pdf.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05
    assert predictions_pdf.score.mean() == pytest.approx(
        predictions_pdf.quality.mean(), abs=0.01
    )
