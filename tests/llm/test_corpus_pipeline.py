"""Corpus pipeline tests. The toxic and low-quality documents here are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
    preserves_conflicting_columns,
    generate_words,
    split_words,
)

CLEAN_DOCS = {doc_id: generate_words(doc_id, 100) for doc_id in range(100, 200)}
TOXIC_DOCS = {
    doc_id: [*generate_words(doc_id, 80), "zworp", "quxxy"]
    for doc_id in range(200, 230)
}
LOW_QUALITY_DOCS = {
    doc_id: [f"{word}$$$" for word in generate_words(doc_id, 80)]
    for doc_id in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[100],
    401: [*CLEAN_DOCS[101], "more"],
    402: CLEAN_DOCS[102][:60] + generate_words(402, 70),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in (
            CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS
        ).items()
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    is_high_quality = ~docs_df.doc_id.isin(*LOW_QUALITY_DOCS)
    is_toxic = docs_df.doc_id.isin(*TOXIC_DOCS)
    labels_df = docs_df.select(
        "doc_id", is_high_quality.cast("int"), is_toxic.cast("int")
    )
    labels_df.toDF("doc_id", "quality", "toxic").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_packed_output_reflects_all_stages(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus).select("doc_id", "n_tokens")
    assert_same_rows(packed_df, [*((doc_id, 100) for doc_id in CLEAN_DOCS), (402, 70)])


def test_span_removal_updates_n_chars(spark, corpus):
    input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    result_df = corpus_pipeline.cut_repeated_spans(spark, input_df, corpus)
    assert result_df.dtypes == input_df.dtypes
    assert all(
        len(text) == length
        for text, length in collect_rows(result_df.select("text", "n_chars"))
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", EDGE_CASE_DOCUMENTS),
        ("quality", [row for row in EDGE_CASE_DOCUMENTS if split_words(row[1])]),
        ("near_duplicates", list(set(EDGE_CASE_DOCUMENTS) - {EDGE_CASE_DOCUMENTS[6]})),
        (
            "repeated_spans",
            [
                (doc_id, "" if doc_id == 6 else text)
                for doc_id, text in EDGE_CASE_DOCUMENTS
            ],
        ),
    ],
)
def test_stage_handles_edge_case_rows(spark, corpus, name, expected):
    input_df = create_edge_case_documents(spark)
    result_df = STAGES[name](spark, input_df, corpus)
    assert result_df.dtypes == input_df.dtypes and preserves_conflicting_columns(
        result_df
    )
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_packing_emits_first_piece_for_every_edge_case_row(spark, corpus):
    packed_df = corpus_pipeline.pack(spark, create_edge_case_documents(spark), corpus)
    assert packed_df.filter("piece = 0").count() == len(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name):
    assert STAGES[name](spark, documents(spark, []), corpus).count() == 0
