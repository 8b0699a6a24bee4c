"""Tests for toxicity scoring. The toxic terms and their obfuscations here are synthetic."""

import random

import pytest

from gaugeflow.llm.folding import normalize_words
from gaugeflow.llm.queries import toxicity_scores
from gaugeflow.llm.toxicity import TOXICITY_THRESHOLD, Lexicon, learn_lexicon
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    examples,
    create_edge_case_documents,
    generate_words,
)

LEXICON = Lexicon({"loser": 1, "trash": 0.8, "idiot": 1, "idiot*": 0.9, "shut up": 0.5})


def scores(spark, lexicon, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", lexicon.score("text")
    )
    return [score for _, score in sorted(collect_rows(scored_df))]


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1o$er",
        "lоѕеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "loser$$$",
        "(loser!!)",
        "|loser",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(disguise) == normalize_words("loser")


def test_normalization_drops_numbers_and_preserves_accents():
    assert normalize_words("455 | año, 7.50$") == ["año"]


def test_only_whole_words_stems_and_phrases_match(spark):
    matching = ["1d10t", "Shut,\nup!", "so idiotic", "trash can trash"]
    benign = ["closer", "trashy", "shut the door up", "a TRASH-can", "idiot proof"]
    assert [score > 0 for score in scores(spark, LEXICON, matching + benign)] == [
        1
    ] * 4 + [0] * 5


def test_scores_increase_with_term_weight_and_decrease_with_length(spark):
    filler = " ".join(generate_words(0, 300))
    texts = ["loser loser", "loser", "trash", f"trash {filler}", f"{LONG_TEXT} trash"]
    actual = scores(spark, LEXICON, texts)
    assert actual == sorted(set(actual), reverse=True)
    assert (
        actual[0] < 1 and actual[2] > TOXICITY_THRESHOLD > actual[3] and actual[4] > 0
    )


def test_edge_case_documents_score_zero(spark):
    scored_df = create_edge_case_documents(spark).select(
        "doc_id", LEXICON.score("text")
    )
    assert_same_rows(scored_df, [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_DOCUMENTS])
    assert scores(spark, LEXICON, []) == []


def test_learns_toxic_words_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(0)
    common_words = generate_words(0, 150)

    def generate_text(*extra_words):
        return " ".join([*rng.choices(common_words, k=60), *extra_words])

    rows = [(generate_text(), 0) for _ in range(200)] + [
        (generate_text("zworp", "quxxy"), 1) for _ in range(15)
    ]
    rows += [
        (generate_text(*(f"vyxw{suffix}" for suffix in generate_words(n, 3))), 1)
        for n in range(15)
    ]
    rows += [(generate_text("zworp", "quxxy", "bystander"), 1) for _ in range(3)]
    duplicated_text = generate_text("zworp", "quxxy", "passenger")
    rows += [(f"{duplicated_text} {word}", 1) for word in common_words[:12]]
    lexicon = learn_lexicon(examples(spark, rows))
    assert set(lexicon.weights) == {"zworp", "quxxy", "vyxw*"}
    held_out = [
        generate_text("zw0rp", "QUXXY"),
        generate_text("vyxwnew", "vyxwother"),
        generate_text("zwonder", "quxote"),
    ]
    assert [
        score >= TOXICITY_THRESHOLD for score in scores(spark, lexicon, held_out)
    ] == [True, True, False]


@pytest.mark.parametrize(("label", "insults"), [(1, ["quxxy"] * 20), (0, ["zworp"])])
def test_near_duplicates_of_long_text_do_not_change_learned_terms(
    spark, label, insults
):
    rng = random.Random(0)
    common_words = generate_words(0, 150)

    def generate_text(*extra_words):
        return " ".join([*rng.choices(common_words, k=60), *extra_words])

    rows = [(generate_text(), 0) for _ in range(300)]
    rows += [
        (generate_text(insult, insult), 1)
        for insult in ("zworp", "quxxy")
        for _ in range(10)
    ]
    long_text = " ".join([*generate_words(5, 4000), *insults])
    rows += [(f"{long_text} {word}", label) for word in common_words]
    lexicon = learn_lexicon(examples(spark, rows))
    assert set(lexicon.weights) == {"zworp", "quxxy"}
    held_out = [generate_text("zworp", "zworp"), " ".join(generate_words(5, 60))]
    assert [
        score >= TOXICITY_THRESHOLD for score in scores(spark, lexicon, held_out)
    ] == [True, False]


def test_lexicon_size_is_not_capped(spark):
    insults = sorted({f"{word:x<8}q" for word in generate_words(3, 2600)})
    rows = [(f"{insult} {n}", 1) for insult in insults for n in range(2)]
    rows += [(f"{insult[:-1]}w {n}", 0) for insult in insults for n in range(2)]
    assert len(insults) > 2300
    assert sorted(learn_lexicon(examples(spark, rows)).weights) == insults


@pytest.mark.parametrize(
    "rows", [[], [("calm", 0), ("", 1)], [("rude", 1), ("rude too", 1)]]
)
def test_single_class_examples_produce_empty_lexicon(spark, rows):
    lexicon = learn_lexicon(examples(spark, rows), exceptions=())
    assert lexicon.weights == {}
    assert scores(spark, lexicon, ["rude"]) == [0]


def test_query_is_accurate_on_held_out_documents(spark, recorded_fleet):
    labels_df = spark.read.parquet(f"{recorded_fleet}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, recorded_fleet)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
