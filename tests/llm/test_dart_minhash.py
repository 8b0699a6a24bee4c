import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from gaugeflow.llm.dart_minhash import DartMinHash, WeightedSets, signatures
from gaugeflow.llm.queries import near_duplicate_classes
from gaugeflow.runtime import MAX_ROWS_PER_TASK, session_settings
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.brute_force import min_node_by_component
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def expected_classes(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text.lower())
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    def is_near_duplicate(a, b):
        overlap = (shingles[a] & shingles[b]).total()
        return overlap / (shingles[a].total() + shingles[b].total() - overlap) >= 0.8

    class_ids = min_node_by_component(list(shingles), is_near_duplicate)
    return [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in class_ids.items()
    ]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (30, 0.01), (30, 1000), (20_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = scale * rng.uniform(0.1, 1, (2, elements))
    element_ids = np.tile(rng.integers(0, 2**64, elements, np.uint64), 2)
    sig_a, sig_b = signatures(
        WeightedSets(element_ids, weights.ravel(), np.arange(3) * elements), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (sig_a == sig_b).mean() == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    sets = WeightedSets(
        np.arange(200, dtype=np.uint64) << 20, np.ones(200), np.arange(0, 201, 2)
    )
    unbatched = [
        signatures(sets.take(np.array([row])), 64)[0] for row in range(len(sets))
    ]
    assert (signatures(sets, 64) == unbatched).all()


def test_dense_clusters_match_brute_force(spark, small_pieces):
    rng = random.Random(0)
    base = generate_words(0, 100)
    texts = []
    for variant in range(60):
        # Chains of edits put many pairs just above and just below the similarity threshold.
        words = list(rng.choice([base, *texts[-3:]]))
        for edit in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"edit{variant}x{edit}"
        texts.append(words)
    texts += [base[:70] + generate_words(seed, 12) for seed in range(1, 20)]
    rows = list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )
    expected = expected_classes(rows)
    assert 21 < sum(is_representative for _, _, is_representative in expected) < 60
    assert_same_rows(DartMinHash().classes(documents(spark, rows)), expected)


def test_assigns_expected_classes_to_edge_case_rows(spark):
    at_threshold = [
        (20, "a b c d e f g h"),
        (21, "A b c d e f g h i"),
        (22, "a b c d e f g"),
    ]
    weighted = [(30, "go " * 20), (31, "go " * 24), (32, "go " * 40)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f"{LONG_TEXT} more"),
        (8, "so short"),
        (9, "So  short"),
        *at_threshold,
        *weighted,
    ]
    class_ids = {6: 5, 7: 4, 9: 8, 21: 20, 31: 30}
    expected = [
        (doc_id, class_ids.get(doc_id, doc_id), doc_id not in class_ids)
        for doc_id, _ in rows
    ]
    assert_same_rows(
        DartMinHash().classes(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "100"])
def test_deduplicate_keeps_max_text_per_doc_id(spark, broadcast_rows):
    expected = [(1, "b"), (2, "y"), (4, None), (5, "alone"), (None, "b"), (None, "b")]
    rows = [(1, "a"), (1, None), *expected, (2, "x"), (3, "b"), (3, "b"), (4, None)]
    input_df = documents(spark, rows).select(
        create_map(lit(1), "text").alias("row"), "*"
    )
    with session_settings(spark, {MAX_ROWS_PER_TASK.key: broadcast_rows}):
        result_df = DartMinHash().deduplicate(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_removing_few_duplicates_does_not_shuffle_text(spark):
    input_df = documents(spark, [(1, "the same"), (2, "the same"), (3, "another")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = DartMinHash().deduplicate(input_df)
        assert "hashpartitioning" not in physical_plan(result_df)
    assert_same_rows(result_df, [(1, "the same"), (3, "another")])


def test_returns_no_rows_for_empty_input(spark):
    assert DartMinHash().classes(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, recorded):
    rows = collect_rows(
        spark.read.parquet(f"{recorded}/documents.parquet").select("doc_id", "text")
    )
    assert_same_rows(near_duplicate_classes(spark, recorded), expected_classes(rows))
