import math

import numpy as np
import pytest

from gaugeflow.llm import queries_sql
from gaugeflow.llm.inner_products import quantize, top_inner_products
from gaugeflow.llm.queries import best_inner_products
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import embeddings, with_conflicting_columns


def brute_force_top_k(vectors, k):
    for query_id, query in vectors.items():
        scores = [
            (-int(np.dot(query, other)), n)
            for n, other in vectors.items()
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def create_quantized_embeddings(spark, rows):
    return embeddings(spark, rows).withColumn("embedding", quantize("embedding", 1))


@pytest.mark.parametrize("kind", ["unequal lengths", "ties and copies"])
def test_pruned_search_matches_brute_force(spark, small_pieces, kind):
    rng = np.random.default_rng(0)
    if kind == "unequal lengths":
        samples = (
            rng.normal(size=(150, 12))
            * 0.6 ** np.arange(12)
            @ rng.normal(size=(12, 12))
        )
        matrix = np.floor(samples * rng.lognormal(2, 1.5, (150, 1)))
    else:
        matrix = rng.integers(-1, 2, (150, 3)).astype(float)
        matrix[::3] = 1
    vectors = dict(zip(rng.permutation(150).tolist(), matrix.tolist(), strict=True))
    df = create_quantized_embeddings(spark, vectors.items())
    assert_same_rows(top_inner_products(df, df, 5), brute_force_top_k(vectors, 5))


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid = [
        (10, None),
        (11, [1, None]),
        (12, [math.nan]),
        (13, [math.inf]),
        (14, [1e30]),
    ]
    invalid += [(None, [9, 9])]
    valid = [(1, [2.5, -0.5]), (1, [2.5, -0.5]), (2, [-3, 1]), (2, [-4, 0])]
    valid += [(3, [0, 0]), (4, [5]), (5, [])]
    df = with_conflicting_columns(create_quantized_embeddings(spark, invalid + valid))
    vectors = {1: [2, -1], 2: [-3, 1], 3: [0, 0], 4: [5, 0], 5: [0, 0]}
    assert_same_rows(top_inner_products(df, df, 5), brute_force_top_k(vectors, 5))


def test_large_vector_scores_are_clamped_to_int64(spark):
    df = create_quantized_embeddings(
        spark, [(1, [2.0**40]), (2, [2.0**40]), (3, [3.0]), (4, [-(2.0**41)])]
    )
    result = top_inner_products(df.filter("vec_id = 1"), df, 5).select(
        "vec_id", "score"
    )
    assert_same_rows(result, [(2, 2**63 - 1), (3, 3 * 2**40), (4, 1 - 2**63)])


def test_empty_input_on_either_side_returns_no_rows(spark):
    df = create_quantized_embeddings(spark, [(1, [1.0])])
    empty_df = create_quantized_embeddings(spark, [])
    assert (
        top_inner_products(df, empty_df, 5).count()
        == top_inner_products(empty_df, df, 5).count()
        == 0
    )


def test_query_matches_reference_sql(spark, recorded):
    assert_matches_sql(
        best_inner_products(spark, recorded), queries_sql.BEST_INNER_PRODUCTS, recorded
    )
