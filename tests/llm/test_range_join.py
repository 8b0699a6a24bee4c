import math

import numpy as np
import pytest

from gaugeflow.llm import queries_sql
from gaugeflow.llm.queries import embedding_duplicates
from gaugeflow.llm.range_join import find_near_duplicate_vectors
from gaugeflow.runtime import session_settings
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.brute_force import min_node_by_component
from tests.llm.building import embeddings, with_conflicting_columns


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.98), (6, 0.9)])
def test_finds_near_duplicates_across_cell_boundaries(
    spark, small_pieces, width, threshold
):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(300, width))
    matrix[::3] = matrix[0] + rng.normal(0, 0.05, (100, width))
    matrix[1:40:2] = matrix[1]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = min_node_by_component(range(300), lambda a, b: adjacency[a, b])
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    with session_settings(spark, {"spark.gaugeflow.llm.inTaskEdges": "150"}):
        result = find_near_duplicate_vectors(
            embeddings(spark, enumerate(matrix.tolist())), threshold
        )
    assert_same_rows(result, expected)


def test_isolates_invalid_vectors_and_groups_scaled_duplicates(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 0],
    ]
    duplicates = [
        (20, [1, 0]),
        (20, [1, 0]),
        (21, [1]),
        (22, [1e300, -0.0]),
        (23, [1e-300, 0]),
    ]
    duplicates += [(23, None), (24, [1, 0])]
    df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid), *duplicates, (None, [1, 0])])
    )
    expected = [(n, 0, n, True) for n in range(len(invalid))]
    expected += [(n, 4, 20, n == 20) for n in range(20, 25)]
    assert_same_rows(find_near_duplicate_vectors(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, tmp_path):
    rows = enumerate([None, *np.random.default_rng(0).normal(size=(200, 5)).tolist()])
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result, queries_sql.EMBEDDING_DUPLICATES, str(tmp_path))
