from collections import defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from gaugeflow.llm.packing import find_optimal_boundaries, pack_batches
from gaugeflow.llm.queries import length_bucket_batches
from gaugeflow.llm.words import word_count
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import documents, create_edge_case_documents, split_words


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    min_tokens = min(
        count_padded_tokens(histogram, [*candidate, longest])
        for candidate in candidates
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min_tokens


def test_batches_are_full_contiguous_and_within_token_budget(spark):
    df = spark.range(900).select(col("id").alias("doc_id"))
    length = when(df.doc_id % 3 == 0, 7).otherwise(df.doc_id % 120 + 1)
    batches = defaultdict(list)
    for row in pack_batches(
        df, length, max_length=50, buckets=4, token_budget=200
    ).collect():
        batches[row.batch_id].append(row)

    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (padded_length,) = {row.padded_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert max(row.n_tokens for row in rows) <= padded_length <= 200 // len(rows)
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length > padded_length
        )
        assert is_last or len(rows) == 200 // padded_length


def test_preserves_all_tokens_of_edge_case_documents(spark):
    packed_df = pack_batches(
        create_edge_case_documents(spark), word_count("text"), max_length=50_000
    )
    empty = [(doc_id, 0, 0, None) for doc_id in (1, 2, 3, None)]
    short = [(doc_id, 0, 40, 40) for doc_id in (5, 5, 6, None)]
    long = [
        (4, 0, 50_000, 50_000),
        (4, 50_000, 50_000, 50_000),
        (4, 100_000, 20_000, 20_000),
    ]
    assert_same_rows(
        packed_df.select("doc_id", "first_token", "n_tokens", "padded_length"),
        empty + short + long,
    )
    assert packed_df.select("batch_id", "slot").dropna().distinct().count() == 7


def test_empty_input_returns_no_rows(spark):
    assert pack_batches(documents(spark, []), word_count("text")).count() == 0


def test_query_packs_every_word(spark, recorded):
    texts = collect_rows(
        spark.read.parquet(f"{recorded}/documents.parquet").select("doc_id", "text")
    )
    token_counts_df = (
        length_bucket_batches(spark, recorded).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(
        token_counts_df, [(doc_id, len(split_words(text))) for doc_id, text in texts]
    )
