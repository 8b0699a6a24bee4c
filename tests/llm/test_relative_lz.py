import random

import pytest

from gaugeflow.llm import queries_sql
from gaugeflow.llm.queries import repeated_span_digests
from gaugeflow.llm.relative_lz import remove_repeated_spans
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
    preserves_conflicting_columns,
    generate_words,
    split_words,
)


def expected_deduplicated_words(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(rows):
        for ngram in get_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(split_words(text)))
            if first_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(removed), [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]


@pytest.mark.parametrize(("window", "alphabet"), [(1, 3000), (3, 14), (13, 2)])
def test_removes_all_ngrams_seen_in_earlier_documents(
    spark, small_pieces, window, alphabet
):
    # A small vocabulary makes matches frequently overlap and cross LZ factor and block boundaries.
    rng = random.Random(window)
    rows = [
        (
            rng.randint(-20, 20),
            " ".join(map(str, rng.choices(range(alphabet), k=length))),
        )
        for length in rng.choices(range(250), k=60)
    ]
    deduplicated_rows = remove_repeated_spans(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_removed, split_words(row.kept_text))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, expected_deduplicated_words(rows, window))


def test_removes_ngram_crossing_greedy_factor_boundary(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e"),
        (3, "x\ny a b c d e\tz  w"),
        (4, "p q\na b c "),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_spans(documents(spark, rows), 3).collect()
    }
    assert (rows_by_id[3].spans, rows_by_id[3].kept_text) == ([(2, 5)], "x\ny z  w")
    assert (rows_by_id[4].spans, rows_by_id[4].kept_text) == ([(2, 3)], "p q")
    assert rows_by_id[2].kept_text == "c d e"


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = " ".join(split_words(LONG_TEXT)[-60:])
    rows = [
        (n, f"{' '.join(generate_words(n, 20))} start{n} {passage} end{n}")
        for n in range(10, 310)
    ]
    result = remove_repeated_spans(
        documents(spark, [(9, LONG_TEXT), (8, "go " * 99), *rows])
    )
    assert_same_rows(result.groupBy("n_removed").count(), [(0, 2), (60, 300)])


def test_deduplicates_edge_case_documents_only_against_lower_ids(spark):
    result = remove_repeated_spans(create_edge_case_documents(spark))
    expected = [
        (n, len(split_words(text)), "" if n == 6 else text)
        for n, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(result.select("doc_id", "n_words", "kept_text"), expected)
    assert preserves_conflicting_columns(result, replaced=["n_words"])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, recorded):
    result = repeated_span_digests(spark, recorded)
    assert_matches_sql(result, queries_sql.REPEATED_SPAN_DIGESTS, recorded)
