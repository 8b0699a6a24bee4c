import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from gaugeflow.llm.bpe import SPLIT_PATTERN, Tokenizer
from gaugeflow.llm.queries import token_digests
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"aab  \n\t'.=0é日😀\0\x1c\x85\xa0\u2003\u3000",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
# A letter and a digit that are newer than Unicode 16.
FRAGMENTS += ["\ua7ce", "\U00011de0"]


def create_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def read_ranks(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def both(request, tokenizers):
    path = f"{tokenizers}/{request.param}.tiktoken"
    return Tokenizer.load(path), create_reference_encoding(read_ranks(path))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(both, texts):
    tokenizer, reference = both
    ids = tokenizer.encode_all(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode_all(ids).to_pylist() == [text.encode() for text in texts]


def test_repeated_tokens_merge_left_to_right(both):
    tokenizer, reference = both
    texts = [
        unit * count
        for unit in ("a", "=", "ab", " ", "0")
        for count in (2, 3, 7, 64, 1001)
    ]
    ids = tokenizer.encode_all(pa.array(texts))
    assert ids.to_pylist() == reference.encode_ordinary_batch(texts)


def test_character_classes_match_tiktoken():
    # The apostrophe stays with the "s" only after a letter, a digit or whitespace.
    ranks = BYTE_RANKS | {b"'s": 256}
    texts = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    ids = Tokenizer.from_ranks(ranks).encode_all(pa.array(texts)).to_pylist()
    expected_ids = map(create_reference_encoding(ranks).encode_ordinary, texts)
    assert (
        sum(
            actual != expected
            for actual, expected in zip(ids, expected_ids, strict=True)
        )
        == 0
    )


def test_token_unreachable_by_merges_matches_whole_words_only():
    ranks = BYTE_RANKS | {b"xyz": 256, b"bc": 257, b"ab": 258, b"abc": 300}
    texts = ["xyz", "xyzz", "abcab"]
    ids = Tokenizer.from_ranks(ranks).encode_all(pa.array(texts))
    assert ids.to_pylist() == create_reference_encoding(ranks).encode_ordinary_batch(
        texts
    )


def test_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="ranks before"):
        Tokenizer.from_ranks(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer.from_ranks({b"a": 0})


def test_unknown_ids_decode_to_null():
    ids = pa.array(
        [[97], None, [], [97, None], [-1], [256], [999]], pa.list_(pa.int32())
    )
    decoded = Tokenizer.from_ranks(BYTE_RANKS | {b"ab": 257}).decode_all(ids)
    assert decoded.to_pylist() == [b"a", None, b"", None, None, None, None]


def test_edge_case_rows_round_trip_without_shuffle(spark):
    tokenizer = Tokenizer.from_ranks(BYTE_RANKS | {b"ab": 256})
    round_trip = tokenizer.decode(tokenizer.encode("text")).cast("string")
    result_df = create_edge_case_documents(spark).select("doc_id", round_trip)
    assert_same_rows(
        result_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    )
    assert "Exchange" not in physical_plan(result_df)
    assert documents(spark, []).select(round_trip).collect() == []
    # Synthetic test text with deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert collect_rows(malformed_df.select(round_trip)) == [("a\ufffd",)]


def test_token_digests_hashes_ids_and_decoded_bytes(spark, recorded, tokenizers):
    encoding = create_reference_encoding(
        read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    )
    expected = []
    for row in spark.read.parquet(f"{recorded}/documents.parquet").collect():
        ids = encoding.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(token_digests(spark, recorded), expected)
