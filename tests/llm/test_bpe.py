"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermark.llm.arrays import unpack_binary_array
from ledgermark.llm.bpe import Tokenizer, decode_ids, encode_texts, round_trip
from ledgermark.llm.pretokenize import PieceSplitter
from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.corpus import to_multiset

EDGE_CASE_TEXTS = st.lists(
    st.text("''  \n\t\xa0\x1cstrevmldS1².é語😀", max_size=14), max_size=20
)


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return Tokenizer(ranks)


@pytest.fixture(scope="module")
def splitter():
    return PieceSplitter()


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXTS)
def test_pretokenization_matches_split_regex(splitter, texts):
    data, offsets = unpack_binary_array(pa.array(texts, pa.string()), np.uint8)
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(splitter.split(data, offsets))
    ]

    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("abet ", min_size=50, max_size=300)
        | st.text("ane", min_size=60, max_size=300)
    )
)
def test_token_ids_match_tiktoken(tokenizer, tiktoken_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))

    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(tiktoken_ids, texts)
    )


def test_edge_case_rows_round_trip_with_correct_offsets(
    docs, rows, tokenizer, tiktoken_ids, ranks
):
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    encoded_df = encode_texts(docs, tokenizer)
    encoded_rows = encoded_df.collect()

    assert [row[:2] for row in encoded_rows] == [
        (doc_id, tiktoken_ids(text or "")) for doc_id, text in rows
    ]
    assert all(
        row.offsets == list(accumulate(map(token_lengths.get, row.ids), initial=0))[:-1]
        for row in encoded_rows
    )
    decoded_rows = to_multiset(decode_ids(encoded_df, tokenizer), "doc_id", "decoded")
    assert decoded_rows == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # The malformed text is synthetic test data.
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )

    assert round_trip(invalid_utf8_df, tokenizer).first().decoded == "a�b".encode()


def test_decode_rejects_unknown_token_ids(tokenizer):
    with pytest.raises(IndexError):
        tokenizer.decode(np.array([10**6]), np.array([0, 1]))


def test_empty_input(no_docs, tokenizer):
    assert decode_ids(encode_texts(no_docs, tokenizer), tokenizer).collect() == []
