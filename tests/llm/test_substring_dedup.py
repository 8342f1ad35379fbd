"""Tests for suffix arrays against naive sorting, and substring deduplication against a sliding-window reference."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermark.llm.arrays import lengths_to_offsets
from ledgermark.llm.substring_dedup import remove_repeats
from ledgermark.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm.corpus import create_documents_df

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"abababab", b"\x00" * 9]), max_size=30
).map(b"".join)


def brute_force(rows, width):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda text: text[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    expected = Counter()
    for doc_id, rank, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        expected[
            doc_id,
            len(data),
            tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
            retained_bytes,
        ] += 1
    return expected


def run_substring_dedup(docs, *args):
    result_rows = remove_repeats(docs, *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in result_rows
    )


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, st.sampled_from([8, 50, 1000]))
def test_suffix_and_lcp_arrays_match_reference(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    suffixes = [data[start : start + depth] for start in suffix_array]

    assert suffixes == sorted(data[start : start + depth] for start in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(min_size=3, max_size=3)).map(sorted), max_size=9))
def test_merges_sorted_runs(runs):
    strings = [string for run in runs for string in run]

    sorted_indices = merge_sorted_runs(
        np.array(strings, "S3"),
        lengths_to_offsets(np.array(list(map(len, runs)), np.int64)),
    )

    assert [strings[i] for i in sorted_indices] == sorted(strings)


@pytest.mark.parametrize("shard_bytes", [1 << 21, 12_000])
def test_edge_cases_match_brute_force(docs, rows, shard_bytes):
    assert run_substring_dedup(docs, 50, shard_bytes) == brute_force(rows, 50)


def test_removes_random_duplicates_within_and_across_shards(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(150), "".join(rng.choices("aé", k=rng.randrange(120))))
        for _ in range(200)
    ]

    assert run_substring_dedup(
        create_documents_df(spark, rows), 17, 1500
    ) == brute_force(rows, 17)


def test_empty_input_and_null_text(spark, no_docs):
    assert not run_substring_dedup(no_docs)
    assert run_substring_dedup(create_documents_df(spark, [(1, None)])) == {
        (1, 0, (), b""): 1
    }
