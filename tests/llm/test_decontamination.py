"""Tests for benchmark decontamination, using dynamic-programming edit distance as the reference."""

import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermark.llm.benchmark_index import BenchmarkIndex
from ledgermark.llm.cgk import substring_edit_distance
from ledgermark.llm.decontamination import (
    EDIT_RATE,
    RECALL,
    drop_contaminated,
    find_contamination,
)
from ledgermark.operators.sizing import SMALL_TABLE_SETTING
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    apply_random_edits,
    create_documents_df,
    generate_prose,
)
from tests.support import settings

SYMBOL_SEQUENCES = st.lists(st.integers(0, 3), max_size=90)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def tokenize_without_punctuation(text):
    return re.sub(f"[{re.escape(string.punctuation)}]", " ", text.lower()).split()


@given(SYMBOL_SEQUENCES.filter(bool), SYMBOL_SEQUENCES)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_search_meets_recall_up_to_max_edit_rate_without_false_positives():
    items = [generate_prose(f"item{i}", 8 + i // 2) for i in range(240)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), EDIT_RATE, RECALL
    )

    for edit_rate, min_recall in ((0, 1), (0.1, 0.99), (0.2, 0.92), (0.4, 0)):
        passages = [
            apply_random_edits(item, int(edit_rate * len(item.split())), i)
            for i, item in enumerate(items)
        ]
        texts = [
            f"{generate_prose(i, 15)} {passage} {generate_prose(-i, 5)}"
            for i, passage in enumerate(passages)
        ]
        matches_per_text = index.search(pa.array(texts)).to_pylist()

        assert sum(map(bool, matches_per_text)) >= min_recall * len(items)
        for text, matches in zip(texts, matches_per_text, strict=True):
            for match in matches:
                item_tokens = tokenize_without_punctuation(items[match["item_id"]])
                assert (
                    reference_edit_distance(
                        item_tokens, tokenize_without_punctuation(text)
                    )
                    == match["edits"]
                    <= EDIT_RATE * len(item_tokens)
                )


def test_edge_case_documents_with_multi_block_benchmark(spark, docs, rows):
    passage = generate_prose("passage", 60)
    null_id_text = generate_prose("stray", 30)
    uppercase_punctuated = passage.upper().replace(" ", "! ")
    items = [
        (1, passage),
        (1, passage),
        (2, apply_random_edits(uppercase_punctuated, 3, 0)),
        (None, null_id_text),
        (5, generate_prose(99, 40)),
    ]
    benchmark_df = create_documents_df(spark, [*items, (3, None), (4, "?!")], "item_id")

    def get_expected_matches(text):
        return (
            [(1, 0), (2, 3)]
            if passage in text
            else [(None, 0)] if text == null_id_text else []
        )

    match_rows = find_contamination(docs, benchmark_df, block_bytes=900).collect()
    clean_rows = drop_contaminated(docs, benchmark_df).collect()

    expected = [(doc_id, get_expected_matches(text or "")) for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, list(map(tuple, row.matches))) for row in match_rows), key=str
    ) == sorted(expected, key=str)
    assert list(map(tuple, clean_rows)) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in rows
        if not get_expected_matches(row[1] or "")
    ]


@pytest.mark.parametrize("small_table_bytes", [0, 1 << 20])
def test_drops_matches_from_all_blocks_with_and_without_broadcast(
    spark, docs, rows, small_table_bytes
):
    leaked_texts = [
        generate_prose("passage", 60),
        generate_prose("stray", 30),
        generate_prose("twice", 40),
        generate_prose("same id", 30),
    ]
    benchmark_df = create_documents_df(spark, list(enumerate(leaked_texts)), "item_id")

    with settings(spark, {SMALL_TABLE_SETTING: str(small_table_bytes)}):
        clean_rows = to_multiset(
            drop_contaminated(docs, benchmark_df, block_bytes=500), "*"
        )

    assert clean_rows == Counter(
        (*row, *CONFLICTING_COLUMNS)
        for row in rows
        if not any(item in (row[1] or "") for item in leaked_texts)
    )


def test_matches_do_not_span_document_boundaries():
    words = generate_prose("item", 40).split()
    index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": [" ".join(words)]}), EDIT_RATE, RECALL
    )

    assert index.search(
        pa.array([" ".join(words[:20]), " ".join(words[20:]), ""])
    ).to_pylist() == [[], [], []]
    assert index.search(pa.array([""])).to_pylist() == [[]]


def test_empty_corpus_or_benchmark(spark, docs, rows, no_docs):
    assert (
        find_contamination(
            no_docs, create_documents_df(spark, [(1, "an item")], "item_id")
        ).collect()
        == []
    )
    assert drop_contaminated(
        docs, create_documents_df(spark, [], "item_id")
    ).count() == len(rows)
