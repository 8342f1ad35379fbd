"""Tests for exact deduplication, using in-memory grouping as the reference."""

import hashlib
from collections import Counter, defaultdict

from ledgermark.llm.exact_dedup import drop_exact_copies, find_exact_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    normalize_whitespace,
    min_id,
)

COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize_whitespace(text)].append(doc_id)
    return Counter(
        (
            doc_id,
            min_id(ids),
            len(ids),
            position == ids.index(min_id(ids)),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for position, doc_id in enumerate(ids)
    )


def test_edge_case_rows_match_brute_force(docs, rows):
    assert to_multiset(find_exact_duplicates(docs), *COLUMNS) == brute_force_dedup(rows)


def test_skewed_texts_match_brute_force(spark, rows):
    hot_key_rows = [(1000 + i // 2, "the  same\ttext") for i in range(3000)]

    assert to_multiset(
        find_exact_duplicates(create_documents_df(spark, rows + hot_key_rows)), *COLUMNS
    ) == brute_force_dedup(rows + hot_key_rows)


def test_keeps_one_full_row_per_group_without_broadcast(docs, rows, nothing_is_small):
    deduplicated_rows = drop_exact_copies(docs).collect()

    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        row[0] for row in brute_force_dedup(rows) if row[3]
    )
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS
        for row in deduplicated_rows
    )


def test_empty_input(no_docs):
    assert drop_exact_copies(no_docs).collect() == []
