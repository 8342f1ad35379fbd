"""Tests for the corpus queries on the sample tables against pure-Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgermark.llm import queries
from ledgermark.sources.tables import get_table_path
from tests.llm import (
    test_exact_dedup,
    test_jaccard_join,
    test_pii,
    test_substring_dedup,
)
from tests.llm.corpus import to_multiset, words_of


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(get_table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return read_column_by_id(tiny_dir, "documents", "text")


def test_archived_pages(spark, tiny_dir):
    expected = Counter(
        (page_id, len(html.encode()))
        for page_id, html in read_column_by_id(tiny_dir, "pages", "html").items()
    )

    assert (
        to_multiset(queries.archived_pages(spark, tiny_dir), "page_id", "payload_bytes")
        == expected
    )


def test_shuffled_shards(spark, tiny_dir, texts):
    actual = queries.shuffled_shards(spark, tiny_dir).collect()

    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert sorted(row.slot * 40 + row.shard for row in actual) == list(
        range(len(texts))
    )


def test_near_copies(spark, tiny_dir, texts):
    assert (
        to_multiset(queries.near_copies(spark, tiny_dir), "*")
        == test_jaccard_join.brute_force_components([*texts.items()], 4, 0.85)[0]
    )


def test_language_model_outperforms_baseline_on_held_out_texts(spark, tiny_dir, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }

    actual = [
        row
        for row in queries.language_model_scores(spark, tiny_dir).collect()
        if row.held_out
    ]

    assert {row.doc_id for row in actual} == held_out_ids
    assert actual[0].train_tokens == sum(
        len(words_of(texts[doc_id])) + 1 for doc_id in texts.keys() - held_out_ids
    )
    assert sum(row.score - row.base_score for row in actual) > 0.1 * sum(
        row.n_tokens for row in actual
    )


def test_repeated_passages(spark, tiny_dir, texts):
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in test_substring_dedup.brute_force(
            texts.items(), 50
        )
    ]

    assert to_multiset(queries.repeated_passages(spark, tiny_dir), "*") == Counter(
        expected
    )


def test_personal_data(spark, tiny_dir, texts):
    actual = queries.personal_data(spark, tiny_dir).collect()

    assert len(actual) == len(texts)
    for row in actual:
        spans = sorted(
            test_pii.find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in test_pii.REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode()) and set(
            serialized_spans
        ) <= set(row.spans.split(","))


def test_token_digests(spark, tiny_dir, texts, tiktoken_ids):
    token_ids_by_doc = {
        doc_id: np.array(tiktoken_ids(text), "<u4") for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(token_ids), sha256(token_ids), sha256(texts[doc_id].encode()))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]

    assert to_multiset(queries.token_digests(spark, tiny_dir), "*") == Counter(expected)


def test_exact_copies(spark, tiny_dir, texts):
    assert to_multiset(
        queries.exact_copies(spark, tiny_dir), "*"
    ) == test_exact_dedup.brute_force_dedup(texts.items())


def test_benchmark_contamination(spark, sample_dir):
    items, texts = (
        read_column_by_id(sample_dir, table_name, "text")
        for table_name in ("benchmark", "documents")
    )
    expected = [
        (doc_id, ",".join(str(item_id) for item_id in items if items[item_id] in text))
        for doc_id, text in texts.items()
    ]

    actual = to_multiset(
        queries.benchmark_contamination(spark, sample_dir).filter("contaminated"),
        "doc_id",
        "item_ids",
    )

    assert actual == Counter(row for row in expected if row[1])


def test_quality_scores_match_held_out_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")

    actual = queries.quality_scores(spark, sample_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97
