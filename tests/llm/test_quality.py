"""Tests for the positive-unlabelled (PU) quality classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from ledgermark.llm.pu_learning import estimate_prior
from ledgermark.llm.quality import drop_low_quality, score_quality, train_quality_model
from ledgermark.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import CONFLICTING_COLUMNS, create_documents_df, generate_prose


def generate_web_text(doc_id):
    """Return synthetic prose, or one of three kinds of low-quality text for every fourth ID."""
    words = generate_prose(doc_id, 40 + doc_id % 200).split()
    low_quality_variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:9] for _ in range(15)),
    )
    return " ".join(words) if doc_id % 4 else low_quality_variants[doc_id % 3]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = create_documents_df(
        spark,
        [(doc_id, generate_web_text(doc_id)) for doc_id in range(1200)]
        + [(None, None)],
    )
    positives_df = create_documents_df(
        spark,
        [
            (doc_id, None)
            for doc_id in [1, 1, None, *range(700)]
            if doc_id is None or doc_id % 4
        ],
    )
    return train_quality_model(corpus_df, positives_df, sample_rows=800)


def test_estimates_class_prior_and_classifies_held_out_texts(spark, model):
    scores = score_quality(
        create_documents_df(
            spark, [(doc_id, generate_web_text(doc_id)) for doc_id in range(2000, 2400)]
        ),
        model,
    ).collect()

    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert (
        np.mean([(row.score >= 0.5) == bool(row.doc_id % 4) for row in scores]) > 0.98
    )


def test_scoring_and_filtering_agree_on_edge_cases(docs, rows, model):
    scores = [row.score for row in score_quality(docs, model).collect()]
    score_by_text = {text: score for (_, text), score in zip(rows, scores, strict=True)}

    assert (
        all(0 <= score <= 1 for score in scores)
        and score_by_text[None] == score_by_text[""]
    )
    expected = [
        (*row, *CONFLICTING_COLUMNS) for row in rows if score_by_text[row[1]] >= 0.5
    ]
    assert list(map(tuple, drop_low_quality(docs, model).collect())) == expected


def test_text_statistics_are_independent_of_batching(rows):
    texts = pa.array([text or "" for _, text in rows])

    unbatched_stats = [
        compute_text_statistics(texts[i : i + 1])[0] for i in range(len(texts))
    ]

    assert np.array_equal(compute_text_statistics(texts), unbatched_stats)


def test_prior_estimate_is_slightly_below_ratio_in_positive_only_bins():
    positive_counts = np.array([5, 4, 1, 0]) * 10**6
    negative_counts = np.array([0, 0, 3, 7]) * 10**6

    assert estimate_prior(
        positive_counts, 3 * positive_counts + 7 * negative_counts
    ) == pytest.approx(0.97 * 0.3, abs=1e-3)


def test_keeps_all_rows_when_trained_without_positives(docs, rows, no_docs):
    assert drop_low_quality(docs, train_quality_model(docs, no_docs)).count() == len(
        rows
    )
    assert score_quality(no_docs, train_quality_model(no_docs, docs)).collect() == []
