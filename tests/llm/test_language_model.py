"""Tests for the language model against exact token counts and on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from ledgermark.llm.language_model import score_texts, train_language_model
from ledgermark.llm.maxent import NUM_SYMBOLS, BRANCHING_FACTOR, MaxEnt
from tests.llm.corpus import create_documents_df, words_of


def tokenize(text):
    return [*words_of(text), None]


@pytest.mark.parametrize("lexicon_words", [1 << 22, 300])
def test_edge_case_counts_and_baseline_are_exact_for_any_broadcast_size(
    spark, docs, rows, lexicon_words
):
    counts = Counter(token for _, text in rows[::2] for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    expected = Counter()
    for doc_id, text in rows:
        train_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in train_counts
        )
        expected[
            doc_id,
            len(train_counts),
            sum(map(bool, train_counts)),
            round(base_score, 5),
        ] += 1

    model = train_language_model(
        create_documents_df(spark, rows[::2]), rounds=1, lexicon_words=lexicon_words
    )
    actual = score_texts(docs, model).collect()

    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    assert Counter((*row[:3], round(row.base_score, 5)) for row in actual) == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_learns_word_order(spark):
    def make_sequence(start, step):
        return " ".join(f"w{(start + step * i) % 50}" for i in range(200))

    model = train_language_model(
        create_documents_df(
            spark, [(start, make_sequence(start, 1)) for start in range(300)]
        ),
        rounds=2,
    )
    forward, backward = sorted(
        score_texts(
            create_documents_df(
                spark, [(0, make_sequence(7, 1)), (1, make_sequence(7, -1))]
            ),
            model,
        ).collect()
    )

    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 4 and backward.score < backward.base_score
    )


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    symbols = (rng.zipf(1.3, 20_000) % NUM_SYMBOLS).astype(np.int32)
    model = MaxEnt.from_frequencies(
        np.bincount(symbols, minlength=NUM_SYMBOLS) + 1, hash_bits=10
    )
    model.learn(
        model.feature_rows(
            symbols.astype(np.uint64), symbols, np.array([0, len(symbols)])
        ),
        symbols,
    )
    sequences = np.array(
        [[3, 1, 2, next_symbol] for next_symbol in range(NUM_SYMBOLS)], np.int32
    ).ravel()

    rows = model.feature_rows(
        sequences.astype(np.uint64), sequences, np.arange(NUM_SYMBOLS + 1) * 4
    )

    assert (
        10 ** model.scorer().log10_probabilities(rows, sequences)[3::4]
    ).sum() == pytest.approx(1, abs=1e-4)


def make_random_model(weight_std):
    model = MaxEnt.from_frequencies(np.arange(NUM_SYMBOLS) + 1, hash_bits=6)
    model.weights[:] = np.random.default_rng(0).normal(
        0, weight_std, model.weights.shape
    )
    return model


def reference_softmax(model, rows, symbol):
    exp_logits = np.exp(
        model.weights[rows].sum(axis=0, dtype=float)
        + model.prior[[BRANCHING_FACTOR, symbol // BRANCHING_FACTOR]]
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_scores_match_reference_two_level_softmax():
    model = make_random_model(1)
    symbols = np.random.default_rng(1).integers(NUM_SYMBOLS, size=1300, dtype=np.int32)
    rows = model.feature_rows(
        symbols.astype(np.uint64), symbols, np.array([0, len(symbols)])
    )
    expected = [
        reference_softmax(model, rows[..., i], symbol)[
            [0, 1], divmod(symbol, BRANCHING_FACTOR)
        ].prod()
        for i, symbol in enumerate(symbols)
    ]

    assert model.scorer().log10_probabilities(rows, symbols) == pytest.approx(
        np.log10(expected), abs=1e-5
    )


@pytest.mark.parametrize("spread", [1, 50])
def test_gradient_step_matches_reference_without_overflow(spread):
    model = make_random_model(spread)
    symbols = np.array([700], np.int32)
    rows = model.feature_rows(symbols.astype(np.uint64), symbols, np.array([0, 1]))
    gradient = (
        reference_softmax(model, rows[..., 0], 700)
        - np.eye(BRANCHING_FACTOR)[list(divmod(700, BRANCHING_FACTOR))]
    )
    expected = model.weights.copy()
    expected[rows[..., 0]] -= 0.5 / math.sqrt(2) * gradient

    model.learn(rows, symbols)

    np.testing.assert_allclose(model.weights, expected, atol=1e-4)
    assert np.isfinite(model.scorer().log10_probabilities(rows, symbols)).all()


def test_empty_training_and_scoring_input(spark, no_docs):
    model = train_language_model(no_docs, rounds=1)
    scored = score_texts(create_documents_df(spark, [(1, "two words")]), model).first()

    assert scored[:4] == (1, 3, 0, 0.0) and scored.score < 0
    assert score_texts(no_docs, model).collect() == []
