"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermark.llm.boosting import BoostedTrees
from ledgermark.llm.pii.detector import detect_pii, redact, train_detector
from ledgermark.llm.pii.examples import generate_synthetic_examples
from ledgermark.llm.pii.rules import find_strict_spans
from tests.llm.corpus import CONFLICTING_COLUMNS, create_documents_df

PII_FRAGMENTS = [
    *"aé@@..-+( )_1",
    "255",
    "256",
    "007",
    "1.2.3",
    "x.org",
    "4111111111111111",
    "+1 (555) 010-",
    "0000",
]


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(extract_digits("".join(map(str, weighted_digits)))) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector():
    return train_detector(generate_synthetic_examples())


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_strict_rules_match_reference_regexes(text):
    assert find_strict_spans(text) == find_reference_spans(text)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)

    trees = BoostedTrees.fit(features[:2000], labels[:2000])

    assert np.mean((trees.logits(features[2000:]) > 0) == labels[2000:]) > 0.9


def test_precision_and_recall_on_unseen_examples(detector):
    texts, ground_truth = zip(*generate_synthetic_examples(2000, seed=1), strict=True)
    predictions = detector.find(texts)
    precision_hits = [
        finding[:3] in true_spans
        for findings, true_spans in zip(predictions, ground_truth)
        for finding in findings
        if not finding.strict
    ]
    recall_hits = [
        span in [finding[:3] for finding in findings]
        for findings, true_spans in zip(predictions, ground_truth)
        for span in true_spans
    ]

    assert np.mean(precision_hits) > 0.95 and np.mean(recall_hits) > 0.95


@pytest.mark.parametrize(
    ("text", "personal"),
    [
        ("Write to jane [at] example [dot] org today", ["jane [at] example [dot] org"]),
        ("Her office is (212) 555-0187, after nine", ["(212) 555-0187"]),
        (
            "from 10.0.0.12 4111111111111111 was charged",
            ["10.0.0.12", "4111111111111111"],
        ),
        ("password=3f9a0c1b7d2e4f6a8b and so on", ["3f9a0c1b7d2e4f6a8b"]),
        ("phone: 2125550187", ["2125550187"]),
        ("invoice: 2125550187", []),
        (
            "commit 3f9a0c1b7d2e4f6a8b3f9a0c1b7d2e4f6a8b3f9a of 2021-06-14, version 2.0.",
            [],
        ),
        ("Note: nothing here, see the guide at example.org for 1 250 000 more", []),
    ],
)
def test_detection_uses_format_and_context(detector, text, personal):
    assert [
        text[finding.start : finding.end] for finding in detector.find([text])[0]
    ] == personal


def test_adversarial_input_runs_in_linear_time(detector):
    start_time = time.process_time()

    detector.find(
        [
            "a" * 300_000 + "@",
            "1" * 300_000 + ".1.1.1",
            "+1" + " " * 300_000,
            "a@" * 50_000,
        ]
    )

    assert time.process_time() - start_time < 10


def test_detects_strict_spans_and_redacts_edge_case_rows(spark, rows, detector):
    text = "😀 mail +12025550123@example.org or 192.0.2.1"
    docs = create_documents_df(
        spark,
        [(None, text), *(row for row in rows if not re.search("[0-9]", row[1] or ""))],
    )

    pii_row, *clean_rows = detect_pii(docs, detector).collect()
    redacted_row, *unchanged_rows = redact(docs, detector).collect()

    assert [span[:3] for span in pii_row.spans if span.strict] == [
        ("email", 7, 31),
        ("phone", 7, 19),
        ("ip", 35, 44),
    ]
    assert not any(row.spans for row in clean_rows)
    assert (
        redacted_row == (None, "😀 mail [EMAIL] or [IP]", *CONFLICTING_COLUMNS)
        and unchanged_rows == docs.collect()[1:]
    )


def test_empty_input(no_docs, detector):
    assert detect_pii(no_docs, detector).collect() == []
