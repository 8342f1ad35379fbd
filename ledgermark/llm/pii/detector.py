"""Train the PII detector and apply it to a corpus without a shuffle."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_type

from ledgermark.llm.arrays import sigmoid
from ledgermark.llm.boosting import BoostedTrees, fit_calibration
from ledgermark.llm.pii.candidates import extract_features, generate_candidates
from ledgermark.llm.pii.rules import PII_TYPES, Span, find_strict_spans
from ledgermark.llm.texts import select_id_and_text, apply_text_udf

_CANDIDATE_BATCH_SIZE = 4096
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
            "strict": pa.bool_(),
        }
    )
)


class Finding(NamedTuple):
    """A span to redact. A ``strict`` finding was matched by a rule and has probability 1."""

    kind: str
    start: int
    end: int
    probability: float
    strict: bool


class Detector(NamedTuple):
    """A boosted-tree candidate classifier, its calibration coefficients, and a probability threshold per PII type."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then PII type."""
        accepted: list[list[Finding]] = [[] for _ in texts]
        for text_index, span, probability in self._judge(texts):
            if probability >= self.thresholds[span.kind]:
                accepted[text_index].append(Finding(*span, probability, False))
        return [
            _select_findings(text, candidates)
            for text, candidates in zip(texts, accepted, strict=True)
        ]

    def _judge(self, texts: Sequence[str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (text_index, span)
            for text_index, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [
                    extract_features(texts[text_index], span)
                    for text_index, span in batch
                ],
                np.float64,
            )
            probabilities = sigmoid(
                np.polyval(self.calibration, self.trees.logits(features))
            )
            yield from zip(
                *zip(*batch, strict=True), probabilities.tolist(), strict=True
            )


def train_detector(
    examples: Iterable[tuple[str, Sequence[Span]]],
    target_precision: float = 0.95,
    max_examples: int = 50_000,
) -> Detector:
    """Train on the first ``max_examples`` labelled texts, e.g. from ``examples.generate_synthetic_examples()``.

    Every third text is held out to calibrate the probabilities and tune the thresholds. Each PII type gets the
    lowest threshold, starting from 0.5, at which precision reaches ``target_precision``.
    """
    candidates = [
        (
            extract_features(text, span),
            span in true_spans,
            span.kind,
            text_index % 3 == 2,
        )
        for text_index, (text, true_spans) in enumerate(islice(examples, max_examples))
        for span in generate_candidates(text)
    ]
    if len({(label, is_holdout) for _, label, _, is_holdout in candidates}) < 4:
        raise ValueError(
            "There are too few examples of true and false candidates to learn from"
        )
    features, labels, kinds, is_holdout = map(np.array, zip(*candidates, strict=True))
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])

    logits, labels, kinds = (
        trees.logits(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_calibration(logits, labels)
    probabilities = sigmoid(np.polyval(calibration, logits))
    thresholds = {
        kind: _find_threshold(
            probabilities[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in PII_TYPES
    }
    return Detector(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row: an array of ``Finding`` with end-exclusive code point offsets.

    All strict spans are included, even if different PII types overlap. Accepted candidates are added in descending
    order of probability, unless they overlap a previously added candidate or are fully covered by strict spans.
    Null or empty text yields no spans. Null and duplicate ids are passed through, other columns are ignored, and
    empty input produces empty output.
    """
    spans = apply_text_udf(
        lambda texts: pa.array(detector.find(texts.to_pylist()), _SPANS_TYPE),
        from_arrow_type(_SPANS_TYPE),
    )
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as ``[EMAIL]``. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        return pa.array(
            map(_mask_spans, raw_texts, detector.find(raw_texts)), pa.string()
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), apply_text_udf(redact_batch, "string"))
    )


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 100, endpoint=False).tolist():
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= target_precision * len(accepted_labels):
            return threshold
    return 1.0


def _select_findings(text: str, candidates: list[Finding]) -> list[Finding]:
    findings = [Finding(*span, 1.0, True) for span in find_strict_spans(text)]
    if candidates:
        strict_mask, selected_mask = np.zeros((2, len(text)), bool)
        for finding in findings:
            strict_mask[finding.start : finding.end] = True
        for candidate in sorted(
            candidates, key=lambda f: (-f.probability, f.start - f.end)
        ):
            span_slice = slice(candidate.start, candidate.end)
            if not (strict_mask[span_slice].all() or selected_mask[span_slice].any()):
                selected_mask[span_slice] = True
                findings.append(candidate)
    return sorted(findings, key=lambda f: (f.start, PII_TYPES.index(f.kind), f.end))


def _mask_spans(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
