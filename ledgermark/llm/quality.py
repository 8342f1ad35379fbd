"""Document quality classifier trained with positive-unlabelled (PU) learning.

The only features are the document-level statistics from ``compute_text_statistics``. An initial model ranks the
corpus, the class prior is estimated from that ranking, and the final model is fitted with this prior
(see ``pu_learning``).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
)

from ledgermark.llm.arrays import to_list_array
from ledgermark.llm.pu_learning import LinearScorer, estimate_prior, minimise_risk
from ledgermark.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from ledgermark.llm.texts import select_id_and_text, apply_text_udf
from ledgermark.llm.verdicts import row_key
from ledgermark.sources.scratch import staged

SAMPLE_ROWS = 50_000
_INITIAL_PRIOR = 0.5
# Logit histogram settings: bins per unit, and the absolute value at which logits are clipped.
_BINS_PER_LOGIT, _LARGEST_LOGIT = 100, 40


class QualityModel(NamedTuple):
    """A trained classifier and its class prior, the estimated fraction of good documents in the training corpus."""

    scorer: LinearScorer
    prior: float


def train_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train a classifier with the documents in ``trusted_ids`` as positives and all documents as the unlabelled set.

    The weights are fitted on a hash-based sample of at most ``sample_rows`` rows from each set. The prior is
    estimated from all documents. ``trusted_ids`` is deduplicated on ``doc_id``, and null ids never match. If there
    are no positives, the model scores every text 0.5.
    """
    trusted_df = trusted_ids.select(
        col("doc_id").cast("long"), lit(True).alias("trusted")
    ).distinct()
    features_df = select_id_and_text(docs).select(
        "doc_id", row_key().alias("row_key"), _statistics_column().alias("statistics")
    )
    with staged(features_df.join(trusted_df, "doc_id", "left")) as rows:
        num_positives, num_rows = rows.agg(count("trusted"), count("*")).first()
        if not num_positives:
            return QualityModel(
                LinearScorer(np.zeros(len(STATISTIC_NAMES)), 0.0), _INITIAL_PRIOR
            )
        samples = _sample_statistics(
            rows.filter("trusted"), num_positives, sample_rows
        ), _sample_statistics(rows, num_rows, sample_rows)

        logit = _logit_column(
            col("statistics"), minimise_risk(*samples, _INITIAL_PRIOR)
        )
        clipped_logit = greatest(
            least(logit, lit(_LARGEST_LOGIT)), lit(-_LARGEST_LOGIT)
        )
        histogram = (
            rows.groupBy(floor(clipped_logit * _BINS_PER_LOGIT))
            .agg(count("trusted"), count("*"))
            .collect()
        )
    prior = estimate_prior(*np.array(sorted(histogram, reverse=True)).T[1:])
    return QualityModel(minimise_risk(*samples, prior), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is of good quality.

    Null text is treated as empty. Null and duplicate ids are preserved, other columns are ignored, and empty input
    produces empty output. Requires no shuffle.
    """
    features_df = select_id_and_text(docs).select(
        "doc_id", _statistics_column().alias("statistics")
    )
    return features_df.select("doc_id", _score_column(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    features_df = docs.select(
        struct("*").alias("row"), _statistics_column().alias("statistics")
    )
    return features_df.filter(_score_column(model) >= min_score).select("row.*")


def _statistics_column() -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
        )

    return apply_text_udf(extract_features, "array<float>")


def _logit_column(statistics: Column, scorer: LinearScorer) -> Column:
    return sum(
        (statistics[i] * weight for i, weight in enumerate(scorer.weights.tolist())),
        lit(scorer.bias),
    )


def _score_column(model: QualityModel) -> Column:
    return 1 / (1 + exp(-_logit_column(col("statistics"), model.scorer)))


def _sample_statistics(rows: DataFrame, num_rows: int, max_rows: int) -> np.ndarray:
    """Collect the statistics of at most ``max_rows`` rows, sampled deterministically regardless of partitioning."""
    sample_key = pmod("row_key", lit(num_rows))
    sample = (
        rows.filter(sample_key < max_rows)
        .orderBy(sample_key, "row_key")
        .limit(max_rows)
        .select("statistics")
        .toArrow()
    )
    return (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
        .astype(np.float64)
    )
