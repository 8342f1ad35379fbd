"""Positive-unlabelled (PU) learning: train a classifier without labelled negative examples."""

from typing import NamedTuple

import numpy as np

from ledgermark.llm.arrays import sigmoid

_NUM_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
# Features are proportions. Without a floor, standardization would let tiny changes in a near-constant one dominate.
_MIN_STDDEV = 0.02
# Use a wide confidence bound for the prior: the ranking model has seen the positives and slightly favours them.
_STANDARD_ERRORS = 3
# Overestimating the prior forces false positives, while slightly underestimating it is harmless.
_PRIOR_SHRINKAGE = 0.97


class LinearScorer(NamedTuple):
    """A logistic regression model: a row's log odds are the weighted sum of its features plus the bias."""

    weights: np.ndarray
    bias: float


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LinearScorer:
    """Minimise the non-negative risk estimator of Kiryo et al. (2017) under logistic loss, using Adam.

    ``prior`` is the fraction of positives among the unlabelled rows. An unbiased estimate of the negative-class risk
    is the loss on all unlabelled rows minus the contribution of the positives among them. If this estimate drops
    below zero, the model is overfitting, so that step performs gradient ascent on the estimate instead.
    """
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0) + _MIN_STDDEV
    positive, unlabelled = (
        np.c_[(features - mean) / std, np.ones(len(features))]
        for features in (positive, unlabelled)
    )
    weights, first_moment, second_moment = np.zeros((3, positive.shape[1]))
    # Regularize more when there are few positives, as a small sample is more likely to lack a benign feature by chance.
    weight_decay = _WEIGHT_DECAY + 1 / len(positive)
    for step in range(1, _NUM_STEPS + 1):
        positive_probs = sigmoid(positive @ weights)
        unlabelled_probs = sigmoid(unlabelled @ weights)
        negative_risk = _negative_class_loss(
            unlabelled @ weights
        ) - prior * _negative_class_loss(positive @ weights)
        gradient = unlabelled_probs @ unlabelled / len(
            unlabelled
        ) - prior * positive_probs @ positive / len(positive)
        if negative_risk < 0:
            gradient = -gradient
        else:
            gradient += prior * (positive_probs - 1) @ positive / len(positive)
        gradient[:-1] += weight_decay * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _NUM_STEPS)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return LinearScorer(
        weights[:-1] / std, float(weights[-1] - weights[:-1] / std @ mean)
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows from score histograms ordered highest bin first.

    Above a threshold that only positives reach, the ratio of the unlabelled tail fraction to the positive tail
    fraction equals the prior; lower thresholds overestimate it. Best-bin estimation (Garg et al., 2021) selects the
    ratio with the lowest upper confidence bound.
    """
    positive_tail = np.cumsum(positive_hist) / positive_hist.sum()
    unlabelled_tail = np.cumsum(unlabelled_hist) / unlabelled_hist.sum()
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = _STANDARD_ERRORS * (
        positive_hist.sum() ** -0.5 + unlabelled_hist.sum() ** -0.5
    )
    return _PRIOR_SHRINKAGE * min(
        float(
            (unlabelled_tail / positive_tail)[
                np.argmin((unlabelled_tail + margin) / positive_tail)
            ]
        ),
        1.0,
    )


def _negative_class_loss(logits: np.ndarray) -> float:
    return np.logaddexp(0, logits).mean()
