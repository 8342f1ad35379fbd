"""Gradient-boosted decision trees for binary classification, trained on an in-memory sample."""

from typing import NamedTuple

import numpy as np

from ledgermark.llm.arrays import sigmoid

_NUM_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap layout: the root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    A row goes to the right child if its value for the node's split feature exceeds the node's threshold.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 50,
        depth: int = 5,
    ) -> "BoostedTrees":
        """Fit the ensemble. Each tree is grown level-wise from histograms and takes a Newton step on the log loss."""
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T, strict=True)
            ]
        )
        shape = num_trees, 1 << depth
        model = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        logits = np.zeros(len(labels))
        row_indices = np.arange(len(labels))
        for tree in range(num_trees):
            probabilities = sigmoid(logits)
            derivatives = probabilities - labels, probabilities * (1 - probabilities)
            node = np.zeros(len(labels), np.int64)
            for width in (1 << level for level in range(depth)):
                split_feature, split_bin = _find_best_splits(
                    bins, node, width, derivatives
                )
                model.columns[tree, width : 2 * width] = split_feature
                model.thresholds[tree, width : 2 * width] = bin_edges[
                    split_feature, split_bin
                ]
                node = 2 * node + (
                    bins[row_indices, split_feature[node]] > split_bin[node]
                )
            gradient, hessian = (
                np.bincount(node, derivative, shape[1]) for derivative in derivatives
            )
            model.leaves[tree] = -_LEARNING_RATE * gradient / (hessian + _L2_PENALTY)
            logits += model.leaves[tree, node]
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each row, traversing all trees at once."""
        tree_indices = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        node = np.ones((len(features), len(tree_indices)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                features, self.columns[tree_indices, node], axis=1
            )
            node = 2 * node + (values > self.thresholds[tree_indices, node])
        return self.leaves[tree_indices, node - num_leaves].sum(axis=1)


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that calibrate logits on held-out data (Platt scaling; Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.c_[logits, np.ones(len(logits))]
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, (probabilities - targets) @ design_matrix
        )
    return coefficients


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges at quantiles of a column's distinct values. The last is infinite and sends every row left."""
    return np.append(
        np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS - 1)), np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    width: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each of a level's ``width`` nodes."""
    num_features = bins.shape[1]
    histogram_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    gradient, hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(derivative, num_features),
            width * num_features * _NUM_BINS,
        )
        .reshape(width, num_features, _NUM_BINS)
        .cumsum(2)
        for derivative in derivatives
    )
    gain = gradient**2 / (hessian + _L2_PENALTY)
    gain += (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + _L2_PENALTY
    )
    return np.divmod(gain.reshape(width, -1).argmax(axis=1), _NUM_BINS)
