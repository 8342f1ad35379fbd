"""A maximum-entropy model of the next symbol, with hashed features and a class-factored softmax.

There are ``WAYS`` classes of ``WAYS`` symbols, and ``P(symbol) = P(class) * P(symbol | class)``, so a prediction
takes two small softmaxes in place of one over all symbols (Goodman, 2001). Each feature of the context selects one
row of weights for either softmax, by hashing and without a dictionary (Mikolov et al., 2011).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgermark.llm.arrays import GOLDEN_GAMMA, mix64

BRANCHING_FACTOR = 32
NUM_SYMBOLS = BRANCHING_FACTOR * BRANCHING_FACTOR

# The features of a context, as distances back from the predicted token: a bigram and a trigram of words, and skip
# features on the symbols of single words.
_WORD_FEATURES = ((1,), (1, 2))
_SYMBOL_FEATURES = (1, 2, 3)
_NUM_FEATURES = len(_WORD_FEATURES) + len(_SYMBOL_FEATURES)

_TRAIN_BATCH_TOKENS = 256
_LEARNING_RATE = np.float32(0.5)
_CLASS_STRIDE = 9973
# Tokens scored at once, so that the working arrays stay in the processor's cache.
_SCORE_BATCH_TOKENS = 512
# Odds stay well within single precision up to this logit.
_MAX_LOGIT = 60
# A row of weights as one opaque item, which numpy copies faster than its numbers.
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))


class Scorer(NamedTuple):
    """A ``MaxEnt`` with its logits exponentiated once, so that a prediction only multiplies."""

    factors: np.ndarray
    prior: np.ndarray

    def log10_probabilities(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Of each symbol, given its ``feature_rows``."""
        prior_rows, outcomes = _softmax_targets(symbols)
        chosen = np.empty((2, len(symbols)))
        for start in range(0, len(symbols), _SCORE_BATCH_TOKENS):
            step = slice(start, start + _SCORE_BATCH_TOKENS)
            odds = self.prior.take(prior_rows[:, step], axis=0)
            for used in rows[..., step].astype(np.intp):
                odds *= self.factors.take(used, axis=0)
            chosen[:, step] = odds.take(_flat_indices(outcomes[:, step]))
            chosen[:, step] /= np.einsum("stw->st", odds)
        np.maximum(chosen, np.finfo(np.float32).tiny, out=chosen)
        return np.log10(chosen[0] * chosen[1])


@dataclass
class MaxEnt:
    """The weights, one plus the updates of each of their rows, and fixed logits from the symbols' frequencies.

    ``prior`` has a row for the members of each class and a last one for the classes.
    """

    weights: np.ndarray
    updates: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_frequencies(cls, frequencies: np.ndarray, hash_bits: int) -> "MaxEnt":
        """The untrained model, which predicts each symbol by its share of these counts."""
        members = np.maximum(frequencies, 1e-9).reshape(
            BRANCHING_FACTOR, BRANCHING_FACTOR
        )
        masses = np.vstack([members, members.sum(axis=1)])
        prior = np.log(masses / masses.sum(axis=1, keepdims=True))
        rows = 2 * _NUM_FEATURES << hash_bits
        return cls(
            _allocate_aligned_weights(rows),
            np.ones(rows, np.float32),
            prior.astype(np.float32),
        )

    def __getstate__(self) -> tuple[np.ndarray, ...]:
        """Tasks get the model in half precision, and without the rows that were never updated."""
        return (
            self.weights[self.updates > 1].astype(np.float16),
            self.updates,
            self.prior,
        )

    def __setstate__(self, state: tuple[np.ndarray, ...]) -> None:
        learned, self.updates, self.prior = state
        self.weights = _allocate_aligned_weights(len(self.updates))
        self.weights[self.updates > 1] = learned

    def feature_rows(
        self, words: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """The rows of weights that predict each token, by feature, softmax and token. No context crosses texts."""
        place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))

        def back(values: np.ndarray, distance: int) -> np.ndarray:
            return np.roll(values, distance) * (place >= distance)

        contexts = [back(symbols + 1, distance) for distance in _SYMBOL_FEATURES]
        for distances in _WORD_FEATURES:
            combined = np.zeros(len(words), np.uint64)
            for distance in distances:
                combined = combined * GOLDEN_GAMMA + back(words, distance)
            contexts.append(mix64(combined) >> 40)

        rows = np.empty((_NUM_FEATURES, 2, len(words)), np.int32)
        for feature, context in enumerate(contexts):
            rows[feature] = context
        rows[:, 1] += symbols // BRANCHING_FACTOR * _CLASS_STRIDE
        share = len(self.weights) // (2 * _NUM_FEATURES)
        rows &= share - 1
        rows += np.arange(0, len(self.weights), share, dtype=np.int32).reshape(
            _NUM_FEATURES, 2, 1
        )
        return rows

    def scorer(self) -> Scorer:
        """The model as it stands, in the form that scores."""
        factors = _allocate_aligned_weights(len(self.weights))
        self.weights.clip(
            -_MAX_LOGIT / _NUM_FEATURES, _MAX_LOGIT / _NUM_FEATURES, out=factors
        )
        return Scorer(np.exp(factors, out=factors), np.exp(self.prior))

    def learn(self, rows: np.ndarray, symbols: np.ndarray) -> None:
        """One pass of stochastic gradient ascent in shuffled minibatches; a row's steps shrink as they add up.

        Where tokens of one minibatch use the same row, the last update stands, as in lock-free SGD. That samples the
        gradients of very common features, and keeps their steps stable.
        """
        order = np.random.default_rng(0).permutation(len(symbols))
        rows, (prior_rows, outcomes) = rows.take(order, axis=-1), _softmax_targets(
            symbols[order]
        )
        for start in range(0, len(symbols), _TRAIN_BATCH_TOKENS):
            step = slice(start, start + _TRAIN_BATCH_TOKENS)
            used = rows[..., step].astype(np.intp)
            active = self.weights.take(used, axis=0)
            odds = self.prior.take(prior_rows[:, step], axis=0)
            for logits in active:
                odds += logits
            if odds.max() > _MAX_LOGIT:
                odds -= odds.max(axis=-1, keepdims=True)
            totals = np.einsum("stw->st", np.exp(odds, out=odds))
            # This leaves the gradient times the total, which is cheaper to divide out of the rates.
            odds.reshape(-1)[_flat_indices(outcomes[:, step])] -= totals
            updates = self.updates[used] = self.updates.take(used) + 1
            rates = _LEARNING_RATE / (np.sqrt(updates) * totals)
            change = rates.repeat(BRANCHING_FACTOR).reshape(active.shape)
            change *= odds
            active -= change
            self.weights.view(_ROW_DTYPE).put(used, active.view(_ROW_DTYPE))


def _allocate_aligned_weights(rows: int) -> np.ndarray:
    """Zeros, aligned so that fetching a row touches as few cache lines as it can."""
    memory = np.zeros((rows + 1) * _ROW_DTYPE.itemsize, np.uint8)
    start = -memory.ctypes.data % _ROW_DTYPE.itemsize
    return (
        memory[start : start + rows * _ROW_DTYPE.itemsize]
        .view(np.float32)
        .reshape(rows, BRANCHING_FACTOR)
    )


def _softmax_targets(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By softmax and token: the row of the prior that it starts from, and the class or member that came true."""
    classes = symbols // BRANCHING_FACTOR
    return np.stack([np.full_like(classes, BRANCHING_FACTOR), classes]), np.stack(
        [classes, symbols - classes * BRANCHING_FACTOR]
    )


def _flat_indices(outcomes: np.ndarray) -> np.ndarray:
    """Where these outcomes lie in the flattened odds of their softmaxes."""
    return (
        np.arange(0, outcomes.size * BRANCHING_FACTOR, BRANCHING_FACTOR).reshape(
            outcomes.shape
        )
        + outcomes
    )
