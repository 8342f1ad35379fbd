"""Locality-sensitive hashing (LSH) for edit distance, with an exact distance function to verify candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current symbol, then advances according to a random bit derived from the symbol and step. Two walks misaligned by an
edit quickly realign, so a small edit distance maps to a small Hamming distance and sampled bits are likely to match.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SAMPLED_STEPS = 4
_CALIBRATION_TRIALS = 500
_MAX_REPETITIONS = 1 << 13
# Number of random walks per vectorised batch.
_WALK_BATCH_SIZE = 1 << 15


class WalkHashes(NamedTuple):
    """Independent LSH functions (CGK embedding plus bit sampling) for windows of ``width`` symbols.

    Each array is indexed by step and repetition. ``coins`` holds the multipliers that derive each step's random bit,
    ``masks`` the bits to sample from the emitted symbol (usually none), and ``folds`` the multipliers that combine
    the sampled bits into a hash key.
    """

    width: int
    coins: np.ndarray
    masks: np.ndarray
    folds: np.ndarray

    @classmethod
    def draw(
        cls, width: int, repetitions: int, rng: np.random.Generator
    ) -> "WalkHashes":
        """Generate random hash functions that sample from the first ``2 * width`` steps, the expected walk length."""
        shape = 2 * width, repetitions
        is_sampled = rng.permuted(
            np.broadcast_to(np.arange(2 * width)[:, None] < _SAMPLED_STEPS, shape),
            axis=0,
        )
        coins, masks = rng.integers(1 << 32, size=(2, *shape), dtype=np.uint32)
        return cls(
            width,
            coins | 1,
            masks * is_sampled,
            rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1,
        )

    @classmethod
    def for_recall(
        cls, width: int, edits: int, recall: float, seed: int = 0
    ) -> "WalkHashes":
        """Generate just enough repetitions to reach ``recall`` on simulated windows with ``edits`` random edits."""
        rng = np.random.default_rng([seed, width])
        originals = rng.integers(
            1, 1 << 32, (_CALIBRATION_TRIALS, width), dtype=np.uint32
        )
        edited = np.array(
            [_apply_random_edits(window, edits, rng) for window in originals.tolist()],
            np.uint32,
        )
        repetitions = 64
        while repetitions <= _MAX_REPETITIONS:
            hashes = cls.draw(width, repetitions, rng)
            recall_curve = np.logical_or.accumulate(
                hashes.keys(originals) == hashes.keys(edited)
            ).mean(axis=1)
            if recall_curve[-1] >= recall:
                return cls(
                    width,
                    *(
                        table[:, : np.argmax(recall_curve >= recall) + 1]
                        for table in hashes[1:]
                    ),
                )
            repetitions *= 2
        raise ValueError(
            f"A recall of {recall} at {edits} edits in {width} words is out of reach"
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute a hash key per repetition and window. Each window is a row of non-zero 32-bit symbols."""
        repetitions = self.coins.shape[1]
        keys = np.repeat(self.folds[0][:, None], len(windows), axis=1)
        batch_size = _WALK_BATCH_SIZE // repetitions + 1
        for start in range(0, len(windows), batch_size):
            # Append a zero sentinel to each window. A walk never advances past it, so it pads the embedding.
            symbols = np.pad(
                windows[start : start + batch_size], ((0, 0), (0, 1))
            ).ravel()
            positions = np.tile(
                np.arange(0, len(symbols), self.width + 1), (repetitions, 1)
            )
            for coins, masks, folds in zip(
                self.coins, self.masks, self.folds, strict=True
            ):
                emitted = symbols.take(positions)
                sampled_reps = np.flatnonzero(masks)
                bits = emitted[sampled_reps] & masks[sampled_reps, None]
                keys[sampled_reps, start : start + batch_size] += (
                    bits * folds[sampled_reps, None]
                )
                emitted *= coins[:, None]
                positions += emitted >> 31
        return keys


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the dynamic programming matrix is stored as two
    bit vectors, marking the rows with a vertical delta of +1 and -1.
    """
    match_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_neg = match_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


def _apply_random_edits(
    window: list[int], edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions to a window.

    The result is truncated or padded with random symbols to its original length, as if taken from a longer text.
    """
    random_symbols = iter(rng.integers(1, 1 << 32, 2 * edits).tolist())
    edited = list(window)
    for position in sorted(rng.choice(len(window), edits, replace=False), reverse=True):
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        edited[position : position + num_removed] = [next(random_symbols)] * num_added
    return [*edited, *random_symbols][: len(window)]
