"""Anchor selection: pick a substring of each sliding window based only on the window's content.

Identical windows have identical anchors, and adjacent windows usually share one. Counting the much smaller set of
anchors therefore rules out most windows as duplicates, with no false negatives (winnowing; Schleimer et al., 2003).
"""

from typing import NamedTuple

import numpy as np

from ledgermark.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    sliding_uint64,
    mix64,
    mask_to_offsets,
    ranges,
)

# Positions per block, small enough for the working arrays to fit in the CPU cache.
_STRIDE = 1 << 14


class Anchors(NamedTuple):
    """Window start positions, plus each anchor's hash and the number of consecutive windows that share it."""

    window_starts: np.ndarray
    hashes: np.ndarray
    windows: np.ndarray


def find_anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> Anchors:
    """Find the anchors of all ``width``-byte windows that lie within a single text. ``width`` must be at least 8."""
    anchor_bytes = max(1, width // 12) * 8
    window_starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    chunks = sliding_uint64(data)
    minimizers = _find_minimizers(chunks, width - anchor_bytes + 1)[window_starts]
    run_offsets = mask_to_offsets(differs_from_previous(minimizers))
    anchor_starts = minimizers[run_offsets[:-1]]
    hashes = np.zeros(len(anchor_starts), np.uint64)
    for byte_offset in range(0, anchor_bytes, 8):
        hashes = mix64(hashes + chunks[anchor_starts + byte_offset])
    return Anchors(window_starts, hashes, np.diff(run_offsets))


def _find_minimizers(chunks: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the lowest-hashing 8-byte chunk in each sliding window, taking the leftmost on ties."""
    minimizers = np.empty(len(chunks), np.int32)
    for start in range(0, len(chunks), _STRIDE):
        # Compute a sliding minimum by doubling the span. Each hash stores its position in the low 32 bits.
        min_hashes = chunks[start : start + _STRIDE + window_size - 1] * GOLDEN_GAMMA
        min_hashes.view(np.int32)[::2] = np.arange(
            start, start + len(min_hashes), dtype=np.int32
        )
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        minimizers[start : start + len(min_hashes)] = min_hashes.view(np.int32)[::2]
    return minimizers
