"""A trie of ordered sets for batched Jaccard similarity search.

Each set is a bitset with one bit per token in the global order, and each trie level consumes 64 bits. Sets with a
common prefix share a path, so a probe's overlap with that path is computed once for all of them, with one AND and
one popcount per level.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ledgermark.llm.arrays import (
    differs_from_previous,
    mask_to_offsets,
    offsets_to_segment_ids,
    ranges,
)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether ``overlap / (size_sum - overlap)`` meets the threshold, using exact integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def to_bitsets(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode sets of distinct tokens as bitsets, with one row of 64-bit words per set.

    A token that occurs in only one set cannot contribute to an overlap, so it is not assigned a bit.
    """
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    has_bit = is_shared[inverse]
    bit_indices = (np.cumsum(is_shared) - 1)[inverse[has_bit]]
    rows = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    word_indices = offsets_to_segment_ids(offsets)[has_bit] * rows.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(
        rows.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return rows


class _Level(NamedTuple):
    """The nodes at one trie depth. ``children`` holds their offsets by parent; other fields have an entry per node."""

    children: np.ndarray
    edge: np.ndarray
    most_remaining: np.ndarray
    least_size: np.ndarray


class PrefixTree:
    """A trie over one or more rows from ``to_bitsets``. ``sizes`` includes tokens that were not assigned a bit."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray):
        self._order = np.lexsort(rows.T[::-1])
        rows = rows[self._order]
        self._sizes = sizes[self._order]
        self._levels = []
        is_node_start = np.zeros(len(rows), bool)
        parent_offsets = np.array([0, len(rows)])
        for words, remaining_bits in zip(rows.T, _suffix_bitmasks(rows), strict=True):
            is_node_start |= differs_from_previous(words)
            node_offsets = mask_to_offsets(is_node_start)
            node_starts = node_offsets[:-1]
            bounds = np.maximum.reduceat(
                remaining_bits, node_starts
            ), np.minimum.reduceat(self._sizes, node_starts)
            self._levels.append(
                _Level(
                    np.searchsorted(node_offsets, parent_offsets),
                    words[node_starts],
                    *bounds,
                )
            )
            parent_offsets = node_offsets
        self._leaves = parent_offsets

    def search(
        self, rows: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and stored set index of every pair that meets the Jaccard threshold.

        A subtree is pruned as soon as even its smallest set, matching on all remaining tokens, would miss the
        threshold.
        """
        probes = np.arange(len(rows))
        nodes = overlap = np.zeros(len(rows), np.int64)
        for level, words, remaining_bits in zip(
            self._levels, rows.T, _suffix_bitmasks(rows), strict=True
        ):
            nodes, probes, overlap = _expand_children(
                level.children, nodes, probes, overlap
            )
            overlap = overlap + np.bitwise_count(words[probes] & level.edge[nodes])
            max_overlap = overlap + np.minimum(
                remaining_bits[probes], level.most_remaining[nodes]
            )
            can_match = meets_jaccard_threshold(
                max_overlap, sizes[probes] + level.least_size[nodes], threshold
            )
            nodes = nodes[can_match]
            probes = probes[can_match]
            overlap = overlap[can_match]
        candidates, probes, overlap = _expand_children(
            self._leaves, nodes, probes, overlap
        )
        is_match = meets_jaccard_threshold(
            overlap, sizes[probes] + self._sizes[candidates], threshold
        )
        return probes[is_match], self._order[candidates[is_match]]


def _suffix_bitmasks(rows: np.ndarray) -> np.ndarray:
    """For each level and row, count the set bits in all deeper levels."""
    cumulative_counts = np.cumsum(np.bitwise_count(rows.T), axis=0, dtype=np.int32)
    return cumulative_counts[-1] - cumulative_counts


def _expand_children(
    child_offsets: np.ndarray, nodes: np.ndarray, *payloads: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Replace each node with its children, repeating its payload values for each child."""
    if child_offsets[-1] == len(child_offsets) - 1:
        return nodes, *payloads
    counts = child_offsets[nodes + 1] - child_offsets[nodes]
    return ranges(child_offsets[nodes], counts), *(
        np.repeat(values, counts) for values in payloads
    )
