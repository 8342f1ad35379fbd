"""Suffix and LCP array construction for a single shard, and merging of sorted segments from multiple shards."""

import numpy as np

from ledgermark.llm.arrays import (
    differs_from_previous,
    sliding_uint64,
    offsets_to_segment_ids,
)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text`` (under 2 GiB), sorted by at least their first ``depth`` bytes.

    Uses prefix doubling as in Larsson and Sadakane (2007). Suffixes with the same prefix form a group, whose rank is
    its position in the array. Each round sorts only the unresolved groups, by the rank of the suffix that starts one
    prefix length later, which doubles the sorted prefix length.
    """
    size = len(text)
    positions = np.arange(size, dtype=np.int32)
    order, is_group_start = _sort_by_four_bytes(text)
    suffixes = order
    rank_by_suffix = np.empty(size, np.int32)
    prefix_length = 4
    while prefix_length < depth and len(positions):
        ranks = rank_by_suffix[suffixes] = np.maximum.accumulate(
            positions * is_group_start
        )
        is_unresolved = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_unresolved]
        suffixes = suffixes[is_unresolved]

        next_ranks = (
            rank_by_suffix[prefix_length:].take(suffixes, mode="clip")
            if prefix_length < size
            else suffixes.copy()
        )
        # Suffixes with no bytes beyond the prefix sort to the front of their group, shortest first.
        exhausted = np.flatnonzero(suffixes >= size - prefix_length)
        next_ranks[exhausted] = -1 - suffixes[exhausted]
        keys = (ranks[is_unresolved].astype(np.int64) << 32) + next_ranks
        key_order = np.argsort(keys, kind="stable")
        suffixes = order[positions] = suffixes[key_order]
        is_group_start = differs_from_previous(keys[key_order])
        prefix_length *= 2
    return order


def build_lcp_array(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) of each suffix in ``order`` and its predecessor, capped at ``limit``.

    As in Kasai et al. (2001), values are computed in text order, where most can be derived from the next one: if two
    suffixes start with the same byte and remain adjacent without it, their LCP is one more than that of their tails.
    Only the irreducible suffixes at the end of each such chain are compared directly, eight bytes at a time.
    """
    size = len(text)
    predecessors = np.empty(size, np.int32)
    predecessors[order] = np.append(size, order)[:size]
    is_reducible = np.zeros(size, bool)
    is_reducible[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )

    chain_ends = np.flatnonzero(~is_reducible)
    end_predecessors = predecessors[chain_ends]
    max_lengths = np.minimum(size - np.maximum(chain_ends, end_predecessors), limit)
    chunks = sliding_uint64(text)
    match_lengths = np.zeros(len(chain_ends), np.int64)
    active = np.arange(len(chain_ends))
    for byte_offset in range(0, limit, 8):
        diff_bits = (
            chunks[chain_ends[active] + byte_offset]
            ^ chunks[end_predecessors[active] + byte_offset]
        )
        match_lengths[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        active = active[(diff_bits == 0) & (max_lengths[active] > byte_offset + 8)]

    match_ends = np.repeat(
        chain_ends + np.minimum(match_lengths, max_lengths),
        np.diff(chain_ends, prepend=-1),
    )
    return np.minimum(match_ends[order] - order, limit)


def merge_sorted_runs(strings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that merge sorted runs of fixed-width byte strings.

    Runs are merged pairwise by binary-searching the left run for each string of the right run. Strings are prefixed
    with their pair index, so each round needs only one ``searchsorted`` call.
    """
    prefixed = np.empty(len(strings), [("pair", ">u4"), ("string", strings.dtype)])
    prefixed["string"] = strings
    keys = prefixed.view(f"S{prefixed.itemsize}")
    order = np.arange(len(strings))
    run_ids = offsets_to_segment_ids(offsets)
    while run_ids.any():
        left = np.flatnonzero(run_ids & 1 == 0)
        right = np.flatnonzero(run_ids & 1)
        prefixed["pair"] = run_ids = run_ids >> 1
        is_from_right = np.zeros(len(keys), bool)
        is_from_right[
            np.searchsorted(keys.take(left), keys.take(right), "right")
            + np.arange(len(right))
        ] = True
        merge_order = np.empty(len(keys), np.int64)
        merge_order[~is_from_right], merge_order[is_from_right] = left, right
        keys[:], order = keys.take(merge_order), order[merge_order]
    return order


def _sort_by_four_bytes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial suffix order and a mask of group starts. Each zero-padded short suffix is its own group."""
    keys = sliding_uint64(text)[: len(text)].byteswap()
    keys.view(np.int32)[::2] = np.arange(len(text), 0, -1, dtype=np.int32)
    keys.sort()
    lengths, prefixes = keys.view(np.int32).reshape(-1, 2).T
    is_group_start = differs_from_previous(prefixes)
    is_group_start[1:] |= lengths[:-1] < 4
    return len(text) - lengths, is_group_start
