"""The BPE merge step: repeatedly merge the adjacent pair that forms the lowest-ranked token, leftmost first on ties."""

import heapq

import numpy as np
import pyarrow as pa

from ledgermark.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)

# Longer pieces are merged with a heap, as rescanning them after each merge would take quadratic time.
_SHORT_PIECE_BYTES = 64
_NO_TOKEN = np.iinfo(np.int32).max


class PairMerger:
    """Encodes byte pieces as token ids, packed as little-endian 32-bit integers. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_rules = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._joined = (
            np.array(merge_rules, np.int64).reshape(-1, 2).T.copy()
        )

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Map each piece to its packed token ids. Pieces must be non-empty."""
        short_pieces = [piece for piece in pieces if len(piece) <= _SHORT_PIECE_BYTES]
        encoded = {
            piece: self._merge_with_heap(piece)
            for piece in pieces
            if len(piece) > _SHORT_PIECE_BYTES
        }
        if short_pieces:
            encoded.update(
                zip(
                    short_pieces,
                    self._merge_in_step(short_pieces).to_numpy(zero_copy_only=False),
                    strict=True,
                )
            )
        return encoded

    def _merge_in_step(self, pieces: list[bytes]) -> pa.Array:
        """Encode all pieces in a vectorized loop that applies one merge per piece per iteration.

        The pieces share one array, each terminated by a sentinel, and are removed from it once fully merged.
        """
        data, offsets = unpack_binary_array(
            pa.array(pieces, pa.large_binary()), np.uint8
        )
        ids = np.insert(self._byte_ids[data], offsets[1:], _NO_TOKEN)
        piece_indices = np.arange(len(pieces))
        sizes = np.diff(offsets) + 1
        pair_ranks = self._join(ids, np.roll(ids, -1))
        finished = []
        while len(piece_indices):
            best_pairs = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), lengths_to_offsets(sizes)[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_TOKEN
            keep_mask = np.repeat(can_merge, sizes)
            finished.append(
                (piece_indices[~can_merge], sizes[~can_merge] - 1, ids[~keep_mask])
            )

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[pos], keep_mask[pos + 1] = pair_ranks[pos], False
            pair_ranks[pos - 1], pair_ranks[pos] = self._join(
                ids[pos - 1], ids[pos]
            ), self._join(ids[pos], ids[pos + 2])
            ids = ids[keep_mask]
            pair_ranks = pair_ranks[keep_mask]
            piece_indices = piece_indices[can_merge]
            sizes = sizes[can_merge] - 1
        piece_indices, sizes, ids = map(np.concatenate, zip(*finished, strict=True))
        return pack_binary_array(
            ids[ids != _NO_TOKEN].astype("<i4"), lengths_to_offsets(sizes)
        ).take(np.argsort(piece_indices))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id of each pair, or ``_NO_TOKEN`` if the pair has no merge rule."""
        pairs = pa.array(left << 32 | right).dictionary_encode()
        found, indices = lookup_sorted(self._pairs, pairs.dictionary.to_numpy())
        merged_ids = np.full(len(found), _NO_TOKEN)
        merged_ids[found] = self._joined[indices]
        return merged_ids.take(pairs.indices.to_numpy())

    def _merge_with_heap(self, piece: bytes) -> bytes:
        """Encode one piece using a min-heap and a linked list of byte offsets, skipping stale heap entries on pop."""
        ranks, size = self._ranks, len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int, middle: int, end: int) -> None:
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_pair(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_pair(prev_starts[start], start, end)
                if end < size:
                    push_pair(start, end, ends[end])
        return np.array(
            [ranks[piece[start:end]] for start, end in enumerate(ends) if end], "<i4"
        ).tobytes()
