"""Hashed word n-gram (shingle) sets for a batch of texts."""

import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgermark.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from ledgermark.llm.texts import split_words


class ShingleSets(NamedTuple):
    """Deduplicated sets of sorted 64-bit shingle hashes, with a digest per set and a set index per text."""

    hashes: np.ndarray
    offsets: np.ndarray
    digests: list[bytes]
    set_of_text: np.ndarray


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. Shorter texts yield one shingle, or none without words."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(rolling_hashes[ranges(padded_offsets[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = differs_from_previous(hashes)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return _deduplicate_sets(
        hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
    )


def digest(values: np.ndarray) -> bytes:
    """Return the 128-bit BLAKE2b digest of an array."""
    return hashlib.blake2b(values, digest_size=16).digest()


def _deduplicate_sets(hashes: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    id_by_digest: dict[bytes, int] = {}
    digests = (digest(hashes[start:end]) for start, end in pairwise(offsets.tolist()))
    set_ids = np.array(
        [id_by_digest.setdefault(key, len(id_by_digest)) for key in digests], np.int64
    )
    _, first_indices = np.unique(set_ids, return_index=True)
    sizes = np.diff(offsets)[first_indices]
    return ShingleSets(
        hashes[ranges(offsets[first_indices], sizes)],
        lengths_to_offsets(sizes),
        list(id_by_digest),
        set_ids,
    )
