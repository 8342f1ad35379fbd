"""An index for fuzzy matching of benchmark items in texts, tolerating word substitutions, insertions and deletions."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ledgermark.llm.arrays import (
    GOLDEN_GAMMA,
    lookup_sorted,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from ledgermark.llm.cgk import WalkHashes, substring_edit_distance
from ledgermark.llm.texts import WHITE_SPACE, Words, make_translation_table, split_words

MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"

_STRIP_PUNCTUATION_TABLE = make_translation_table(
    WHITE_SPACE + string.punctuation.encode()
)
# Each item is split into windows of the largest width that does not exceed its word count.
_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50])
_PREFILTER_BITS = 23
_KEY_BATCH_SIZE = 1 << 20


class _WindowIndex(NamedTuple):
    """Inverted index for one window width. ``offsets`` delimits each key's (item, window start in item) entries."""

    hashes: WalkHashes
    edits: int
    keys: np.ndarray
    offsets: np.ndarray
    items: np.ndarray
    shifts: np.ndarray


class BenchmarkIndex:
    """Index over a table of ``item_id`` and ``text``. An ``n``-word item matches with up to ``n * edit_rate`` edits."""

    def __init__(self, items: pa.Table, edit_rate: float, recall: float):
        self._ids = items["item_id"].combine_chunks()
        self._words = _split_normalised_words(items["text"])
        self._sizes = np.diff(self._words.offsets)
        self._allowed = (self._sizes * edit_rate + 1e-9).astype(np.int64)
        self._known_pairs = np.zeros(1 << _PREFILTER_BITS, bool)
        self._known_pairs[_bigram_slots(self._words)] = True
        widths = np.where(
            self._sizes > 0,
            _WINDOW_WIDTHS[np.searchsorted(_WINDOW_WIDTHS, self._sizes, "right") - 1],
            0,
        )
        self._classes = [
            self._index(np.flatnonzero(widths == width), width, recall)
            for width in _WINDOW_WIDTHS.tolist()
            if width in widths
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, each with its minimum edit distance over all occurrences."""
        words = _split_normalised_words(texts)
        min_edits: dict[tuple[int, int], int] = {}
        for text, item, start, end in self._regions(words):
            pattern = self._words.hashes[
                self._words.offsets[item] : self._words.offsets[item + 1]
            ]
            edits = substring_edit_distance(
                pattern.tolist(), words.hashes[start:end].tolist()
            )
            if edits <= min_edits.get((text, item), self._allowed[item]):
                min_edits[text, item] = edits
        text_indices, items, edits = (
            np.array(sorted((*pair, min_edits[pair]) for pair in min_edits), np.int32)
            .reshape(-1, 3)
            .T
        )
        matches = pa.StructArray.from_arrays(
            [self._ids.take(items), edits], ["item_id", "edits"]
        )
        return to_list_array(
            matches, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    def _index(self, items: np.ndarray, width: int, recall: float) -> _WindowIndex:
        sizes = self._sizes[items]
        # Pigeonhole principle: one of an item's k non-overlapping windows contains at most 1/k of its edits.
        max_edits = int((self._allowed[items] // (sizes // width)).max())
        window_counts = -(-sizes // width)
        window_items = np.repeat(items, window_counts)
        shifts = np.minimum(
            ranges(np.zeros_like(window_counts), window_counts) * width,
            self._sizes[window_items] - width,
        )
        hashes = WalkHashes.for_recall(width, max_edits, recall)
        keys = hashes.keys(
            _window_word_hashes(
                self._words, self._words.offsets[window_items] + shifts, width
            )
        ).ravel()
        unique_keys, key_counts = np.unique(keys, return_counts=True)
        windows = np.argsort(keys) % len(window_items)
        return _WindowIndex(
            hashes,
            max_edits,
            unique_keys,
            lengths_to_offsets(key_counts),
            window_items[windows],
            shifts[windows],
        )

    def _collisions(self, words: Words) -> Iterator[np.ndarray]:
        """Yield batches of (text, item, estimated start word) rows for windows whose hash key is in the index."""
        cumulative_hits = np.zeros(len(words.hashes), np.int32)
        np.cumsum(self._known_pairs.take(_bigram_slots(words)), out=cumulative_hits[1:])
        for index in self._classes:
            width = index.hashes.width
            repetitions = index.hashes.coins.shape[1]
            # An edit changes at most two bigrams, so skip embedding windows with more unseen bigrams than that allows.
            bigram_hits = (
                cumulative_hits[width - 1 :]
                - cumulative_hits[: max(len(cumulative_hits) - width + 1, 0)]
            )
            candidates = np.flatnonzero(bigram_hits >= width - 1 - 2 * index.edits)
            for batch_start in range(
                0, len(candidates), batch_size := _KEY_BATCH_SIZE // repetitions
            ):
                starts = candidates[batch_start : batch_start + batch_size]
                keys = index.hashes.keys(
                    _window_word_hashes(words, starts, width)
                ).ravel()
                is_match, key_indices = lookup_sorted(index.keys, keys)
                counts = index.offsets[key_indices + 1] - index.offsets[key_indices]
                entries = ranges(index.offsets[key_indices], counts)
                starts = np.repeat(
                    starts[np.flatnonzero(is_match) % len(starts)], counts
                )
                text_indices = np.searchsorted(words.offsets, starts, "right") - 1
                yield _distinct_rows(
                    text_indices, index.items[entries], starts - index.shifts[entries]
                )

    def _regions(self, words: Words) -> list[list[int]]:
        """Return candidate regions as [text, item, start word, end word], merging overlapping regions."""
        regions: list[list[int]] = []
        for text, item, start in sorted(
            row for rows in self._collisions(words) for row in rows.tolist()
        ):
            margin = 2 * self._allowed[item]
            end = min(start + self._sizes[item] + margin, words.offsets[text + 1])
            start = max(start - margin, words.offsets[text])
            if regions and regions[-1][:2] == [text, item] and start <= regions[-1][3]:
                regions[-1][3] = end
            else:
                regions.append([text, item, start, end])
        return regions


def _split_normalised_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(pc.utf8_lower(texts), _STRIP_PUNCTUATION_TABLE)


def _bigram_slots(words: Words) -> np.ndarray:
    return (
        (words.hashes[:-1] * GOLDEN_GAMMA + words.hashes[1:]) >> (64 - _PREFILTER_BITS)
    ).view(np.int64)


def _window_word_hashes(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    return (sliding_window_view(words.hashes, width)[starts] >> 32).astype(
        np.uint32
    ) | 1


def _distinct_rows(*columns: np.ndarray) -> np.ndarray:
    rows = np.column_stack(columns)[np.lexsort(columns)]
    return rows[np.diff(rows, axis=0, prepend=-1).any(axis=1)]
