"""Compact serialisation of suffix array segments for a shuffle.

Windows overlap, so they are not stored individually. A segment stores the runs of text that contain its windows,
and the suffix order of the window starts within those runs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgermark.llm.arrays import (
    differs_from_previous,
    mask_to_offsets,
    lengths_to_offsets,
    pack_binary_array,
    ranges,
    unpack_binary_array,
)

SEGMENT_SCHEMA = "bucket long, text binary, runs binary, doc_ids binary, order binary"


class Windows(NamedTuple):
    """The bytes, shard start positions and document ids of windows, in suffix order within each segment."""

    content: np.ndarray
    starts: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray


def encode_runs(values: np.ndarray) -> np.ndarray:
    """Encode ascending integers as one inclusive ``(first, last)`` row per run of consecutive values."""
    run_offsets = mask_to_offsets(
        differs_from_previous(values - np.arange(len(values)))
    )
    return np.column_stack([values[run_offsets[:-1]], values[run_offsets[1:] - 1]])


def pack_segments(
    data: np.ndarray,
    starts: np.ndarray,
    doc_ids: np.ndarray,
    buckets: np.ndarray,
    width: int,
) -> pa.Table:
    """Partition windows by bucket and serialise each bucket as one row. The windows must be in suffix order."""
    bucket_order = np.argsort(buckets, kind="stable")
    keys = buckets[bucket_order] << 32 | starts[bucket_order]
    segment_offsets = mask_to_offsets(differs_from_previous(keys >> 32))
    text_order = np.argsort(keys)
    order = np.empty(len(keys), np.int32)
    order[text_order] = np.arange(len(keys)) - np.repeat(
        segment_offsets[:-1], np.diff(segment_offsets)
    )

    runs = encode_runs(keys[text_order]).astype(np.int32)
    window_counts, text_offsets = _compute_run_layout(runs, width)
    window_offsets = lengths_to_offsets(window_counts)
    run_offsets = np.searchsorted(window_offsets, segment_offsets)
    # A run is stored as its first window, followed by the last byte of each subsequent window.
    text = np.empty(text_offsets[-1], np.uint8)
    is_tail = np.zeros(text_offsets[-1], bool)
    is_tail[ranges(text_offsets[:-1] + width, window_counts - 1)] = True
    text[~is_tail] = _sliding_windows(data, width)[runs[:, 0]].view(np.uint8)
    text[is_tail] = data[ranges(runs[:, 0] + width, window_counts - 1)]
    return pa.table(
        {
            "bucket": keys[segment_offsets[:-1]] >> 32,
            "text": pack_binary_array(text, text_offsets[run_offsets]),
            "runs": pack_binary_array(runs.ravel(), 2 * run_offsets),
            "doc_ids": pack_binary_array(
                doc_ids[bucket_order[text_order[window_offsets[:-1]]]], run_offsets
            ),
            "order": pack_binary_array(order, segment_offsets),
        }
    )


def unpack_segments(segments: pa.Table, width: int) -> Windows:
    """Deserialise the windows from rows produced by ``pack_segments``."""
    (text, _), (doc_ids, _) = unpack_binary_array(
        segments["text"], np.uint8
    ), unpack_binary_array(segments["doc_ids"], np.int64)
    runs = unpack_binary_array(segments["runs"], np.int32)[0].reshape(-1, 2)
    window_counts, text_offsets = _compute_run_layout(runs, width)
    order, offsets = unpack_binary_array(segments["order"], np.int32)
    order = order + np.repeat(offsets[:-1], np.diff(offsets))
    content = _sliding_windows(text, width)[
        ranges(text_offsets[:-1], window_counts)[order]
    ]
    return Windows(
        content,
        ranges(runs[:, 0], window_counts)[order],
        np.repeat(doc_ids, window_counts)[order],
        offsets,
    )


def _compute_run_layout(runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of windows in each run and the offsets of the runs in the packed text."""
    window_counts = runs[:, 1] - runs[:, 0] + 1
    return window_counts, lengths_to_offsets(window_counts + width - 1)


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=(1,))
