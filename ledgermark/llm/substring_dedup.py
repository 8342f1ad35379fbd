"""Exact substring deduplication across documents using suffix arrays.

A *window* is a substring of the minimum match length within one document. It is a *duplicate* if it also occurs in
a document with a smaller id.

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Build a suffix array of the remaining windows in each shard. Group equal windows by longest common prefix, and
   mark those outside the group's earliest document as duplicates.
3. Partition the unmarked windows whose anchor also occurs in other shards into buckets, in suffix order and
   deduplicated per shard. Each bucket merges the shards' segments by binary search and sends the duplicates back.
4. Remove the bytes covered by duplicate windows in each shard.

Hashes are used only to prune and partition windows. Equality is always checked on the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgermark.llm.anchors import find_anchors
from ledgermark.llm.arrays import (
    differs_from_previous,
    sliding_uint64,
    to_list_array,
    mix64,
    mask_to_offsets,
    lengths_to_offsets,
    pack_binary_array,
    ranges,
    segment_sums,
    unpack_binary_array,
)
from ledgermark.llm.stretches import (
    SEGMENT_SCHEMA,
    encode_runs,
    pack_segments,
    unpack_segments,
)
from ledgermark.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from ledgermark.llm.text_shards import SHARD_BYTES, KeyCounter, TextShards

# Windows are partitioned by anchor, since those with the same anchor share most of their text. To avoid skew,
# windows of an anchor that occurs more often than this are spread across all buckets instead.
_HOT_ANCHOR_THRESHOLD = 4096
_NULL_ID = np.iinfo(np.int64).max

# Per-shard results. ``repeated`` holds the starts of duplicate windows. ``echoes`` holds (later start, first start)
# pairs for windows that recur within a document; the later occurrence inherits the first one's duplicate status.
_DUPLICATES_SCHEMA = "shard long, repeated binary, echoes binary"
_SHARD_OUTPUT_SCHEMA = f"{_DUPLICATES_SCHEMA}, {SEGMENT_SCHEMA}"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes that also occur in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans as byte ``start`` and exclusive ``end``)
    and the ``kept`` bytes, which may be split mid-character. Matches are computed on the original input and never
    cross document boundaries. Null text is treated as empty. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Other columns are ignored, and empty input produces empty output.

    A task needs memory of up to 100 times ``shard_bytes``, or the longest text if that is larger. The result does
    not depend on ``shard_bytes``.
    """
    if min_bytes < 8:
        raise ValueError("Passages must have at least 8 bytes")
    shards = TextShards(docs, shard_bytes)
    counts_df, counter = shards.count_keys(
        lambda shard: find_anchors(
            *unpack_binary_array(shard["text"], np.uint8), min_bytes
        ).hashes
    )
    # Size the bucket count for the worst case, in which every window in the corpus has to be merged.
    buckets = max(shards.tasks, 2 * shards.total_bytes // shard_bytes)
    duplicates_df = (
        shards.map_with(
            counts_df,
            partial(_sort_shard, counter=counter, width=min_bytes, buckets=buckets),
            _SHARD_OUTPUT_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda segments: _merge_bucket(segments, min_bytes), _DUPLICATES_SCHEMA
        )
    )
    return shards.map_with(
        duplicates_df,
        lambda _, shard, duplicates: _remove_duplicate_spans(
            shard, duplicates, min_bytes
        ),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _sort_shard(
    shard: int,
    docs: pa.Table,
    counts: pa.Table,
    counter: KeyCounter,
    width: int,
    buckets: int,
) -> pa.Table:
    """Return one row with the shard's local duplicates, plus one suffix array segment per destination bucket."""
    data, offsets = unpack_binary_array(docs["text"], np.uint8)
    starts, anchors, is_hot, is_cross_shard = _find_candidate_windows(
        data, offsets, counts, counter, width
    )
    order, group_offsets = _group_windows(data, starts, width)
    starts = starts[order]
    byte_to_doc = np.repeat(np.arange(len(docs), dtype=np.int32), np.diff(offsets))
    doc_ids = docs["doc_id"].fill_null(_NULL_ID).to_numpy()[byte_to_doc[starts]]

    # Documents are sorted by id, so a group's smallest start is in its earliest document.
    first_start = np.repeat(
        np.minimum.reduceat(starts, group_offsets[:-1]), np.diff(group_offsets)
    )
    is_duplicate = _is_after_first_doc(doc_ids, group_offsets)
    is_unresolved = is_cross_shard[order] & ~is_duplicate
    is_self_repeat = is_unresolved & (starts != first_start)
    to_merge = np.flatnonzero(is_unresolved & (starts == first_start))
    local_results = {
        "shard": [shard],
        "repeated": [encode_runs(np.sort(starts[is_duplicate])).tobytes()],
        "echoes": [
            np.column_stack(
                [starts[is_self_repeat], first_start[is_self_repeat]]
            ).tobytes()
        ],
        "bucket": [shard % buckets],
    }

    partition_keys = anchors[order[to_merge]]
    hot_indices = np.flatnonzero(is_hot[order[to_merge]])
    chunks = sliding_uint64(data)
    for byte_offset in (*range(0, width - 8, 8), width - 8):
        partition_keys[hot_indices] = mix64(
            partition_keys[hot_indices]
            + chunks[starts[to_merge[hot_indices]] + byte_offset]
        )
    segments = pack_segments(
        data,
        starts[to_merge],
        doc_ids[to_merge],
        (partition_keys % buckets).astype(np.int64),
        width,
    )
    tagged_segments = segments.append_column(
        "shard", pa.array(np.full(len(segments), shard))
    )
    return pa.concat_tables(
        [pa.table(local_results), tagged_segments], promote_options="default"
    )


def _find_candidate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    counts: pa.Table,
    counter: KeyCounter,
    width: int,
) -> tuple[np.ndarray, ...]:
    """Return the starts, anchor hashes, hot-key flags and cross-shard flags of windows whose anchor is not unique."""
    anchors = find_anchors(data, offsets, width)
    local_counts, global_counts = counter.read(anchors.hashes, counts)
    is_candidate = global_counts > 1
    is_hot = global_counts > _HOT_ANCHOR_THRESHOLD
    starts = anchors.window_starts[np.repeat(is_candidate, anchors.windows)].astype(
        np.int32
    )
    anchor_columns = anchors.hashes, is_hot, is_hot | (global_counts > local_counts)
    return starts, *(
        np.repeat(column[is_candidate], anchors.windows[is_candidate])
        for column in anchor_columns
    )


def _group_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the windows at ascending ``starts``, and the offsets of equal-window groups in it."""
    is_covered = _coverage_mask(encode_runs(starts), width, len(data))
    text = data[is_covered]
    start_to_window = np.full(len(data), -1, np.int32)
    start_to_window[starts] = np.arange(len(starts))
    suffixes = build_suffix_array(text, width)
    group_ids = np.cumsum(
        build_lcp_array(text, suffixes, width) < width, dtype=np.int32
    )
    window_ids = start_to_window[is_covered][suffixes]
    return window_ids[window_ids >= 0], mask_to_offsets(
        differs_from_previous(group_ids[window_ids >= 0])
    )


def _merge_bucket(rows: pa.Table, width: int) -> pa.Table:
    """Find windows that also occur in an earlier document in another shard. Shard-local results pass through."""
    segments = rows.filter(pc.is_valid(rows["text"]))
    windows, starts, doc_ids, offsets = unpack_segments(segments, width)
    order = merge_sorted_runs(windows, offsets)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = _is_after_first_doc(
        doc_ids[order], mask_to_offsets(differs_from_previous(windows.take(order)))
    )

    duplicate_counts = segment_sums(is_duplicate, offsets)
    runs = encode_runs(
        np.sort(
            np.repeat(segments["shard"].to_numpy(), duplicate_counts) << 32
            | starts[is_duplicate]
        )
    )
    shard_offsets = mask_to_offsets(differs_from_previous(runs[:, 0] >> 32))
    duplicates = {
        "shard": runs[shard_offsets[:-1], 0] >> 32,
        "repeated": pack_binary_array(runs.astype(np.int32).ravel(), 2 * shard_offsets),
    }
    local_results = rows.filter(pc.is_null(rows["text"])).select(
        ["shard", "repeated", "echoes"]
    )
    return pa.concat_tables(
        [local_results, pa.table(duplicates)], promote_options="default"
    )


def _remove_duplicate_spans(
    docs: pa.Table, duplicates: pa.Table, width: int
) -> pa.Table:
    data, offsets = unpack_binary_array(docs["text"], np.uint8)
    is_duplicate = _coverage_mask(
        unpack_binary_array(duplicates["repeated"], np.int32)[0].reshape(-1, 2),
        1,
        len(data),
    )
    repeat_starts, first_starts = (
        unpack_binary_array(duplicates["echoes"], np.int32)[0].reshape(-1, 2).T
    )
    is_duplicate[repeat_starts] = is_duplicate[first_starts]
    is_removed = _coverage_mask(
        encode_runs(np.flatnonzero(is_duplicate)), width, len(data)
    )

    # Pad the mask after each document so that spans do not merge across document boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    span_bounds = np.flatnonzero(
        np.diff(np.insert(is_removed, offsets, False))
    ).reshape(-1, 2)
    span_offsets = np.searchsorted(span_bounds[:, 0], padded_offsets)
    starts, ends = span_bounds.T - np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    kept_lengths = np.diff(offsets) - segment_sums(ends - starts, span_offsets)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept": pack_binary_array(
                data[~is_removed], lengths_to_offsets(kept_lengths)
            ),
        }
    )


def _is_after_first_doc(doc_ids: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )


def _coverage_mask(runs: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of the bytes covered by any window that starts within one of ``runs``."""
    mask = np.zeros(size, bool)
    mask[ranges(runs[:, 0], runs[:, 1] - runs[:, 0] + width)] = True
    return mask
