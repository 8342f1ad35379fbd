"""Utilities for passing text to NumPy in size-bounded batches and tokenizing it into hashed words."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

from ledgermark.llm.arrays import (
    differs_from_previous,
    sliding_uint64,
    mix64,
    mask_to_offsets,
    lengths_to_offsets,
    unpack_binary_array,
)

# Bytes of text per NumPy call. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20
# Fixed per-row overhead, so that a batch of empty texts is also bounded.
ROW_BYTES = 64

# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def valid_utf8_text(text_col: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for code that decodes characters."""
    return make_valid_utf8(text_or_empty(text_col))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot cause name collisions in operators."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def batch_slices(row_sizes: np.ndarray, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split rows into contiguous slices, each exceeding ``target_bytes`` by less than the size of its last row."""
    bounds = mask_to_offsets(
        differs_from_previous(
            lengths_to_offsets(row_sizes + ROW_BYTES)[:-1] // target_bytes
        )
    ).tolist()
    return list(map(slice, bounds, bounds[1:]))


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return ``batch_slices`` for the byte lengths of ``texts``, which must not contain nulls."""
    return batch_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's Arrow batches into zero-copy slices with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text_col: str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to small batches of non-null, valid UTF-8 texts."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    # Mark the UDF as nondeterministic so that Catalyst does not re-evaluate it in every filter that uses the column.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        valid_utf8_text(text_col)
    )


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITE_SPACE_TABLE = make_translation_table(WHITE_SPACE)


class Words(NamedTuple):
    """The words in a batch of texts as 64-bit hashes, with the offsets of each text's words.

    ``heads`` holds each word's first eight bytes, and ``lengths`` holds its full length in bytes.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = WHITE_SPACE_TABLE
) -> Words:
    """Normalize the texts with a table from ``make_translation_table``, split on spaces and hash each word."""
    raw_bytes, text_offsets = unpack_binary_array(texts, np.uint8)
    data = np.frombuffer(
        np.insert(raw_bytes, text_offsets, ord(" "))
        .tobytes()
        .translate(translation_table),
        np.uint8,
    )
    is_word_byte = data != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - boundaries[::2]

    chunks = sliding_uint64(data)
    heads = chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(heads) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        digest = hashlib.blake2b(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]], digest_size=8
        ).digest()
        hashes[word_idx] = int.from_bytes(digest)
    return Words(
        hashes,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        heads,
        lengths,
    )
