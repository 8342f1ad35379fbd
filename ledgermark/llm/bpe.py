"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file, without special tokens.

Pre-tokenisation is vectorised over each batch of texts. The resulting pieces are deduplicated before lookup, and
BPE merges run only on pieces missing from the task's cache.
"""

import base64
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from ledgermark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from ledgermark.llm.pair_merging import PairMerger
from ledgermark.llm.pretokenize import PieceSplitter
from ledgermark.llm.texts import (
    batch_slices,
    select_id_and_text,
    split_batches,
    valid_utf8_text,
)
from ledgermark.sources.files import Folder

# A task's cache of merged pieces is reset once it exceeds this size.
CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 140


class Tokenizer:
    """Byte-level BPE tokenizer. A token's rank is its id, and lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self._splitter = PieceSplitter()
        self._merger = PairMerger(ranks)
        # A piece already in the vocabulary encodes as a single token, even if no merge sequence produces it.
        self._whole = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._token_bytes = np.diff(unpack_binary_array(self._tokens, np.uint8)[1])
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning a flat array of token ids and each text's offset into it."""
        data, text_offsets = unpack_binary_array(texts, np.uint8)
        piece_offsets = self._splitter.split(data, text_offsets)
        pieces = pack_binary_array(data, piece_offsets).dictionary_encode()
        packed_ids = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = unpack_binary_array(
            pa.array(packed_ids, pa.large_binary()).take(pieces.indices), "<i4"
        )
        return ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes. Raises if an id is not in the vocabulary."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, token_offsets = unpack_binary_array(tokens, np.uint8)
        return pack_binary_array(data, token_offsets[offsets])

    def byte_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_offsets(self._token_bytes[ids])
        return (starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each distinct piece, encoding all cache misses in one batch."""
        if self._cached_bytes > CACHE_BYTES or not self._cache:
            self._cache, self._cached_bytes = dict(self._whole), 0
        cached = list(map(self._cache.get, pieces))
        merged = self._merger.merge(
            [piece for piece, ids in zip(pieces, cached, strict=True) if not ids]
        )
        self._cache.update(merged)
        self._cached_bytes += (
            _CACHE_ENTRY_BYTES * len(merged)
            + sum(map(len, merged))
            + sum(map(len, merged.values()))
        )
        return [ids or merged[piece] for piece, ids in zip(pieces, cached, strict=True)]


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from a rank file (one base64 token and its rank per line) at any path Spark can read."""
    folder, _, filename = path.rpartition("/")
    lines = (
        line.split()
        for line in Folder(spark, folder or ".").read_text(filename).splitlines()
        if line
    )
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenise each document in full, returning ``doc_id``, token ``ids`` and their starting byte ``offsets``.

    Null or empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate document ids
    are passed through, other columns are ignored, and empty input yields empty output. Does not shuffle.
    """
    return _select_valid_texts(docs).mapInArrow(
        partial(_encode_batches, tokenizer=tokenizer),
        "doc_id long, ids array<int>, offsets array<int>",
    )


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes. Null arrays are treated as empty.

    The result is binary because a slice of a text's token ids may end in the middle of a multi-byte character.
    """
    ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(
        partial(_decode_batches, tokenizer=tokenizer), "doc_id long, decoded binary"
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode as in ``encode_texts``, then decode the token ids in the same task.

    Returns ``doc_id``, ``packed_ids`` (little-endian int32, the format training loaders memory-map) and ``decoded``.
    """
    return _select_valid_texts(docs).mapInArrow(
        partial(_round_trip_batches, tokenizer=tokenizer),
        "doc_id long, packed_ids binary, decoded binary",
    )


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text", valid_utf8_text())


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, offsets = tokenizer.encode(batch["text"])
        byte_offsets = to_list_array(tokenizer.byte_offsets(ids, offsets), offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids, offsets),
                "offsets": byte_offsets,
            }
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).to_numpy()
        for rows in batch_slices(lengths):
            decoded = tokenizer.decode(
                batch["ids"][rows].flatten().to_numpy(),
                lengths_to_offsets(lengths[rows]),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "decoded": decoded})


def _round_trip_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        encoded = tokenizer.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "packed_ids": pack_binary_array(*encoded),
                "decoded": tokenizer.decode(*encoded),
            }
        )
