"""Word counts for a training corpus, and the mapping from words to the symbols a language model predicts.

The most frequent words each get a dedicated symbol. All others, including out-of-vocabulary words, are hashed into
shared symbols by their first two bytes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgermark.llm.arrays import lookup_sorted, mix64
from ledgermark.llm.maxent import NUM_SYMBOLS
from ledgermark.llm.texts import BATCH_BYTES, split_batches, split_words
from ledgermark.sources.scratch import stage

_NUM_SHARED_SYMBOLS = 256
_PREFIX_TO_SYMBOL = (
    mix64(np.arange(1 << 16, dtype=np.uint64)) % _NUM_SHARED_SYMBOLS
).astype(np.int32)
_END_TOKEN = 0


class Tokens(NamedTuple):
    """A batch of tokenized texts, each terminated by an end token. ``counts`` is 0 for words not in the lexicon."""

    words: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class Lexicon(NamedTuple):
    """The vocabulary subset held in memory by every task: sorted word hashes with their counts and symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts and look up each word's symbol and count."""
        hashes, shared_symbols, offsets = _split(texts)
        unique_hashes, inverse = _distinct_hashes(hashes)
        # Lookups in ascending order follow similar search paths, which improves CPU cache locality.
        sort_order = np.argsort(unique_hashes)
        matched, lexicon_idx = lookup_sorted(self.words, unique_hashes[sort_order])
        matched_idx = sort_order[matched]
        counts = np.zeros(len(unique_hashes), np.int64)
        word_symbols = np.empty(len(unique_hashes), np.int32)
        word_symbols[inverse] = shared_symbols
        counts[matched_idx], word_symbols[matched_idx] = (
            self.counts[lexicon_idx],
            self.symbols[lexicon_idx],
        )
        return Tokens(hashes, word_symbols[inverse], counts[inverse], offsets)


class Vocabulary(NamedTuple):
    """The full table of ``word`` and ``occurrences``, with its totals and the in-memory lexicon.

    ``masses`` holds the sum of the add-one smoothed word counts for each symbol. Shared symbols get one extra count
    for out-of-vocabulary words.
    """

    table: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    masses: np.ndarray


def build_vocabulary(texts: DataFrame, max_lexicon_size: int) -> Vocabulary:
    """Count all tokens and build the vocabulary.

    The lexicon holds the words with a relative frequency above ``1 / max_lexicon_size``, so it always has fewer
    than ``max_lexicon_size`` entries.
    """
    partial_counts = texts.mapInArrow(
        _count_batches, "word long, symbol int, occurrences long"
    )
    word_counts = stage(
        partial_counts.groupBy("word", "symbol").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    symbol_totals = (
        word_counts.groupBy("symbol")
        .agg(F.sum("occurrences").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    num_tokens = sum(row.tokens for row in symbol_totals)
    num_distinct = sum(row.words for row in symbol_totals)
    frequent_words = (
        word_counts.filter(col("occurrences") > num_tokens // max_lexicon_size)
        .toArrow()
        .sort_by("word")
    )
    lexicon = Lexicon(
        *(
            frequent_words[name].to_numpy().copy()
            for name in ("word", "occurrences", "symbol")
        )
    )

    masses = (np.arange(NUM_SYMBOLS) < _NUM_SHARED_SYMBOLS).astype(np.int64)
    for row in symbol_totals:
        masses[row.symbol] += row.tokens + row.words
    top_idx = np.argsort(-lexicon.counts, kind="stable")[
        : NUM_SYMBOLS - _NUM_SHARED_SYMBOLS
    ]
    np.subtract.at(masses, lexicon.symbols[top_idx], lexicon.counts[top_idx] + 1)
    lexicon.symbols[top_idx] = _NUM_SHARED_SYMBOLS + np.arange(len(top_idx))
    masses[lexicon.symbols[top_idx]] = lexicon.counts[top_idx] + 1
    return Vocabulary(
        word_counts.drop("symbol"), num_tokens, num_distinct, lexicon, masses
    )


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their shared symbols and the offsets of each text's tokens."""
    words = split_words(texts)
    end_offsets = words.offsets[1:]
    hashes = np.insert(words.hashes, end_offsets, _END_TOKEN)
    prefixes = np.insert(words.heads.astype(np.uint16), end_offsets, _END_TOKEN)
    return (
        hashes,
        _PREFIX_TO_SYMBOL.take(prefixes),
        words.offsets + np.arange(len(words.offsets)),
    )


def _distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes, signed to match Spark's long type, and each input's index into them."""
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * BATCH_BYTES):
        hashes, shared_symbols, _ = _split(batch["text"])
        unique_hashes, inverse = _distinct_hashes(hashes)
        word_symbols = np.empty(len(unique_hashes), np.int32)
        word_symbols[inverse] = shared_symbols
        yield pa.record_batch(
            {
                "word": unique_hashes,
                "symbol": word_symbols,
                "occurrences": np.bincount(inverse),
            }
        )
