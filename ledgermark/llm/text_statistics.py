"""Document-level features that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from ledgermark.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    offsets_to_segment_ids,
    segment_sums,
    unpack_binary_array,
)
from ledgermark.llm.texts import split_words

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "\"'()[]-",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
    "controls": "".join(map(chr, [*range(0x09), *range(0x0E, 0x20), 0x7F])),
}
_WORD_STATISTICS = (
    "short_words",
    "long_words",
    "doubled_words",
    "recent_words",
    "repeated_triples",
)
STATISTIC_NAMES = (*_BYTE_CLASSES, *_WORD_STATISTICS)

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_RECENT_WORD_WINDOW = 32
# Smoothing terms added to the denominators, so that one capital or short word does not dominate a very short text.
_DAMPING_BYTES, _DAMPING_WORDS = 24, 4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the ratios listed in ``STATISTIC_NAMES``. An empty text yields all zeros."""
    data, offsets = unpack_binary_array(texts, np.uint8)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_indices = np.flatnonzero(class_ids > 0)
    bin_ids = (
        offsets_to_segment_ids(np.searchsorted(byte_indices, offsets))
        * len(_BYTE_CLASSES)
        + class_ids[byte_indices]
        - 1
    )
    byte_counts = np.bincount(
        bin_ids, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(-1, len(_BYTE_CLASSES))

    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    word_positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    lag1_hashes, lag2_hashes = (
        np.roll(words.hashes, lag) * (word_positions >= lag) for lag in (1, 2)
    )
    trigram_hashes = (
        lag2_hashes * GOLDEN_GAMMA + lag1_hashes
    ) * GOLDEN_GAMMA + words.hashes
    word_masks = (
        words.lengths <= 3,
        words.lengths > 20,
        words.hashes == lag1_hashes,
        _mark_segment_duplicates(
            np.cumsum(word_positions % _RECENT_WORD_WINDOW == 0), words.hashes
        ),
        _mark_segment_duplicates(text_ids, trigram_hashes),
    )
    word_counts = np.column_stack(
        [segment_sums(mask, words.offsets) for mask in word_masks]
    )

    byte_ratios = byte_counts / (np.diff(offsets)[:, None] + _DAMPING_BYTES)
    word_ratios = word_counts / (np.diff(words.offsets)[:, None] + _DAMPING_WORDS)
    return np.hstack([byte_ratios, word_ratios]).astype(np.float32)


def _mark_segment_duplicates(segment_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag duplicate hashes within each segment, given ascending ``segment_ids``.

    Flags follow sorted order rather than input order, so only their count per segment is meaningful.
    """
    return ~differs_from_previous(
        np.sort(segment_ids.astype(np.uint64) << 36 | hashes >> 28)
    )
