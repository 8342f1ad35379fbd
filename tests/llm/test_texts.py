"""Tests for text batching and word tokenization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermark.llm.texts import ROW_BYTES, batch_slices, split_words
from tests.llm.corpus import words_of

WORD_PARTS = ["a", "A", "É", "é", "\x00", " ", "\n", "\xa0", "abcdefgh", "b" * 63]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(WORD_PARTS), max_size=12).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [words_of(text) for text in texts]
    flattened_words = [word for words in expected for word in words]

    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])

    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(flattened_words, words.hashes, strict=True)))
        == len(set(flattened_words))
        == len(set(words.hashes))
    )


def test_batches_cover_all_rows_and_split_after_reaching_size_limit():
    sizes = np.array([10, 900, 5000, 0, 0, 10]) - ROW_BYTES + 100

    assert batch_slices(sizes, 1000) == [slice(0, 2), slice(2, 3), slice(3, 6)]
    assert batch_slices(sizes[:0]) == []
