r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, and each class defines a transition function of a small DFA.
Function composition is associative, so a prefix scan computes the state at every position in a few array passes.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. The last four require lookahead: the final whitespace character before more text (a plain
# space or any other whitespace), and an apostrophe that starts a one- or two-letter contraction.
_CLASSES = (
    _LETTER,
    _NUMBER,
    _SYMBOL,
    _WHITE,
    _LAST_SPACE,
    _LAST_WHITE,
    _SHORT_QUOTE,
    _LONG_QUOTE,
) = range(8)
# DFA states: between pieces, inside a run of one class, after a piece's leading space, and inside a contraction.
_STATES = (
    _BETWEEN,
    _LETTERS,
    _NUMBERS,
    _SYMBOLS,
    _WHITES,
    _LED,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = range(8)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x9:0xE,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state after a code point of this class, and whether that code point starts a new piece."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    if char_class in (_SHORT_QUOTE, _LONG_QUOTE) and state not in (_SYMBOLS, _LED):
        return (_ONE_TO_GO if char_class == _SHORT_QUOTE else _TWO_TO_GO), True
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_LED if char_class == _LAST_SPACE else _BETWEEN), True
    if char_class == _WHITE:
        return _WHITES, state != _WHITES
    run_state = {_LETTER: _LETTERS, _NUMBER: _NUMBERS}.get(char_class, _SYMBOLS)
    return run_state, state not in (run_state, _LED)


class PieceSplitter:
    """Splits texts using precomputed DFA lookup tables. Create one instance and reuse it across batches."""

    def __init__(self) -> None:
        self._class_of = _build_unicode_classes()
        self._opens = np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )

        # Function ids: constant functions first (id = state), then one per character class, then all compositions.
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = [(state,) * len(_STATES) for state in _STATES] + transitions
        while new_functions := {
            _compose_transitions(first, second)
            for first in functions
            for second in transitions
        } - set(functions):
            functions += sorted(new_functions)
        function_ids = {function: index for index, function in enumerate(functions)}
        composed = [
            [function_ids[_compose_transitions(first, second)] for second in functions]
            for first in functions
        ]
        self._composed = np.array(composed, np.int32)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in concatenated valid UTF-8 texts. No piece spans two texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(byte_offsets, offsets)] = True
        start_indices = np.flatnonzero(is_text_start[: len(code_points)])
        classes = self._classify(code_points, is_text_start)

        # The transition applied just before each code point. At the start of a text, a constant one resets the state.
        transitions = np.roll(classes, 1).astype(np.int32) + len(_STATES)
        transitions[start_indices] = _BETWEEN
        states = self._scan(transitions)
        return np.append(
            byte_offsets[self._opens.take(states * len(_CLASSES) + classes)], len(data)
        )

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        classes = self._class_of.take(code_points)
        is_whitespace = classes == _WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_start[1 : len(code_points)]
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )
        all_quotes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            quotes = all_quotes
            for lookahead, letter in enumerate(suffix, 1):
                is_match = code_points.take(quotes + lookahead, mode="clip") == ord(
                    letter
                )
                quotes = quotes[is_match & ~is_text_start[quotes + lookahead]]
            classes[quotes] = _SHORT_QUOTE if len(suffix) == 1 else _LONG_QUOTE
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
        scanned = functions.copy()
        if len(functions) > 1:
            scanned[1::2] = self._scan(self._then(functions[:-1:2], functions[1::2]))
            scanned[2::2] = self._then(scanned[1:-1:2], functions[2::2])
        return scanned

    def _then(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_unicode_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(
        map(chr, code_points.tolist()), pa.string(), size=len(code_points)
    )
    classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = _LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _NUMBER
    classes[_WHITE_SPACE] = _WHITE
    return classes
