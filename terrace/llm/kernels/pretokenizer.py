r"""Pre-tokenization for byte-level BPE, using a prefix scan instead of a regex.

Texts are split into pieces that match the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A nine-state automaton finds the boundaries with a delay of at most one character. Each character
defines a state transition function. Function composition is associative, so a prefix scan computes
the state at every character at once.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc

from terrace.llm.kernels.arrays import (
    to_binary_array,
    code_points,
    prefix_scan,
    concat_ranges,
)

# Character classes. Letters used in contractions have their own classes.
_CLASSES = OTHER, QUOTE, DIGIT, SPACE, WHITE, LETTER, S_T_M_D, R_V, L, E = range(10)
# States, named after the most recent input. From START, any character begins a piece.
_STATES = (
    START,
    OTHERS,
    DIGITS,
    LETTERS,
    AT_SPACE,
    AT_WHITE,
    AT_QUOTE,
    AT_QUOTE_R_V,
    AT_QUOTE_L,
) = range(9)
# Boundary flags: split before this character, split before the previous one, or undo the previous split.
CUT, CUT_PREVIOUS, JOIN_PREVIOUS = 1, 2, 4

# Code points with the Unicode White_Space property, excluding the ASCII space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_START_STATE_BY_CLASS = {
    OTHER: OTHERS,
    QUOTE: AT_QUOTE,
    DIGIT: DIGITS,
    SPACE: AT_SPACE,
    WHITE: AT_WHITE,
}


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and boundary flags after reading a character of ``char_class``."""
    new_piece_state = _START_STATE_BY_CLASS.get(char_class, LETTERS)
    continuation_state = OTHERS if char_class == QUOTE else new_piece_state
    if state in (AT_SPACE, AT_WHITE):
        if char_class in (SPACE, WHITE):
            return new_piece_state, 0
        # Split off the last character of a whitespace run. If it is a space, it prefixes the next piece.
        return (
            (continuation_state, CUT_PREVIOUS)
            if state == AT_SPACE
            else (new_piece_state, CUT_PREVIOUS | CUT)
        )
    if state == AT_QUOTE and char_class == S_T_M_D:
        return START, 0
    if state == AT_QUOTE and char_class in (R_V, L):
        return (AT_QUOTE_R_V if char_class == R_V else AT_QUOTE_L), CUT
    if (state, char_class) in ((AT_QUOTE_R_V, E), (AT_QUOTE_L, L)):
        return START, JOIN_PREVIOUS
    run_state = {AT_QUOTE: OTHERS, AT_QUOTE_R_V: LETTERS, AT_QUOTE_L: LETTERS}.get(
        state, state
    )
    return (run_state, 0) if continuation_state == run_state else (new_piece_state, CUT)


class Pretokenizer:
    """Splits a batch of texts into pieces. Each special token is a single piece wherever it occurs."""

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        self._specials = special_tokens
        self._class_of = _code_point_classes()
        table = np.array(
            [
                [_transition(state, char_class) for char_class in _CLASSES]
                for state in _STATES
            ],
            np.uint8,
        )
        # A text's first character uses a second set of classes that always transition as if from START.
        table = np.concatenate(
            [table, np.broadcast_to(table[START], table.shape)], axis=1
        )
        functions, self._function_of, self._composed = _composition_closure(
            table[..., 0].T
        )
        self._marks = table[functions[:, START], :, 1]

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a piece boundary mask, including the end, and the indices of non-initial special token bytes."""
        starts, ends = self._special_spans(data, offsets)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        char_classes = self._class_of.take(code_points(data))
        segment_starts = np.unique(
            np.searchsorted(char_offsets, np.concatenate([offsets, starts, ends]))
        )
        char_classes[segment_starts[:-1]] += len(_CLASSES)

        prefixes = prefix_scan(
            self._function_of.take(char_classes),
            lambda f, g: _lookup_cells(self._composed, f, g),
        )
        flags = _lookup_cells(self._marks, np.roll(prefixes, 1), char_classes)
        next_flags = np.roll(flags, -1)
        is_boundary = np.append(np.zeros(len(data), bool), True)
        is_boundary[char_offsets] = (
            (flags & CUT) | (next_flags & CUT_PREVIOUS) != 0
        ) & (next_flags != JOIN_PREVIOUS)
        special_tail_indices = concat_ranges(starts + 1, ends - starts - 1)
        is_boundary[special_tail_indices] = False
        return is_boundary, special_tail_indices

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of special tokens. Overlaps resolve to the leftmost-longest match."""
        matches, text = [], data.tobytes()
        for token in self._specials:
            start = text.find(token)
            while start >= 0:
                matches.append((start, start + len(token)))
                start = text.find(token, start + 1)
        spans, prev_end = [], 0
        for start, end in sorted(matches, key=lambda span: (span[0], -span[1])):
            if (
                start >= prev_end
                and end <= offsets[offsets.searchsorted(start, "right")]
            ):
                spans.append((start, end))
                prev_end = end
        return np.array(spans, np.int64).reshape(-1, 2).T


def _lookup_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _composition_closure(
    generators: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all compositions of the given transition functions, the generators' ids, and the composition table."""
    steps = [tuple(function) for function in generators.tolist()]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys(steps))
    for function in functions:
        functions.extend(
            {compose(function, step) for step in steps}.difference(functions)
        )
    function_ids = {function: i for i, function in enumerate(functions)}
    table = [
        [function_ids[compose(first, second)] for second in functions]
        for first in functions
    ]
    return (
        np.array(functions),
        np.array([function_ids[step] for step in steps], np.uint8),
        np.array(table, np.uint8),
    )


def _code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    ).cast("string")
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = DIGIT
    classes[list(_WHITESPACE_CODE_POINTS)] = WHITE
    chars_by_class = {
        QUOTE: "'",
        SPACE: " ",
        S_T_M_D: "stmd",
        R_V: "rv",
        L: "l",
        E: "e",
    }
    for char_class, chars in chars_by_class.items():
        classes[list(map(ord, chars))] = char_class
    return classes
