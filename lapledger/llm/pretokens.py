r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Pre-tokens, the units that BPE encodes independently, are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class defines a
transition function on the states of a small DFA. Function composition is associative, so a parallel prefix scan
computes the state before every code point. The state and class together determine whether a pre-token starts there.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.blocks import TextBlock

# A pre-token boundary depends only on code points within this distance.
CONTEXT_CHARS = 8

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Contraction suffixes, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. QUOTE_n is an apostrophe followed by an n-letter contraction suffix. LAST_BLANK (U+0020) and
# LAST_SPACE (any other whitespace) immediately precede a non-whitespace character.
_LETTER, _NUMBER, _OTHER, _QUOTE_1, _QUOTE_2, _SPACE, _LAST_BLANK, _LAST_SPACE = (
    _CLASSES
) = range(8)
# DFA states. DONE: between pre-tokens. LED: after a leading space. OWED_n: n letters of a contraction remain.
_DONE, _LED, _IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_SPACES, _OWED_1, _OWED_2 = (
    _STATES
) = range(8)


@dataclass(frozen=True)
class Pretokens:
    """Pre-tokens of a text block. Those of text ``i`` have indices in ``[offsets[i], offsets[i + 1])``.

    ``byte_bounds`` and ``char_bounds`` hold each pre-token's start offset in the block, plus the final end offset.
    """

    byte_bounds: np.ndarray
    char_bounds: np.ndarray
    offsets: np.ndarray


def pretokenize(texts: TextBlock) -> Pretokens:
    """Split texts into pre-tokens that cover every byte. Invalid UTF-8 bytes are treated as punctuation."""
    code_points, byte_positions = _decode_code_points(texts)
    text_bounds = np.searchsorted(byte_positions, texts.offsets)
    classes = _classify_code_points(code_points, text_bounds)
    text_starts = text_bounds[text_bounds < len(code_points)]
    automaton = _automaton()
    states = automaton.states_before(classes, text_starts)
    char_bounds = np.flatnonzero(
        np.append(automaton.starts_piece.take(classes * len(_STATES) + states), True)
    )
    return Pretokens(
        byte_positions[char_bounds],
        char_bounds,
        np.searchsorted(char_bounds, text_bounds),
    )


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a pre-token starts at this code point."""
    if symbol == _LETTER and state in (_OWED_1, _OWED_2):
        return (_DONE if state == _OWED_1 else _OWED_1), False
    if symbol in (_QUOTE_1, _QUOTE_2) and state not in (_LED, _IN_OTHERS):
        return (_OWED_1 if symbol == _QUOTE_1 else _OWED_2), True
    if symbol in (_LAST_BLANK, _LAST_SPACE):
        return (_LED if symbol == _LAST_BLANK else _DONE), True
    if symbol == _SPACE:
        return _IN_SPACES, state != _IN_SPACES
    next_state = {_LETTER: _IN_LETTERS, _NUMBER: _IN_NUMBERS}.get(symbol, _IN_OTHERS)
    return next_state, state not in (_LED, next_state)


class _Automaton:
    """The DFA's transition functions, closed under composition and indexed in a composition lookup table."""

    def __init__(self) -> None:
        transitions = [
            tuple(_transition(state, symbol)[0] for state in _STATES)
            for symbol in _CLASSES
        ]
        # At the start of a text, transition from DONE regardless of the previous state.
        start_transitions = [
            (transition[_DONE],) * len(_STATES) for transition in transitions
        ]
        functions = transitions + start_transitions
        for first in functions:
            functions.extend(
                sorted(
                    {self._then(first, second) for second in transitions}
                    - set(functions)
                )
            )
        self.size = len(functions)
        self.composed = np.array(
            [functions.index(self._then(a, b)) for a in functions for b in functions],
            np.uint16,
        )
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.value = np.array([function[_DONE] for function in functions], np.uint8)
        self.starts_piece = np.array(
            [_transition(state, symbol)[1] for symbol in _CLASSES for state in _STATES]
        )

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def states_before(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state before each code point, using a recursive-doubling prefix scan.

        A prefix that composes to a constant function is independent of earlier input, so later rounds skip it.
        """
        prefixes = classes.astype(np.uint16)
        prefixes[text_starts] += len(_CLASSES)
        prefixes[1:] = self.composed.take(prefixes[:-1] * self.size + prefixes[1:])
        unresolved = np.flatnonzero(~self.is_constant.take(prefixes))
        stride = 2
        while len(unresolved):
            prefixes[unresolved] = self.composed[
                prefixes[unresolved - stride] * self.size + prefixes[unresolved]
            ]
            unresolved = unresolved[~self.is_constant[prefixes[unresolved]]]
            stride = 2 * stride
        states = np.roll(self.value.take(prefixes), 1)
        states[text_starts] = _DONE
        return states


_automaton = cache(_Automaton)


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, ignoring lookahead."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    text = TextBlock.of([code_points.tobytes().decode("utf-32-le", errors="replace")])
    bounds = np.append(np.flatnonzero(text.data & 0xC0 != 0x80), len(text.data)).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(bounds), pa.py_buffer(text.data)
    )
    table = np.full(len(code_points), _OTHER, np.uint8)
    table[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = _NUMBER
    table[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = _LETTER
    table[_WHITE_SPACE] = _SPACE
    return table


def _decode_code_points(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's code points and their byte offsets, including the block's end offset."""
    raw = texts.data.tobytes()
    bounds = texts.offsets.tolist()
    decoded = "".join(
        raw[start:end].decode(errors="surrogateescape")
        for start, end in zip(bounds, bounds[1:])
    )
    try:
        code_points = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    except UnicodeEncodeError:
        code_points = np.frombuffer(
            decoded.encode("utf-32-le", errors="surrogatepass"), "<u4"
        )
        return code_points, np.cumsum(
            [
                0,
                *(
                    len(character.encode(errors="surrogateescape"))
                    for character in decoded
                ),
            ]
        )
    return code_points, np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))


def _classify_code_points(
    code_points: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    classes = _char_class_table().take(code_points)

    is_space = classes == _SPACE
    is_space_run_end = np.zeros(len(code_points) + 1, bool)
    is_space_run_end[1:-1] = is_space[:-1] & ~is_space[1:]
    is_space_run_end[text_bounds] = False
    last_spaces = np.flatnonzero(is_space_run_end) - 1
    classes[last_spaces] = np.where(
        code_points[last_spaces] == ord(" "), _LAST_BLANK, _LAST_SPACE
    )

    quotes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_bounds[np.searchsorted(text_bounds, quotes, "right")] - quotes - 1
    )
    for suffix in _CONTRACTIONS:
        matches = quotes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
    return classes
