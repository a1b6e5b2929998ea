"""Word tokenization and word and shingle hashing, vectorized over blocks of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_slices,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary_array,
)
from lapledger.llm.blocks import TextBlock

_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_SPACE = bytes(byte not in _WHITE_SPACE for byte in range(256))
_WORD_BYTE = bytes(
    byte >= 128 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class Words:
    """The words of a block of texts; text ``i`` has the word indices ``[offsets[i], offsets[i + 1])``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def spelled(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the bytes of each word in ``[start_index, end_index)``."""
        bounds = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [self.data[start:end] for start, end in bounds]


def tokenize_on_whitespace(texts: TextBlock) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _split(texts.data.tobytes().lower(), texts.offsets, _NOT_SPACE)


def tokenize_alphanumeric(texts: TextBlock) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits, dropping punctuation."""
    strings = to_binary_array(texts.data, texts.offsets).view(pa.string())
    try:
        lowercased = pc.utf8_lower(strings)
    except pa.ArrowInvalid:
        lowercased = pc.utf8_lower(
            [
                raw.decode(errors="replace")
                for raw in strings.view(pa.binary()).to_pylist()
            ]
        )
    normalized = TextBlock.of(
        pc.replace_substring_regex(lowercased, _NON_ASCII_SEPARATOR, " ")
    )
    return _split(normalized.data.tobytes(), normalized.offsets, _WORD_BYTE)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and each text's offsets into them.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(words.hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[
        np.arange(len(words.hashes)) + width * offsets_to_row_indices(words.offsets)
    ] = words.hashes
    rolling = padded[:-width].copy()
    for step in range(1, width):
        rolling *= GOLDEN_RATIO_64
        rolling += padded[step : step - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        rolling[
            concat_ranges(
                words.offsets[:-1] + width * np.arange(len(word_counts)), shingle_counts
            )
        ]
    ), sizes_to_offsets(shingle_counts)


def _split(data: bytes, text_offsets: np.ndarray, word_byte_table: bytes) -> Words:
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = hash_slices(np.frombuffer(data, np.uint8), starts, ends - starts)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_offsets))
