"""Vectorized word tokenization and shingling for batches of texts.

A word is a lowercased run of Unicode letters, marks and digits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    run_ids_and_positions,
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: Distinct words.
        codes: Index of each word in ``vocabulary``.
        offsets: Start offset of each text in ``codes``, followed by the final end offset.
        data: Bytes of the lowercased texts, with character positions preserved.
        text_starts: Start offset of each text in ``data``, followed by the final end offset.
        extents: Start and end offsets of each word in ``data``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    extents: np.ndarray

    def character_extents(self, text_index: int) -> np.ndarray:
        """Return the start and end offsets of each word within one text, in code points."""
        start, end = self.text_starts[text_index : text_index + 2]
        char_offsets = lengths_to_offsets(is_code_point_start(self.data[start:end]))
        return char_offsets[
            self.extents[self.offsets[text_index] : self.offsets[text_index + 1]]
            - start
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts into words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_SEPARATOR, " "
    )
    data, text_starts = to_byte_buffer(pc.binary_join_element_wise(normalized, "", " "))
    in_word = _IS_WORD_BYTE[data]
    extents = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    words = from_byte_buffer(
        data[in_word], lengths_to_offsets(extents[:, 1] - extents[:, 0]), pa.string()
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(extents[:, 0], text_starts)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        data,
        text_starts,
        extents,
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``shingle_words`` words, and the shingle count per text.

    A text with fewer words yields one shingle. A text with no words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    text_indices, word_positions = run_ids_and_positions(word_counts)
    # Zero-pad between texts so that a short text still fills one shingle.
    padded_positions = np.arange(len(text_indices)) + text_indices * (shingle_words - 1)
    padded_hashes = np.zeros(
        len(text_indices) + len(word_counts) * (shingle_words - 1), np.uint64
    )
    padded_hashes[padded_positions] = _hash_texts(words.vocabulary)[words.codes]

    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    shingle_starts = padded_positions[word_positions < shingle_counts[text_indices]]
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * _GOLDEN_GAMMA + padded_hashes[offset:][shingle_starts]
    return mix64(hashes), shingle_counts


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to pseudorandom values using SplitMix64."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash non-empty texts by summing the hashes of their (position, byte) pairs."""
    data, offsets = to_byte_buffer(texts)
    _, positions = run_ids_and_positions(np.diff(offsets))
    return np.add.reduceat(
        mix64((positions << 8 | data).astype(np.uint64)), offsets[:-1]
    )
