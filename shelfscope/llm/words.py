"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import xxhash

from shelfscope.llm.tasks import lengths_to_bounds, compute_slice_positions

# Odd 64-bit multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorized for words up to this many bytes; the rare longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_WHITESPACE_PATTERN = re.compile(rb"\s")


def make_translation_table(separators: Iterable[str], *, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    separator_bytes = "".join(separators).encode()
    table = bytes.maketrans(separator_bytes, b" " * len(separator_bytes))
    return table.lower() if fold_case else table


_ASCII_CHARS = [chr(code) for code in range(128)]
WHITESPACE_TABLE = make_translation_table(string.whitespace, fold_case=False)
WHITESPACE_LOWER_TABLE = make_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_LOWER_TABLE = make_translation_table(
    (char for char in _ASCII_CHARS if not char.isalnum()), fold_case=True
)
ALPHABETIC_LOWER_TABLE = make_translation_table(
    (char for char in _ASCII_CHARS if not char.isalpha()), fold_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    for multiplier in _MIX_CONSTANTS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_ngrams(
    token_hashes: np.ndarray, start_indices: np.ndarray, width: int
) -> np.ndarray:
    """Combine ``width`` consecutive ``token_hashes`` into one hash, starting at each of ``start_indices``."""
    combined = token_hashes[start_indices]
    for offset in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += token_hashes[offset:][start_indices]
    return mix64(combined)


def word_pieces(
    text: bytes, size: int, overlap: int = 0
) -> Iterator[tuple[int, bytes]]:
    """Split text at ASCII whitespace into chunks of about ``size`` bytes, yielding ``(word_offset, chunk)`` pairs.

    Each chunk repeats the preceding ``overlap`` words, so every n-gram of ``overlap + 1`` words is in exactly one chunk.
    """
    start, word_offset, overlap_words = 0, 0, []
    while match := _WHITESPACE_PATTERN.search(text, start + size):
        words = overlap_words + text[start : match.end()].split()
        num_consumed = max(len(words) - overlap, 0)
        if num_consumed:
            yield word_offset, b" ".join(words)
        start = match.end()
        word_offset = word_offset + num_consumed
        overlap_words = words[num_consumed:]
    yield word_offset, b" ".join([*overlap_words, text[start:]])


class TokenizedTexts:
    """A batch of texts split into globally indexed words. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.data = b" ".join(texts).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self.bounds = np.searchsorted(
            self.starts, lengths_to_bounds([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunk = (
                chunks[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        text_indices, positions = compute_slice_positions(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions

    def window_hashes(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` words starting at each of ``start_indices``."""
        return hash_ngrams(self.hashes, start_indices, width)

    def spell(self, start_index: int, count: int) -> bytes:
        """Return ``count`` consecutive words from ``start_index``, joined by single spaces."""
        span = self.data[self.starts[start_index] : self.ends[start_index + count - 1]]
        return b" ".join(span.split()) if b"  " in span else span
