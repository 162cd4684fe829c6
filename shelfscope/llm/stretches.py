"""Chunked BPE encoding of very long words, producing the same token ids as encoding the whole word.

Tokenizers use up to 100 bytes of memory per byte of a word, which is too much for long texts without spaces.
However, a token sequence is the correct encoding of its text if that holds for every adjacent pair: the first merge
across a token boundary would also occur if the pair were encoded alone. Each chunk therefore starts at an *anchor*
token near the end of the previous chunk. If its encoding begins with that token, the two can be spliced there.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from shelfscope.llm.tasks import lengths_to_bounds

CHUNK_BYTES = 1 << 12

# Fraction of a chunk's tokens that follow the anchor. This overlap absorbs boundary effects at the end of the chunk.
_OVERLAP_FRACTION = 1 / 16
_CHAR_START_PATTERN = re.compile(rb"(?![\x80-\xbf])")
# A byte-level tokenizer splits an apostrophe followed by a letter differently depending on the preceding text.
_CONTRACTION_PATTERN = re.compile(rb"'[a-z]")

type Encode = Callable[[bytes], np.ndarray]


def encode_in_stretches(
    word: bytes, encode: Encode, token_bytes: np.ndarray, size: int = CHUNK_BYTES
) -> np.ndarray:
    """Return the same ids as ``encode(word)``, encoding in chunks of about ``size`` bytes.

    ``token_bytes`` maps each token id to its length in bytes. If splicing fails, retry with larger chunks.
    """
    while size < len(word):
        if (ids := _encode_and_splice(word, encode, token_bytes, size)) is not None:
            return ids
        size *= 4
    return encode(word)


def _encode_and_splice(
    word: bytes, encode: Encode, token_bytes: np.ndarray, size: int
) -> np.ndarray | None:
    encoded_chunks, begin, anchor_id = [], 0, None
    while True:
        end = _CHAR_START_PATTERN.search(word, begin + size).start()
        ids = encode(word[begin:end])
        token_offsets = begin + lengths_to_bounds(token_bytes[ids])
        if token_offsets[-1] != end or anchor_id not in (None, ids[0]):
            return None
        if end == len(word):
            return np.concatenate([*encoded_chunks, ids])
        candidates = range(int(len(ids) * (1 - _OVERLAP_FRACTION)), 0, -1)
        anchor_idx = next(
            (
                idx
                for idx in candidates
                if _is_valid_chunk_start(word, token_offsets[idx])
            ),
            None,
        )
        if anchor_idx is None:
            return None
        encoded_chunks.append(ids[:anchor_idx])
        begin = token_offsets[anchor_idx]
        anchor_id = ids[anchor_idx]


def _is_valid_chunk_start(word: bytes, position: int) -> bool:
    return bool(
        _CHAR_START_PATTERN.match(word, position)
    ) and not _CONTRACTION_PATTERN.search(word, position - 2, position + 2)
