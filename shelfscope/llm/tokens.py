"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscope.llm.stretches import CHUNK_BYTES, Encode, encode_in_stretches
from shelfscope.llm.tasks import lengths_to_bounds, pack_arrays, unpack_arrays

# Bytes of text per encoding batch. Words are deduplicated within each batch.
ENCODING_BYTES = 12 << 20

# Byte classes. _UNSURE covers control characters and bytes that may start a Unicode space.
_ALPHANUMERIC, _WIDE, _SIGN, _SPACE, _UNSURE = range(5)
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "use_regex": True,
    "add_prefix_space": False,
}
_WORDS_PER_CALL = 256
_SENTENCEPIECE_BATCH_SIZE = 4096
# Size limit of the in-process cache from words to token ids, measured in bytes of cached words.
_REMEMBERED_BYTES = 6 << 20
_SENTENCEPIECE_SPACE = "\u2581"
# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false }". Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE
    if byte < b" " or byte in _UNICODE_SPACE_LEAD_BYTES:
        return _UNSURE
    return _ALPHANUMERIC if byte.isalnum() else _SIGN if byte.isascii() else _WIDE


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


class Encoder:
    """Wrapper around a Hugging Face ``tokenizers`` tokenizer that does not add special tokens.

    A special token's string within a text is encoded as that token's id, unless ``special_as_text`` is set.

    A plain byte-level BPE never merges across certain boundaries, such as the space before a word. For these
    tokenizers, texts are split at those boundaries and only distinct words are encoded, which gives the same ids
    several times faster. Very long words are encoded in chunks. Other tokenizers encode one text at a time.
    """

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = _is_plain_byte_level_bpe(config)
        self._tokenizer.encode_special_tokens = special_as_text or self._by_word
        self._special = {
            token["content"].encode(): token["id"]
            for token in config["added_tokens"]
            if not special_as_text
        }
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._encode_plain = _CachedWordEncoder(
            _find_safe_split_points, self._encode_words, self.encode_long_word
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            encoded = [self._ids([text.decode()]) for text in texts]
            return np.concatenate(encoded), lengths_to_bounds(
                [len(ids) for ids in encoded]
            )
        if not any(token in text for token in self._special for text in texts):
            return self._encode_plain(texts)
        special_pattern = re.compile(
            b"(%b)"
            % b"|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        )
        splits = [special_pattern.split(text) for text in texts]
        ids, bounds = self._encode_plain(
            [segment for split in splits for segment in split[::2]]
        )
        # Every plain-text segment except the first of each text is preceded by a special token.
        segment_offsets = lengths_to_bounds([len(split) // 2 + 1 for split in splits])
        special_ids = [
            self._special[token] for split in splits for token in split[1::2]
        ]
        return np.insert(ids, np.delete(bounds, segment_offsets), special_ids), bounds[
            segment_offsets
        ] + segment_offsets - np.arange(len(segment_offsets))

    def encode_with_end(
        self, texts: list[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``end_id`` to each text."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def encode_long_word(self, word: bytes, size: int = CHUNK_BYTES) -> np.ndarray:
        """Encode plain text with a byte-level BPE, in chunks of about ``size`` bytes."""
        return encode_in_stretches(
            word, lambda chunk: self._ids([chunk.decode()]), self._token_bytes, size
        )

    def spellings(self) -> list[bytes]:
        """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id.

        Such a vocabulary maps printable bytes to themselves and the others to consecutive code points from 256.
        """
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.id_count)
        )
        return [
            token.translate(codepoint_to_byte).encode("latin-1", errors="replace")
            for token in tokens
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Adjacent words that cannot merge are passed to the tokenizer as one string."""
        values, bounds = unpack_arrays(words, np.uint8)
        data = values.tobytes()
        needs_split = ~_find_safe_split_points(data, bounds)[bounds]
        encoded = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            stop = min(start + _WORDS_PER_CALL, len(words))
            split_points = [
                bounds[start],
                *bounds[start + 1 : stop][needs_split[start + 1 : stop]].tolist(),
                bounds[stop],
            ]
            encoded.append(
                self._ids(
                    [data[low:high].decode() for low, high in pairwise(split_points)]
                )
            )
        ids = np.concatenate(encoded)
        offsets = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _ids(self, parts: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class SentencePieceEncoder:
    """Wrapper around a SentencePiece model. If no piece spans a word boundary, only distinct words are encoded."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        preserves_spaces = (
            "".join(self._model.encode(" a  b ", out_type=str)).replace(
                _SENTENCEPIECE_SPACE, " "
            )
            == "  a  b "
        )
        pieces = self.spellings()
        self._by_word = preserves_spaces and not any(
            b" " in piece.lstrip(b" ") for piece in pieces
        )
        self._token_bytes = np.array(list(map(len, pieces)))
        self._encode_spaced = _CachedWordEncoder(
            _find_word_starts, self._encode_words, self.encode_long_word
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            return self._encode_spaced([b" " + text if text else b"" for text in texts])
        ids = _to_id_list_array(self._model.encode(texts, num_threads=1))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def encode_long_word(self, word: bytes, size: int = CHUNK_BYTES) -> np.ndarray:
        """Encode a word without adding a prefix space. BPE models encode it in chunks of about ``size`` bytes."""
        word = word.replace(_SENTENCEPIECE_SPACE.encode(), b" ")
        size = len(word) if _is_unigram(self._model) else size
        return encode_in_stretches(
            word,
            lambda chunk: np.uint32(self._bare_model.encode(chunk)),
            self._token_bytes,
            size,
        )

    def spellings(self) -> list[bytes]:
        """Return the raw bytes of each token, indexed by token id."""
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(
                map(self._model.id_to_piece, range(len(self._model)))
            )
        ]

    @cached_property
    def _bare_model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._model.serialized_model_proto() + _NO_DUMMY_PREFIX_PROTO
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words that start with a space. The model adds that space itself, except for empty input."""
        space_ids = [self._model.piece_to_id(_SENTENCEPIECE_SPACE)]
        encoded = [_to_id_list_array([])]
        for start in range(0, len(words), _SENTENCEPIECE_BATCH_SIZE):
            batch = words[start : start + _SENTENCEPIECE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            ids = self._model.encode([word[1:] for word in batch], num_threads=1)
            encoded.append(
                _to_id_list_array([word_ids or space_ids for word_ids in ids])
            )
        return pa.concat_arrays(encoded)


@cache
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return Encoder(definition)


class _CachedWordEncoder:
    """Splits texts into words, encodes each distinct word once, and caches the token ids across calls."""

    def __init__(
        self,
        find_split_points: Callable[[bytes, np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
        encode_long_word: Encode,
    ) -> None:
        self._find_cuts = find_split_points
        self._encode_words = encode_words
        self._encode_long_word = encode_long_word
        self._known = pa.array([], pa.binary()), _to_id_list_array([])

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        is_split_point = self._find_cuts(data, text_bounds)
        is_split_point[text_bounds] = True
        split_points = np.flatnonzero(is_split_point)
        words = pack_arrays(
            np.frombuffer(data, np.uint8), split_points
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_points, text_bounds)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._known
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, *self._encoded(new_words)])
        ids = cached_ids.take(cache_indices)
        if cached_words.nbytes > _REMEMBERED_BYTES:
            # On eviction, keep this call's cache hits first, then the oldest entries, since common words appear early.
            priority_order = np.concatenate(
                [np.flatnonzero(input_indices >= 0), np.flatnonzero(input_indices < 0)]
            )
            retained_indices = priority_order[
                np.cumsum(pc.binary_length(cached_words).to_numpy()[priority_order] + 4)
                <= _REMEMBERED_BYTES * 0.75
            ]
            cached_words = cached_words.take(retained_indices)
            cached_ids = cached_ids.take(retained_indices)
        self._known = cached_words, cached_ids
        return ids

    def _encoded(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids in word order, encoding very long words individually and the rest in batches."""
        start = 0
        for long_word_index in np.flatnonzero(
            pc.binary_length(words).to_numpy() > CHUNK_BYTES
        ):
            yield self._encode_words(words[start:long_word_index])
            ids = self._encode_long_word(words[long_word_index].as_py())
            yield pa.ListArray.from_arrays([0, len(ids)], ids)
            start = long_word_index + 1
        yield self._encode_words(words[start:])


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    bounds = lengths_to_bounds(list(map(len, id_lists))).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, np.fromiter(chain.from_iterable(id_lists), np.uint32, bounds[-1])
    )


def _find_word_starts(data: bytes, _: np.ndarray) -> np.ndarray:
    """Mark the first space in each run of spaces, unless it follows SentencePiece's space symbol (U+2581)."""
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[
        [match.end() for match in re.finditer(_SENTENCEPIECE_SPACE.encode(), data)]
    ] = False
    return is_word_start


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        all(
            pre_tokenizer.get(option) == value
            for option, value in _BYTE_LEVEL_PRE_TOKENIZER.items()
        )
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and definition["normalizer"] is None
        and all(token["special"] for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and len({token["normalized"] for token in added_tokens}) < 2
    )


def _find_safe_split_points(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Mark the positions that no token can span in concatenated texts delimited by ``bounds``.

    These are before the last whitespace byte preceding a word, and between an ASCII alphanumeric and ASCII punctuation.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
    is_split_point[bounds[bounds > 0] - 1] = False
    is_split_point[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _SIGN)
    return is_split_point
