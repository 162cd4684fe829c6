"""Test that encoding long words in chunks gives the same token IDs as the reference tokenizers on the full input."""

from __future__ import annotations

import os
import random
import string
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscope.llm import tokens
from shelfscope.llm.stretches import CHUNK_BYTES, encode_in_stretches
from shelfscope.llm.tokens import Encoder, SentencePieceEncoder

FRAGMENTS = [
    "a",
    "aaa",
    "the",
    "re",
    "s",
    "ll",
    "'",
    "!",
    "--",
    "0",
    "00",
    " ",
    "\n",
    " ",
    "▁",
    "é",
    "語",
    "🙂",
]
ALPHABETS = [
    string.ascii_lowercase,
    string.hexdigits,
    "ACGT",
    "日本語の文章です",
    "a",
    "'",
    "-",
    " ",
    "\n",
    "🙂",
    "▁",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "piece_bpe_32k.model"])
def encoders(request):
    """Return the encoder under test and the reference encode function it must match."""
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    if path.suffix == ".model":
        return (
            SentencePieceEncoder(path.read_bytes()),
            SentencePieceProcessor(model_file=str(path)).encode,
        )
    tokenizer = Tokenizer.from_file(str(path))
    return (
        Encoder(path.read_text(encoding="utf-8")),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=400, deadline=None)
@given(
    fragments=st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=80),
    size=st.integers(1, 40),
)
def test_token_ids_are_independent_of_chunk_size(encoders, fragments, size):
    encoder, reference_encode = encoders
    text = "".join(fragments)
    word = f" {text}" if isinstance(encoder, SentencePieceEncoder) else text
    assert encoder.encode_long_word(word.encode(), size).tolist() == reference_encode(
        text
    )


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_long_word_is_encoded_exactly_in_bounded_chunks(
    encoders, alphabet, monkeypatch
):
    chunk_sizes = []

    def encode_and_record_sizes(word, encode, *args):
        return encode_in_stretches(
            word, lambda chunk: chunk_sizes.append(len(chunk)) or encode(chunk), *args
        )

    monkeypatch.setattr(tokens, "encode_in_stretches", encode_and_record_sizes)
    encoder, reference_encode = encoders
    long_word = "".join(random.Random(1).choices(alphabet, k=12 * CHUNK_BYTES + 1))
    texts = [long_word, "", f"before {long_word[7:]} between {long_word[9:]}", "after"]
    ids, bounds = encoder.encode([text.encode() for text in texts])
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == list(
        map(reference_encode, texts)
    )
    assert max(chunk_sizes) < CHUNK_BYTES + 4


def test_falls_back_to_whole_word_when_suffix_changes_all_tokens():
    def encode_pairs_from_right(word: bytes) -> np.ndarray:
        return np.array([0] * (len(word) % 2) + [1] * (len(word) // 2))

    ids = encode_in_stretches(
        b"a" * 101, encode_pairs_from_right, token_bytes=np.array([1, 2]), size=8
    )
    assert ids.tolist() == [0] + [1] * 50
