"""Tests that encoding deduplicated words produces the same token IDs as the reference tokenizers."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscope.llm import tokens
from shelfscope.llm.tokens import Encoder, SentencePieceEncoder
from tests.llm.corpora import (
    TEXT_FRAGMENTS,
    generate_overlapping_corpus,
    tokenizer_file,
)

TEXTS = (
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "▁", "<s>", "<|"]), max_size=25).map(
        "".join
    )
    | st.text()
)


@pytest.fixture(
    scope="module",
    params=[
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
        (None, True),
    ],
)
def tokenizers(request):
    """Return the encoder under test and a reference function that calls the tokenizer library directly."""
    filename, special_as_text = request.param
    if filename is None:
        model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
        return (
            SentencePieceEncoder(model),
            SentencePieceProcessor(model_proto=model).encode,
        )
    tokenizer_json = Path(tokenizer_file(filename)).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    if special_as_text:
        reference.encode_special_tokens = True
    return (
        Encoder(tokenizer_json, special_as_text),
        lambda text: reference.encode(text, add_special_tokens=False).ids,
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encoder_matches_reference_tokenizer(tokenizers, texts):
    encoder, reference_encode = tokenizers
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )
    assert offsets[-1] == len(ids)


def test_word_cache_eviction_does_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoder, reference_encode = tokenizers
    for text in (
        text or ""
        for _, text in generate_overlapping_corpus(4, size=40, vocabulary=300)
    ):
        assert encoder.encode([text.encode()])[0].tolist() == reference_encode(text)
