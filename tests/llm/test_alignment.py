"""Test merge path and tokenizer alignment against a token-by-token reference implementation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscope.llm import merge_path, queries
from shelfscope.llm.alignment import TokenizerPair, parse_alignment_groups
from tests.llm.corpora import (
    TEXT_FRAGMENTS,
    collect_multiset,
    make_documents_df,
    generate_overlapping_corpus,
    tokenizer_file,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]
TOKEN_END_OFFSETS = st.sets(st.integers(1, 79)).map(
    lambda ends: np.array([*sorted(ends), 80])
)
RANDOM_TEXTS = [
    "".join(
        random.Random(seed).choices([*TEXT_FRAGMENTS, "<s>", "<0x41>"], k=seed % 20)
    )
    for seed in range(200)
]
EDGE_CASE_DOCUMENTS = [
    *generate_overlapping_corpus(9, size=30),
    *enumerate([*RANDOM_TEXTS, "a▁b", " ", "▁", "after it"], 5000),
]


def reference_overlaps(a_ends: list[int], b_ends: list[int]) -> list[tuple]:
    """Return the group index, both token indices and the overlap in bytes for each pair of overlapping tokens."""
    shared_boundaries = set(a_ends) & set(b_ends)
    return [
        (
            sum(boundary < min(a_end, b_end) for boundary in shared_boundaries),
            a,
            b,
            overlap_bytes,
        )
        for a, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for b, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if (overlap_bytes := min(a_end, b_end) - max(a_start, b_start)) > 0
    ]


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that tokenizes a text into one ``{end byte offset: token id}`` dict per tokenizer."""
    tokenizer_a = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_file(TOKENIZER_FILES[1]))
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes([int(byte_match[1], 16)])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text: str | None) -> list[dict[int, int]]:
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text or "")
        b_tokens = [
            piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids
        ]
        if not text or b"".join(b_tokens) != f" {text}".encode():
            return [{}, {}]
        tokenizations = [(a_encoding.tokens, a_encoding.ids), (b_tokens, b_ids)]
        return [
            dict(zip(accumulate(map(len, tokens)), ids, strict=True))
            for tokens, ids in tokenizations
        ]

    return tokenize


def reference_groups(
    a: dict[int, int], b: dict[int, int]
) -> list[tuple[list[int], list[int]]]:
    return [
        tuple(
            [side[end] for end in range(low + 1, high + 1) if end in side]
            for side in (a, b)
        )
        for low, high in pairwise([0, *sorted(a.keys() & b.keys())])
    ]


@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS)
def test_split_diagonals_matches_sequential_merge(a_ends, b_ends):
    merged = sorted([*((end, "a") for end in a_ends), *((end, "b") for end in b_ends)])
    a_counts = list(accumulate((side == "a" for _, side in merged), initial=0))
    assert (
        merge_path.split_diagonals(a_ends, b_ends, np.arange(len(a_counts))).tolist()
        == a_counts
    )


@settings(max_examples=300, deadline=None)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, st.integers(1, 9), st.integers(1, 5))
def test_overlaps_are_independent_of_segment_and_batch_size(
    a_ends, b_ends, steps_per_segment, segments_per_batch
):
    batches = merge_path.overlaps(a_ends, b_ends, steps_per_segment, segments_per_batch)
    actual = merge_path.TokenOverlaps(*map(np.concatenate, zip(*batches, strict=True)))
    overlap_bytes = np.diff(actual.end, prepend=0)
    assert list(
        zip(actual.group, actual.a, actual.b, overlap_bytes, strict=True)
    ) == reference_overlaps(a_ends, b_ends)
    assert actual.end[actual.closes].tolist() == sorted(set(a_ends) & set(b_ends))


def test_groups_and_overlaps_match_reference_on_edge_cases(spark, tokens_of):
    rows = list(enumerate(text for _, text in EDGE_CASE_DOCUMENTS[25:]))
    pair = TokenizerPair(*map(tokenizer_file, TOKENIZER_FILES))
    docs_df = make_documents_df(spark, rows)
    groups = {
        row.doc_id: list(map(tuple, row.groups))
        for row in parse_alignment_groups(pair.align(docs_df)).collect()
    }
    assert groups == {
        doc_id: reference_groups(*tokens_of(text)) for doc_id, text in rows
    }

    expected = Counter()
    for doc_id, text in rows:
        a_ids, b_ids = (list(side.values()) for side in tokens_of(text))
        for group, a, b, overlap_bytes in reference_overlaps(*tokens_of(text)):
            expected[doc_id, group, a, b, a_ids[a], b_ids[b], overlap_bytes] += 1
    assert collect_multiset(pair.overlaps(docs_df)) == expected


@pytest.mark.parametrize("kind", ["sample", "odd", "tokenless", "empty"])
def test_alignment_query_matches_reference(
    spark, sample_folder, tokens_of, tmp_path, kind
):
    sample = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=["doc_id", "text"]
    )[:300]
    rows = {
        "sample": [tuple(row.values()) for row in sample.to_pylist()],
        "odd": [
            *EDGE_CASE_DOCUMENTS,
            (1, "unbelievably long 12345 " * 30_000),
            (2, "漢字" * 20_000),
        ],
        "tokenless": [(1, None), (2, ""), (3, "▁")],
        "empty": [],
    }[kind]
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=sample.schema
    )
    for name in ("groups", "links", "n_links", "count", "a.b"):
        table = table.append_column(name, pa.repeat("mine", len(rows)))
    pq.write_table(table, tmp_path / "documents.parquet")

    aligned = [(doc_id, reference_groups(*tokens_of(text))) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = Counter()
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        scores = (
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
        )
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        expected[
            doc_id,
            *sizes,
            *scores,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        ] += 1
    assert (
        collect_multiset(queries.tokenizer_alignment(spark, str(tmp_path))) == expected
    )
