"""Test tokenization, largest differencing, bin packing and the document-to-sequence round trip."""

from __future__ import annotations

import random
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import packing
from shelfscope.llm.packing import (
    pack_bins,
    largest_differencing,
    pack_documents,
    explode_pieces,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_overlapping_corpus,
    tokenizer_file,
)


@pytest.mark.parametrize(
    ("count", "loads"),
    [(2, [14, 16]), (3, [8, 11, 11]), (1, [30]), (9, [4, 5, 6, 7, 8])],
)
def test_largest_differencing_matches_textbook_partitions(count, loads):
    assert (
        sorted(
            load
            for load, _ in largest_differencing(dict(enumerate([8, 7, 6, 5, 4])), count)
        )
        == loads
    )


@pytest.mark.parametrize("seed", range(20))
def test_largest_differencing_matches_naive_implementation(seed):
    rng = random.Random(seed)
    lengths = rng.sample(range(1, 10**9), 60)
    num_bins = rng.randint(2, 25)
    partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right), strict=True))))
    assert (
        sorted(
            load for load, _ in largest_differencing(dict(enumerate(lengths)), num_bins)
        )
        == partitions[0]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200), st.sampled_from([0, 0.1, 1]))
def test_pack_bins_assigns_each_token_once_without_overflow(lengths, slack):
    bins = pack_bins(lengths, 64, slack)
    assigned = [
        (segment.piece, segment.skip + pos)
        for segment in chain.from_iterable(bins)
        for pos in range(segment.length)
    ]
    assert sorted(assigned) == [
        (piece, pos) for piece, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(
        0
        < min(segment.length for segment in segments)
        <= sum(segment.length for segment in segments)
        <= 64
        for segments in bins
    )
    assert len(bins) <= -(-sum(lengths) // 64) * (1 + slack)


def test_mixed_lengths_pack_densely_without_splitting():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1.2)) % 2048 + 1 for _ in range(4000)]
    bins = pack_bins(lengths, 2048)
    assert sum(lengths) / (2048 * len(bins)) > 0.99 and sum(map(len, bins)) == len(
        lengths
    )


@pytest.mark.parametrize("length", [683, 1025, 1100, 2000])
def test_poorly_fitting_equal_lengths_are_split_after_few_differencing_passes(
    length, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        packing,
        "largest_differencing",
        lambda *args: calls.append(1) or largest_differencing(*args),
    )
    assert (
        8192 * length / (2048 * len(pack_bins([length] * 8192, 2048))) > 0.989
        and len(calls) < 10
    )


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    pad_id = 99_999
    texts = [text for _, text in generate_overlapping_corpus(11, size=60)]
    rows = list(
        enumerate(
            [
                *texts,
                "long " * 30_000,
                " a" * 255,
                "a <|endoftext|> b",
                *[" b" * 130] * 50,
            ]
        )
    )
    restored = {doc_id: {} for doc_id, _ in rows}
    for sequence in pack_documents(
        make_documents_df(spark, rows), path, 256, pad_id=pad_id, group_bytes=40_000
    ).collect():
        offset, ids = 0, np.frombuffer(sequence.ids, "<u4").tolist()
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.start not in restored[piece.doc_id]
            offset += piece.length
            restored[piece.doc_id][piece.start] = ids[piece.offset : offset]
        assert offset == sequence.length <= 256
        assert ids[offset:] == [pad_id] * (
            0 if offset.bit_count() == 1 else 256 - offset
        )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        indexed_tokens = [
            pair
            for start, ids in sorted(restored[doc_id].items())
            for pair in enumerate(ids, start)
        ]
        assert indexed_tokens == list(
            enumerate([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        )


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = generate_overlapping_corpus(12, size=30)
    path = tokenizer_file("byte_bpe_50k.json")
    packed_dfs = [
        pack_documents(
            make_documents_df(spark, rows).repartition(count), path, group_bytes=8000
        )
        for count in (1, 5)
    ]
    assert collect_multiset(packed_dfs[0]) == collect_multiset(packed_dfs[1])
    assert explode_pieces(packed_dfs[0]).filter("start = 0").count() == len(rows)
