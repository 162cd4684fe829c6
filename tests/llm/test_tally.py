"""Test global fingerprint counts against a local reference, and the integer encoding of shuffle payloads."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import byte_planes, tally
from shelfscope.llm.frames import to_working_copy
from shelfscope.llm.jaccard_join import _ShardShingles, similarity_groups
from shelfscope.llm.substring_dedup import remove_repeated_passages
from shelfscope.llm.suffix_dedup import remove_repeated_bytes
from shelfscope.llm.tasks import lengths_to_bounds, iter_utf8_bytes
from shelfscope.llm.words import word_pieces
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_overlapping_corpus,
)

NUMBERS = st.integers(0, 63).flatmap(lambda bits: st.integers(0, 2**bits - 1))


@pytest.mark.parametrize(
    ("shard_bytes", "with_homes"),
    [(1500, True), (1500, False), (tally.SHARD_BYTES, True)],
)
def test_each_shard_receives_global_document_frequencies(
    spark, shard_bytes, with_homes
):
    def counts_to_table(_shard, _fingerprints, global_counts):
        return pa.table(
            {
                "hash": global_counts.distinct.view(np.int64),
                "texts": global_counts.counts,
                "home": global_counts.homes,
            }
        )

    rows = [
        *generate_overlapping_corpus(21),
        *((5000 + i, "very common words") for i in range(300)),
    ]
    texts_df = to_working_copy(make_documents_df(spark, rows))
    extract_shingles = partial(_ShardShingles, width=3)
    schema = "hash long, texts long, home long"
    results = set(
        tally.map_with_global_counts(
            texts_df,
            extract_shingles,
            counts_to_table,
            schema,
            shard_bytes,
            with_homes=with_homes,
        ).collect()
    )

    shingles = extract_shingles([(text or "").encode() for _, text in rows])
    expected = Counter(
        value
        for value, _ in set(
            zip(shingles.hashes.view(np.int64).tolist(), shingles.rows, strict=True)
        )
    )
    assert sorted((row.hash, row.texts) for row in results) == sorted(expected.items())
    assert all((row.home >= 0) == (row.texts > 1) for row in results)


@pytest.mark.parametrize(
    "shard_bytes", [1500, 400], ids=["many shards", "texts in pieces"]
)
@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, remove_repeated_bytes, similarity_groups]
)
def test_results_are_independent_of_shard_size(spark, operator, shard_bytes):
    docs_df = make_documents_df(spark, generate_overlapping_corpus(22, size=60))
    assert collect_multiset(
        operator(docs_df, shard_bytes=shard_bytes)
    ) == collect_multiset(operator(docs_df))


def test_long_text_is_split_across_shards(spark):
    def measure_shard_size(shard, _fingerprints, _global_counts):
        return pa.table({"size": [sum(map(len, iter_utf8_bytes(shard["text"])))]})

    texts_df = to_working_copy(
        make_documents_df(spark, [(1, " ".join(map(str, range(100_000))))])
    )
    sizes_df = tally.map_with_global_counts(
        texts_df,
        partial(_ShardShingles, width=1),
        measure_shard_size,
        "size long",
        20_000,
        cut=word_pieces,
    )
    max_size, total_size = sizes_df.selectExpr("max(size)", "sum(size)").first()
    assert max_size < total_size / 8


@given(st.text("ab \n\x0b\x1c\xa0", max_size=60), st.integers(1, 12), st.integers(1, 4))
def test_each_word_window_appears_in_exactly_one_chunk(text, size, width):
    def get_windows(chunk, start):
        words = chunk.split()
        return [
            (start + pos, words[pos : pos + width])
            for pos in range(len(words) - width + 1)
        ]

    chunks = word_pieces(text.encode(), size, overlap=width - 1)
    assert [
        window for start, chunk in chunks for window in get_windows(chunk, start)
    ] == get_windows(text.encode(), 0)


@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=8).map(sorted), max_size=5))
def test_integer_and_delta_encodings_round_trip(slices):
    values = np.array(sum(slices, []), np.int64)
    bounds = lengths_to_bounds(list(map(len, slices)))
    for decoded_values, decoded_bounds in (
        byte_planes.unpack_integers(byte_planes.pack_integers(values, bounds)),
        byte_planes.unpack_deltas(byte_planes.pack_deltas(values, bounds)),
    ):
        assert (decoded_values.tolist(), decoded_bounds.tolist()) == (
            values.tolist(),
            bounds.tolist(),
        )


def test_small_deltas_use_one_byte_each():
    encoded = byte_planes.pack_deltas(np.arange(300, 10_300, 100), np.array([0, 100]))
    assert encoded.to_pylist() == [
        (300).to_bytes(8, "little") + bytes([1] + [100] * 99)
    ]
