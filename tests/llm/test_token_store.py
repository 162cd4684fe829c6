"""Tests for the perfect hash function and for round-tripping documents through binary shards and their index."""

from __future__ import annotations

import random
import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import queries, token_store
from shelfscope.llm.perfect_hash import (
    compute_buckets,
    find_displacements,
    compute_fingerprints,
    compute_slots,
)
from shelfscope.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_overlapping_corpus,
    tokenizer_file,
)

TEXTS = [
    *(text for _, text in generate_overlapping_corpus(5, size=40)),
    "a<|endoftext|> b",
    "long " * 200_000,
]
KEYS = [
    -(2**63),
    2**63 - 1,
    *random.Random(5).sample(range(-500, 500, 2), len(TEXTS) - 2),
]
ROWS = list(zip(KEYS, TEXTS, strict=True))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def write(docs_df, folder, **options) -> TokenStore:
    defaults = {"shard_bytes": 4000, "keys_per_index": 10}
    return write_token_store(
        docs_df, str(folder), tokenizer_file("byte_bpe_50k.json"), **defaults | options
    )


def read_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.glob("[!.]*")}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tokens") / "100% of them"
    write(
        make_documents_df(spark, ROWS).selectExpr(
            "*", "1 AS shard", "2 AS size", "3 AS text_key", "4 AS `a.b`"
        ),
        folder,
    )
    return folder


@settings(deadline=None)
@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1)
    | st.integers(1, 20_000).map(range)
)
def test_perfect_hash_is_minimal_and_collision_free(keys):
    fingerprints = compute_fingerprints(np.array(list(keys)))
    displacements = find_displacements(fingerprints)
    slots = compute_slots(
        fingerprints, displacements[compute_buckets(fingerprints, len(keys))], len(keys)
    )
    assert (
        sorted(slots) == list(range(len(keys)))
        and displacements.nbytes <= 2 * len(keys) + 4
    )


def test_shards_contain_only_token_ids_in_key_order(stored, ids_of):
    shards = [np.fromfile(file, "<u2") for file in sorted(stored.glob("shard-*.bin"))]
    expected = [token_id for _, text in sorted(ROWS) for token_id in ids_of(text)]
    assert len(shards) > 5 and np.concatenate(shards).tolist() == expected
    store = TokenStore.open(str(stored))
    start = len(shards[0]) - 3
    assert store.window(start, 9000).tolist() == expected[start : start + 9000]
    assert store.window(len(expected) - 1, 5).tolist() == [0] and not len(
        store.window(len(expected), 5)
    )


def test_lookup_takes_three_reads_and_missing_keys_skip_shards(
    stored, ids_of, monkeypatch
):
    store = TokenStore.open(str(stored))
    read_sizes = []

    class ReadTrackingFile(pa.OSFile):
        def read_at(self, nbytes, offset):
            read_sizes.append(nbytes)
            return super().read_at(nbytes, offset)

    monkeypatch.setattr(token_store, "opened", ReadTrackingFile)
    for doc_id, text in ROWS:
        assert store.get(doc_id).tolist() == ids_of(text)
        assert read_sizes[-3:] == [4, 28, 2 * len(ids_of(text))]
    assert len(read_sizes) == 3 * len(ROWS)
    assert all(store.get(missing_key) is None for missing_key in range(-499, 500, 2))
    assert set(read_sizes[3 * len(ROWS) :]) == {4, 28}


def test_fetch_deduplicates_keys_and_skips_missing_keys(spark, stored, ids_of):
    keys_df = make_documents_df(
        spark, [(key, None) for key in [*KEYS, *KEYS, None, *range(-499, 500, 2)]]
    )
    sorted_docs = [
        (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text in sorted(ROWS)
    ]
    offsets = accumulate((len(ids) for _, ids in sorted_docs[:-1]), initial=0)
    assert collect_multiset(TokenStore.open(str(stored)).fetch(keys_df)) == Counter(
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, ids), start in zip(sorted_docs, offsets, strict=True)
    )


def test_output_is_identical_for_reordered_rows_on_mounted_path(
    spark, stored, mounted, tmp_path
):
    write(make_documents_df(spark, ROWS[::-1]).repartition(5), f"{mounted}/again")
    assert read_files(tmp_path / "again") == read_files(stored)
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, ROWS), stored)


def test_rows_with_same_doc_id_are_concatenated_and_null_ids_sort_first(
    spark, ids_of, tmp_path
):
    same_id_texts = [f"text number {i}" for i in [1, *range(40)]]
    docs_df = make_documents_df(
        spark, [(9, "last"), (None, "keyless"), *((5, text) for text in same_id_texts)]
    )
    store = write(docs_df, tmp_path, shard_bytes=300, end_id=70_000)
    ids = store.get(5)
    parts = [
        [*part[:-1], 0]
        for part in np.split(ids, np.flatnonzero(ids == 70_000)[:-1] + 1)
    ]
    assert len(store.shard_tokens) > 3 and sorted(parts) == sorted(
        map(ids_of, same_id_texts)
    )
    null_key_length = len(ids_of("keyless"))
    assert store.window(0, null_key_length - 1).tolist() == ids_of("keyless")[:-1]
    assert collect_multiset(store.fetch(docs_df), "doc_id", "start", "ids") == Counter(
        [
            (5, null_key_length, ids.tobytes()),
            (9, null_key_length + len(ids), store.get(9).tobytes()),
        ]
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write(make_documents_df(spark, []), tmp_path, shard_bytes=None)
    assert (
        store.get(1) is None
        and store.fetch(make_documents_df(spark, ROWS[:3])).isEmpty()
        and not len(store.window(0, 5))
    )


def test_fetch_fails_on_truncated_shard(spark, stored, tmp_path):
    shard = Path(shutil.copytree(stored, tmp_path / "copy"), "shard-0000001.bin")
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(Exception, match="shard-0000001.bin does not have the size"):
        TokenStore.open(str(shard.parent)).fetch(
            make_documents_df(spark, ROWS)
        ).collect()


def test_query_round_trips_all_sample_documents(spark, sample_folder, ids_of):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    ids = [np.array(ids_of(text), "<u4") for text in docs["text"].to_pylist()]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    expected = zip(
        docs["doc_id"].to_pylist(),
        offsets,
        map(len, ids),
        map(zlib.crc32, ids),
        strict=True,
    )
    assert collect_multiset(queries.token_store(spark, sample_folder)) == Counter(
        expected
    )
