"""Test word-window, byte-window and line deduplication against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import suffix_dedup
from shelfscope.llm.line_dedup import remove_repeated_lines, deduplicate_lines
from shelfscope.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from shelfscope.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    Document,
    collect_multiset,
    make_documents_df,
    edited,
    random_words,
    generate_overlapping_corpus,
)


def covered_positions(
    rows: list[Document], tokenize: Callable[[bytes], Sequence], window: int
) -> Iterator[tuple[int | None, Sequence, set[int]]]:
    """Yield each row's ID, its tokens and the positions covered by windows that also occur under a smaller ID."""
    tokenized_rows = [
        (doc_id, tokenize((text or "").encode())) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            min_doc_ids.setdefault(tokens[start : start + window], doc_id)
    for doc_id, tokens in tokenized_rows:
        starts = range(len(tokens) - window + 1) if doc_id is not None else []
        duplicate_starts = (
            start
            for start in starts
            if min_doc_ids[tokens[start : start + window]] < doc_id
        )
        yield doc_id, tokens, {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }


def expected_words(rows: list[Document], window: int) -> Counter:
    return Counter(
        (
            doc_id,
            len(words),
            len(removed),
            b" ".join(w for pos, w in enumerate(words) if pos not in removed).decode(),
        )
        for doc_id, words, removed in covered_positions(
            rows, lambda text: tuple(text.split()), window
        )
    )


def expected_bytes(rows: list[Document], window: int) -> Counter:
    return Counter(
        (
            doc_id,
            len(data),
            len(removed),
            sum(pos - 1 not in removed for pos in removed),
            bytes(byte for pos, byte in enumerate(data) if pos not in removed),
        )
        for doc_id, data, removed in covered_positions(rows, bytes, window)
    )


def generate_hot_key_and_long_text_corpus() -> list[Document]:
    """Generate exact and near duplicates, one phrase in many contexts, and a long text whose ending is duplicated."""
    rng = random.Random(5)
    original, phrase, long_text = (
        random_words(rng, count) for count in (40, 3, 20_000)
    )
    texts = [original] * 150 + [edited(rng, original, 2) for _ in range(150)]
    texts += [
        random_words(rng, 3, 9) + phrase + random_words(rng, 3, 9) for _ in range(150)
    ]
    texts += [long_text, edited(rng, long_text, 20), long_text[-70:]]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("rows", "window"),
    [
        (generate_overlapping_corpus(1), 13),
        (generate_overlapping_corpus(2, vocabulary=6), 5),
        (generate_hot_key_and_long_text_corpus(), 13),
    ],
    ids=["tangled", "full of cycles", "hot and long"],
)
def test_word_window_dedup_matches_brute_force(spark, rows, window):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, shard_bytes=20_000
    )
    assert collect_multiset(deduped_df.drop("text")) == expected_words(rows, window)


def test_sharded_long_document_with_internal_and_external_duplicates_matches_brute_force(
    spark,
):
    rng = random.Random(11)
    chapter = random_words(rng, 30_000)
    quotation = random_words(rng, 9_000)
    texts = [quotation, chapter + quotation + chapter[:5000], chapter[14_990:15_400]]
    rows = list(enumerate(map("\n".join, texts)))
    docs_df = make_documents_df(spark, rows)
    assert collect_multiset(
        remove_repeated_passages(docs_df, shard_bytes=30_000).drop("text")
    ) == expected_words(rows, 13)
    deduped_df = suffix_dedup.remove_repeated_bytes(docs_df, shard_bytes=30_000)
    assert collect_multiset(deduped_df.drop("text")) == expected_bytes(rows, 50)


def test_paths_are_maximal_and_end_at_graph_branches(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "x a b c d e f g y"),
        (3, "d e f g z"),
        (4, "p q r s t"),
        (5, "u p q r s t"),
    ]
    assert collect_multiset(
        find_repeated_passages(make_documents_df(spark, rows), window=3)
    ) == Counter([(2, 1, 6, 1, 0), (2, 4, 8, 1, 3), (3, 0, 4, 1, 3), (5, 1, 6, 4, 0)])


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=80).map(bytes) | st.binary(),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    suffix_array = build_suffix_array(text, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert build_lcp_array(text, suffix_array, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]


@pytest.mark.parametrize(
    ("rows", "window"),
    [
        (generate_overlapping_corpus(3), 50),
        (generate_overlapping_corpus(4, vocabulary=6), 7),
        (generate_overlapping_corpus(5, size=8), 1),
    ],
    ids=["tangled", "short windows", "single bytes"],
)
def test_byte_window_dedup_matches_brute_force(spark, rows, window):
    deduped_df = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, rows), window, shard_bytes=20_000
    )
    assert collect_multiset(deduped_df.drop("text")) == expected_bytes(rows, window)


def test_skewed_keys_are_split_without_missing_duplicates(spark, monkeypatch):
    calls, original_search = [], suffix_dedup._search
    monkeypatch.setattr(
        suffix_dedup,
        "_search",
        lambda *args, **kwargs: calls.append(1) or original_search(*args, **kwargs),
    )
    rng = random.Random(6)
    contexts = [(rng.randbytes(9).hex(), rng.choice("ab") * 18) for _ in range(900)]
    rows = generate_hot_key_and_long_text_corpus()
    rows += list(
        enumerate(
            (
                f"{left}the same thirty-four bytes in many{right}"
                for left, right in contexts
            ),
            1000,
        )
    )
    deduped_df = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, rows), shard_bytes=200_000, array_bytes=20_000
    )
    assert collect_multiset(deduped_df.drop("text")) == expected_bytes(rows, 50)
    assert len(calls) == 3


def test_byte_matches_require_full_window_within_one_document(spark):
    text = "".join(map(chr, range(40, 90)))
    rows = [(1, text[:25]), (2, text[25:]), (3, text), (4, text[:49]), (5, f"é{text}é")]
    deduped_df = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, rows)
    ).filter("n_removed > 0")
    assert collect_multiset(deduped_df, "doc_id", "kept_bytes") == {
        (5, "éé".encode()): 1
    }


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(7)
    line_pool = ["menu", "home", "Home", "", " \r", "é"]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(12))))
        for doc_id in range(60)
    ]
    expected, seen = Counter(), set()
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                removed.update(range(start, start + 3))
            seen.add(window)
        deduped_text = "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
        expected[doc_id, len(lines), len(removed), deduped_text] += 1
    assert (
        collect_multiset(
            remove_repeated_lines(make_documents_df(spark, rows[::-1])).drop("text")
        )
        == expected
    )


def test_line_dedup_handles_edge_case_rows(spark):
    boilerplate = "a\nb\nc"
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, boilerplate),
        (1, boilerplate),
        (None, boilerplate),
        (2, None),
        (3, ""),
        (4, boilerplate),
        (5, f"{long_text}\n{boilerplate}"),
        (6, "ab\n\nc"),
    ]
    assert collect_multiset(
        remove_repeated_lines(make_documents_df(spark, rows)),
        "doc_id",
        "n_lines",
        "n_removed",
    ) == Counter(
        [
            (1, 3, 0),
            (1, 3, 0),
            (None, 3, 0),
            (2, 0, 0),
            (3, 1, 0),
            (4, 3, 3),
            (5, 50_003, 3),
            (6, 3, 0),
        ]
    )
    assert collect_multiset(
        deduplicate_lines(make_documents_df(spark, rows))
    ) == Counter([*rows[:5], (5, long_text), rows[7]])
