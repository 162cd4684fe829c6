"""Test decontamination against a brute-force reference and handwritten cases, using synthetic benchmark items."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from shelfscope.llm import decontamination
from shelfscope.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_hit_spans,
)
from shelfscope.llm.words import TokenizedTexts
from tests.llm.corpora import (
    Document,
    collect_multiset,
    make_documents_df,
    generate_overlapping_corpus,
)


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_hits(rows: list[Document], items: list[Document]) -> Counter:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + 13, len(words)) + 1):
                if words[start:stop] in ngram_index:
                    hit_positions.update(range(start, stop))
                    matched_ids |= ngram_index[words[start:stop]]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            len(words),
            tuple(sorted(hit_positions)),
            len(hit_positions),
            item_ids,
            0 < len(words) <= 20 * len(hit_positions),
        ] += 1
    return expected


@pytest.mark.parametrize(
    "broadcast_bytes",
    [decontamination.BROADCAST_BYTES, 1500],
    ids=["whole", "in parts"],
)
def test_hits_match_brute_force(spark, broadcast_bytes):
    rows = generate_overlapping_corpus(10)
    items = [(i * 3, text.replace(" ", ", ")) for i, (_, text) in enumerate(rows[:6])]
    items += [
        (100, rows[0][1]),
        (100, "One!"),
        (101, "ha ha"),
        (102, "..."),
        (103, None),
        (None, "own3 OWN4"),
    ]
    rows.append((-999, "filler " * 200_000 + rows[0][1]))
    benchmark_df = make_documents_df(spark, items, "item_id")
    marked_df = mark_contamination(
        make_documents_df(spark, rows), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert collect_multiset(marked_df.drop("text")) == expected_hits(rows, items)


def test_sharded_benchmark_stores_only_hits_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "first second"),
        (None, "second third"),
        (1, "third"),
        (1, "third"),
        (1, "clean"),
        (2, None),
    ]
    items = [(1, "first"), (2, "second"), (3, "third")]
    marked_df = mark_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, "item_id"),
        broadcast_bytes=1,
    )
    assert collect_multiset(marked_df.drop("text")) == expected_hits(rows, items)
    stored_df = spark.read.parquet(*marked_df.inputFiles())
    assert "text" not in stored_df.columns and stored_df.count() == 3


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    rows = [
        (1, "secret " + "x " * 19),
        (2, "secret " + "x " * 20),
        (3, None),
        (4, "secrets"),
    ]
    assert collect_multiset(
        drop_contaminated(
            make_documents_df(spark, rows),
            make_documents_df(spark, [(1, "Secret?")], "item_id"),
        )
    ) == Counter(rows[1:])
    assert collect_multiset(
        drop_contaminated(
            make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
        )
    ) == Counter(rows)


def test_removes_hit_spans_from_original_text(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "Été: What, is 2+2? Yes.\nwhat is 2 2"), (2, "What is it?"), (3, None)],
    )
    cleaned_df = remove_hit_spans(
        mark_contamination(
            docs_df, make_documents_df(spark, [(1, "what is 2 + 2")], "item_id")
        )
    )
    assert collect_multiset(cleaned_df, "kept_text") == Counter(
        [("Été: ? Yes.\n",), ("What is it?",), (None,)]
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "window_hashes",
        lambda _, starts, width: np.zeros(len(starts), np.uint64),
    )
    index = decontamination._BenchmarkIndex([("1", b"a b"), ("2", b"c d")], window=13)
    assert list(index.scan([b"x y c d"])) == [(4, [2, 3], ["2"])]
