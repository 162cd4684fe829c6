"""Test the metric-space Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscope.llm import jaccard_join, sketches
from shelfscope.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from shelfscope.llm.regions import Region, Search
from shelfscope.llm.tasks import lengths_to_bounds
from shelfscope.llm.words import mix64
from tests.llm.corpora import (
    Document,
    collect_multiset,
    make_documents_df,
    edited,
    random_words,
    generate_overlapping_corpus,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_connected_components(
    sets: list[tuple[int, set]], percent: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component by comparing every pair."""
    labels = {doc_id: doc_id for doc_id, _ in sets}
    for (left_id, left), (right_id, right) in combinations(sets, 2):
        if (
            left
            and labels[left_id] != labels[right_id]
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def expected_groups(rows: list[Document], width: int = 5, percent: int = 75) -> Counter:
    sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    labels = find_connected_components(
        [row for row in sets if row[0] is not None], percent
    )
    return Counter(
        (doc_id, len(shingles), labels.get(doc_id)) for doc_id, shingles in sets
    )


def expected_pairs(rows: list[Document]) -> dict[tuple[int, int], float]:
    canonical_ids, pairs = {}, {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        if shingles := frozenset(get_shingles(text, 5)):
            pairs[doc_id, canonical_ids.setdefault(shingles, doc_id)] = 1.0
    for (left, left_id), (right, right_id) in combinations(canonical_ids.items(), 2):
        if 4 * len(left & right) >= 3 * len(left | right):
            pairs[right_id, left_id] = max(
                pairs.get((right_id, left_id), 0), len(left & right) / len(left | right)
            )
    return {
        pair: similarity for pair, similarity in pairs.items() if pair[0] != pair[1]
    }


def generate_skewed_corpus() -> list[Document]:
    """Generate hundreds of exact and near-duplicates of one text, plus a chain of overlapping excerpts of another."""
    rng = random.Random(9)
    original = random_words(rng, 70)
    long_text = random_words(rng, 700)
    texts = [original] * 100 + [
        edited(rng, original, rng.randrange(1, 5), vocabulary=4) for _ in range(250)
    ]
    texts += [long_text[start : start + 120] for start in rng.sample(range(580), 70)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def generate_template_pages(count: int, near_copies: int) -> list[Document]:
    """Generate pages from a template in which every tenth word is a slot with ten variants.

    Each of the last ``near_copies`` pages differs from an earlier page in 1 to 7 slots.
    """
    rng = random.Random(12)
    page_variants = [rng.choices(range(10), k=20) for _ in range(count - near_copies)]
    for i in range(near_copies):
        changed_slots = rng.sample(range(20), i % 7 + 1)
        page_variants.append(
            [
                (variant + (slot in changed_slots)) % 10
                for slot, variant in enumerate(page_variants[i])
            ]
        )
    return [
        (
            doc_id,
            " ".join(
                f"w{position}-{variants[position // 10] if position % 10 == 9 else ''}"
                for position in range(204)
            ),
        )
        for doc_id, variants in enumerate(page_variants)
    ]


def make_region(sets: list[set[int]], percent: int, every_link: bool = False) -> Region:
    columns = {
        "doc_id": range(len(sets)),
        "n_shingles": [len(elements) for elements in sets],
        "apart": [0] * len(sets),
        "shingles": [
            np.array(list(elements), np.uint64).tobytes() for elements in sets
        ],
    }
    return Region.of(pa.table(columns), Search(percent, every_link))


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary"), [(5, 75, 5000), (2, 50, 12)]
)
def test_groups_match_brute_force(spark, width, percent, vocabulary):
    rows = generate_overlapping_corpus(8, size=200, vocabulary=vocabulary)
    groups_df = similarity_groups(
        make_documents_df(spark, rows), width, percent, shard_bytes=20_000
    )
    assert collect_multiset(groups_df) == expected_groups(rows, width, percent)


def test_splitting_and_tiling_oversized_regions_preserves_groups(spark, monkeypatch):
    calls = []
    for name in ("_divide", "_tiles"):
        func = getattr(jaccard_join, name)
        monkeypatch.setattr(
            jaccard_join,
            name,
            lambda *args, func=func: calls.append(func.__name__) or func(*args),
        )
    rows = generate_skewed_corpus()
    assert collect_multiset(
        similarity_groups(make_documents_df(spark, rows), task_weight=20_000)
    ) == expected_groups(rows)
    assert set(calls) == {"_divide", "_tiles"}


@pytest.mark.parametrize(
    "rows",
    [generate_overlapping_corpus(8), generate_skewed_corpus(), []],
    ids=["odd", "crowded", "empty"],
)
def test_pairs_match_brute_force(spark, rows):
    actual = similar_pairs(make_documents_df(spark, rows), task_weight=20_000).collect()
    expected = expected_pairs(rows)
    assert len(actual) == len(expected)
    assert {
        (pair.doc_id, pair.partner): pair.similarity for pair in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize("percent", [50, 75, 90])
@pytest.mark.parametrize("seed", range(8))
def test_voronoi_partitioning_finds_pairs_across_cell_boundaries(seed, percent):
    rng = random.Random(seed)
    starts = rng.sample(range(1000 * (100 - percent) // 25), 150)
    sets = [set(range(start, start + rng.randrange(50, 70))) for start in starts]
    expected = find_connected_components(list(enumerate(sets)), percent)
    assert make_region(sets, percent).components(0).tolist() == list(expected.values())

    matches = make_region(sets, percent, every_link=True).matches(0)
    actual_pairs = {
        frozenset((left_id, right_id))
        for left_id, neighbors, _ in matches
        for right_id in neighbors
        if right_id != left_id
    }
    assert actual_pairs == {
        frozenset((left_id, right_id))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    }


def test_near_duplicate_cluster_needs_only_pivot_comparisons(monkeypatch):
    comparisons = []
    original_compare = Region._compare
    monkeypatch.setattr(
        Region,
        "_compare",
        lambda region, member: comparisons.append(1)
        or original_compare(region, member),
    )
    sets = [set(range(100)) ^ {i % 100, 100 + i} for i in range(2000)]
    assert set(make_region(sets, 75).components(0)) == {0}
    assert len(comparisons) <= 16


def test_templated_texts_just_below_threshold_produce_no_candidates(spark):
    template = " ".join(f"same{i}" for i in range(84))
    rows = [
        (doc_id, " ".join([template, *(f"own{doc_id}-{i}" for i in range(14))]))
        for doc_id in range(300)
    ]
    sets_df = jaccard_join._profile_corpus(
        make_documents_df(spark, rows), 5, 75, shard_bytes=100_000
    ).sets
    assert sets_df.count() == len(rows)
    assert jaccard_join._assign_candidate_groups(sets_df, 75).isEmpty()


def test_tiles_only_template_pages_with_a_near_neighbor(spark, monkeypatch):
    tiled_set_counts = []
    original_tiled = jaccard_join.tiled

    def tiled_spy(members_df, *args):
        tiled_set_counts.append(members_df.select("set_id").distinct().count())
        return original_tiled(members_df, *args)

    monkeypatch.setattr(jaccard_join, "tiled", tiled_spy)
    rows = generate_template_pages(500, near_copies=28)
    expected = expected_groups(rows)
    assert (
        collect_multiset(similarity_groups(make_documents_df(spark, rows))) == expected
    )
    assert sum(doc_id != component for doc_id, _, component in expected) == 20
    assert 40 <= max(tiled_set_counts) <= 60


@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=8),
    st.integers(1, 100),
)
def test_sketch_filter_has_no_false_negatives(sets, percent):
    doc_freq = Counter(element for elements in sets for element in elements)
    shared_elements = [
        [element for element in elements if doc_freq[element] > 1] for elements in sets
    ]
    sizes, shared_sizes = (
        np.array(list(map(len, collection))) for collection in (sets, shared_elements)
    )
    bits = sketches.build_sketches(
        mix64(np.array(sum(shared_elements, []), np.uint64)),
        lengths_to_bounds(shared_sizes),
        np.ones_like(sizes),
    )
    budgets = sketches.compute_hamming_budgets(sizes, shared_sizes, percent)
    for pair in map(list, combinations(range(len(sets)), 2)):
        left, right = sets[pair[0]], sets[pair[1]]
        if 100 * len(left & right) >= percent * len(left | right):
            assert sketches.compute_candidate_mask(
                bits[pair, None], budgets[pair], np.zeros(2, int), np.array([0])
            ).all()


def test_shingles_long_texts_across_block_boundaries(spark):
    rng = random.Random(13)
    words = random_words(rng, 60_000)
    texts = [
        " ".join(words),
        "\n".join(edited(rng, words, 300)),
        " ".join(words[:30_000]),
    ]
    rows = list(
        enumerate(
            [
                *texts,
                "x" * 600_000,
                f"few{' ' * 600_000}words",
                "few words",
                "a b c d e " * 60_000,
            ]
        )
    )
    assert collect_multiset(
        similarity_groups(make_documents_df(spark, rows))
    ) == expected_groups(rows)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_group(spark):
    rows = [
        (3, "a b c d e f g"),
        (2, "A B C D E F G h"),
        (4, "a b c d e f g h i"),
        (5, "a b c d e f"),
        (5, "a b c d e f"),
        (6, "É short"),
        (7, "é short"),
        (8, "é  SHORT"),
        (9, ""),
        (10, ""),
        (None, "a b c d e f g"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(2,), (5,), (6,), (7,), (9,), (10,), (None,)]
    )
