"""Candidate pruning keeps matching exact without scoring every item that shares a word. All texts are synthetic."""

from __future__ import annotations

import random

from shelfscope.models import matching, queries
from tests.builders import product, rows_of
from tests.test_models import brute_force_best_match, make_description_panel


def test_descriptions_of_common_words_are_not_scored_against_every_item(
    spark, monkeypatch
):
    pair_counts = []
    original_scored = matching._scored
    monkeypatch.setattr(
        matching,
        "_scored",
        lambda df, *args: pair_counts.append(df.count()) or original_scored(df, *args),
    )
    products = [product(i, [], item_name=f"B{i}X COLA LIGHT") for i in range(100)]
    texts = [(f"cola light pk{i}", 999) for i in range(100)]
    matches = queries.match_descriptions_to_items(
        spark, make_description_panel(spark, texts, products)
    )
    assert rows_of(matches, "proposed_item_id") == {(0,): 100}
    assert sum(pair_counts) <= 5 * len(texts)


def test_long_descriptions_are_not_scored_against_items_with_too_few_words(
    spark, monkeypatch
):
    pair_counts = []
    original_scored = matching._scored
    monkeypatch.setattr(
        matching,
        "_scored",
        lambda df, *args: pair_counts.append(df.count()) or original_scored(df, *args),
    )
    words = [f"W{i}X" for i in range(10, 30)]
    products = [product(i, [], item_name=f"{words[i % 20]} B{i}X") for i in range(100)]
    products += [
        product(100 + i, [], item_name=f"{word} C{i}X")
        for i, word in enumerate(words[10:] * 2)
    ]
    products += [product(999, [], item_name=" ".join(words[:10]))]
    matches = queries.match_descriptions_to_items(
        spark, make_description_panel(spark, [(" ".join(words), 0)], products)
    )
    assert rows_of(matches, "proposed_item_id") == {(999,): 1}
    assert pair_counts[-1] == 0


def test_long_description_matches_agree_with_brute_force(spark):
    words = [f"W{i}X" for i in range(30)]
    rng = random.Random(2)
    items = [(rng.sample(words, rng.randint(2, 5)), []) for _ in range(40)]
    texts = [" ".join(rng.sample(words, length)) for length in range(7, 20)]
    products = [
        product(item_id, [], item_name=" ".join(name))
        for item_id, (name, _) in enumerate(items)
    ]
    matches = queries.match_descriptions_to_items(
        spark, make_description_panel(spark, [(text, 999) for text in texts], products)
    )
    proposals = {
        row.description: (row.proposed_item_id, row.similarity)
        for row in matches.collect()
    }
    vocabulary = {word for name, _ in items for word in name}
    assert proposals == {
        text: brute_force_best_match(vocabulary.intersection(text.split()), items)
        for text in texts
    }
