"""Test the quality classifier on unseen documents, using synthetic prose and spam."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import quality
from shelfscope.llm.quality import TrainingConfig, train_quality_model
from tests.llm.corpora import collect_multiset, make_documents_df, random_words

SMALL_TRAINING_CONFIG = TrainingConfig(
    feature_bits=14, learners=3, updates_per_epoch=100
)


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Return (text, label) pairs. Some negative examples differ from positive ones only in the order of two words."""
    rng = random.Random(seed)
    styles = [
        (lambda word: f"{word} read more", 1),
        (lambda word: word, 1),
        (lambda word: f"{word} more read", 0),
        (lambda word: f"{word.upper()}!!", 0),
    ]
    sampled_styles = rng.choices(styles, k=count)
    return [
        (" ".join(map(style, random_words(rng, rng.randrange(10, 80)))), label)
        for style, label in sampled_styles
    ]


def tables(spark, examples):
    labels_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(examples)), "quality": [row[1] for row in examples]}
        )
    )
    return make_documents_df(spark, enumerate(text for text, _ in examples)), labels_df


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        *tables(spark, generate_labelled_texts(1, 600)), training=SMALL_TRAINING_CONFIG
    )


def test_unseen_documents_are_classified_correctly(spark, model):
    test_examples = generate_labelled_texts(2, 200)
    predicted = dict(
        model.score(tables(spark, test_examples)[0])
        .select("doc_id", "predicted")
        .collect()
    )
    assert (
        np.mean(
            [
                predicted[doc_id] == label
                for doc_id, (_, label) in enumerate(test_examples)
            ]
        )
        >= 0.98
    )


def test_score_uses_full_text_and_only_intercept_for_blank_text(spark, model):
    prose = " ".join(random_words(random.Random(3), 3000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose),
        (5, f"{prose} {'BUY!! NOW!! ' * 200_000}"),
        (None, prose),
    ]
    scores = dict(
        model.score(make_documents_df(spark, rows)).select("doc_id", "score").collect()
    )
    assert (
        scores[1]
        == scores[2]
        == scores[3]
        == pytest.approx(1 / (1 + math.exp(-model.weights[0])))
    )
    assert scores[5] < quality.QUALITY_THRESHOLD < scores[4] == scores[None]
    assert collect_multiset(model.accepted(make_documents_df(spark, rows[3:5]))) == {
        rows[3]: 1
    }


def test_training_is_invariant_to_partitioning_duplicates_and_nulls(spark, model):
    docs_df, labels_df = tables(spark, generate_labelled_texts(1, 600))
    invalid_labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (9999, 0)], labels_df.schema
    )
    retrained = train_quality_model(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df).union(invalid_labels_df),
        training=SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_training_examples_respect_limit(spark):
    assert (
        quality._build_training_examples(
            *tables(spark, generate_labelled_texts(1, 50)), "quality", limit=20
        ).count()
        == 20
    )


def test_unmatched_labels_do_not_count_toward_limit(spark):
    docs_df, labels_df = tables(spark, generate_labelled_texts(1, 200))
    assert (
        quality._build_training_examples(
            docs_df.filter("doc_id < 25"), labels_df, "quality", limit=20
        ).count()
        == 20
    )


def test_empty_training_set_gives_neutral_scores(spark):
    docs_df, labels_df = tables(spark, generate_labelled_texts(1, 3))
    assert collect_multiset(
        train_quality_model(
            docs_df, labels_df.limit(0), training=SMALL_TRAINING_CONFIG
        ).score(docs_df),
        "score",
    ) == {(0.5,): 3}


def test_updates_match_ftrl_proximal_rule():
    config = TrainingConfig(feature_bits=8, updates_per_epoch=5)
    example = pa.table({"doc_id": [1], "text": ["buy buy now"], "target": [0.0]})
    ((features, values),) = quality._iter_sparse_rows(example["text"], config)
    z, n = [0.0] * len(values), [0.0] * len(values)
    for _ in range(5):
        weights = [
            (
                -(z_i - math.copysign(config.l1, z_i))
                / ((config.beta + n_i**0.5) / config.alpha + config.l2)
                if abs(z_i) > config.l1
                else 0.0
            )
            for z_i, n_i in zip(z, n, strict=True)
        ]
        prediction = 1 / (1 + math.exp(-np.dot(weights, values)))
        for i, gradient in enumerate(prediction * values):
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5)
                / config.alpha
                * weights[i]
            )
            n[i] += gradient**2
    state = quality._update_ftrl_state(example, np.zeros((2, 256)), config, seed=0)
    np.testing.assert_allclose(state[:, features], [z, n])


def reference_features(text: str) -> dict:
    """Return the intercept plus word and word-shape unigrams and bigrams, weighted by sqrt(relative frequency)."""

    def get_char_class(char: str) -> str:
        is_lowercase = char.islower() or not char.isascii()
        return (
            "a"
            if is_lowercase
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )

    words = text.split(" ")
    shapes = [
        (get_char_class(word[0]), get_char_class(word[-1]), word == prev_word)
        for prev_word, word in pairwise([None, *words])
    ]
    counts = Counter([None, *words, *shapes, *pairwise(words), *pairwise(shapes)])
    return {
        ngram: math.sqrt(count / counts.total()) for ngram, count in counts.items()
    } | {None: 1.0}


def test_scores_match_reference_learner_on_unhashed_features(spark):
    rng = random.Random(6)
    config = TrainingConfig(feature_bits=20, learners=1, epochs=2, updates_per_epoch=12)
    words = ["the", "Cat", "sat.", "BUY!!", "42", "été"]
    examples = [(" ".join(rng.choices(words, k=6)), i % 2) for i in range(12)]
    z, n = Counter(), Counter()

    def compute_weight(ngram) -> float:
        thresholded_z = math.copysign(max(abs(z[ngram]) - config.l1, 0), z[ngram])
        return -thresholded_z / (
            (config.beta + math.sqrt(n[ngram])) / config.alpha + config.l2
        )

    def score(text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(ngram) * value
                    for ngram, value in reference_features(text).items()
                )
            )
        )

    for epoch in range(config.epochs):
        for text, label in (
            examples[i] for i in np.random.default_rng(epoch).permutation(12)
        ):
            error = score(text) - label
            for ngram, value in reference_features(text).items():
                updated_n = n[ngram] + (error * value) ** 2
                z[ngram] += error * value - (
                    updated_n**0.5 - n[ngram] ** 0.5
                ) / config.alpha * compute_weight(ngram)
                n[ngram] = updated_n

    docs_df, labels_df = tables(spark, examples)
    scores = dict(
        train_quality_model(docs_df, labels_df, training=config)
        .score(docs_df)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: score(text) for doc_id, (text, _) in enumerate(examples)}
    )
