"""Test lattice sums against brute-force enumeration, and language identification on unseen synthetic text."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest

from shelfscope.llm.language import train_language_model
from shelfscope.llm.lattice import SECTION_BYTES, Lattice, LongWordLattice, Vocabulary
from tests.llm.corpora import collect_multiset, make_documents_df, tokenizer_file

SYLLABLES = {
    "north": ["sch", "ung", "keit", "ber", "en", "ü"],
    "south": ["ción", "ado", "que", "mi", "en", "ñ"],
    "east": ["ски", "на", "про", "𐌰"],
}


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def random_sentence(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_corpus_df(spark, seed: int, num_docs: int):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[6, 3, 1], k=num_docs)
    rows = [
        (doc_id, random_sentence(rng, language, 8), language)
        for doc_id, language in enumerate(languages)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    train_df = make_corpus_df(spark, 1, 200)
    invalid_df = spark.createDataFrame(
        [(1, None, "west"), (2, "12 !", "west"), (3, "text", None)], train_df.schema
    )
    return train_language_model(train_df.union(invalid_df), vocabulary)


@pytest.mark.parametrize("section_bytes", [1, 2, 3, 5, SECTION_BYTES])
def test_lattice_sums_over_all_segmentations(section_bytes):
    small_vocab = Vocabulary(
        [b" a", b"ab", b"aba", b"ba", b" ab", b"bab", "é".encode(), b"a b"]
    )
    words = [b"ababa", b"", b"a", "baéb".encode(), b"zz", b"bababazababab"]
    log_probs = np.log(np.random.default_rng(1).random(len(small_vocab.pieces)))
    lattice = Lattice(words, small_vocab, section_bytes)
    likelihoods = lattice.log_likelihoods(log_probs[lattice.pieces])
    posteriors = lattice.edge_posteriors(log_probs[lattice.pieces])
    for word_idx, word in enumerate(words):
        paths = [
            (math.exp(log_probs[path].sum()), path)
            for path in enumerate_segmentations(b" " + word, small_vocab.pieces)
        ]
        total = sum(weight for weight, _ in paths)
        assert likelihoods[word_idx] == pytest.approx(math.log(total))
        expected = sum(
            weight / total * np.bincount(path, minlength=len(log_probs))
            for weight, path in paths
        )
        word_mask = lattice.words == word_idx
        np.testing.assert_allclose(
            np.bincount(
                lattice.pieces[word_mask], posteriors[word_mask], len(log_probs)
            ),
            expected,
        )


@pytest.mark.parametrize("fragment_bytes", [1, 2, 7, 300, 10_000])
def test_long_word_lattice_matches_single_lattice(fragment_bytes):
    small_vocab = Vocabulary([b" a", b"ab", b"aba", b"ba", b"aaaa", b"bab"])
    word = (
        "".join(random.Random(3).choices("aabbz", k=300)).encode() + b"a" * 600 + b"zab"
    )
    models = np.log(np.random.default_rng(3).random((2, len(small_vocab.pieces))))
    full_lattice = Lattice([word], small_vocab)
    fragmented_lattice = LongWordLattice(word, small_vocab, fragment_bytes)
    likelihoods = [
        full_lattice.log_likelihoods(log_probs[full_lattice.pieces])[0]
        for log_probs in models
    ]
    np.testing.assert_allclose(fragmented_lattice.log_likelihoods(models), likelihoods)
    counts = np.bincount(
        full_lattice.pieces,
        full_lattice.edge_posteriors(models[0][full_lattice.pieces]),
        len(small_vocab.pieces),
    )
    np.testing.assert_allclose(fragmented_lattice.piece_counts(models[0]), counts)


def test_peak_memory_is_bounded_for_text_without_spaces(vocabulary):
    models = np.log(np.random.default_rng(4).random((1, len(vocabulary.pieces))))
    peaks = []
    for count in (30_000, 300_000):
        lattice = LongWordLattice(("漢字" * count).encode(), vocabulary)
        tracemalloc.start()
        lattice.log_likelihoods(models)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.1 * peaks[0] < 50 << 20


def test_training_and_scoring_match_brute_force(spark):
    small_vocab = Vocabulary([b" a", b"ab", b"aba", b"ba", b" b"])
    texts = {"x": "abab aba a ab abab", "y": "bba ba baab"}

    def get_weighted_paths(
        word: str, probs: np.ndarray
    ) -> list[tuple[float, list[int]]]:
        return [
            (probs[path].prod(), path)
            for path in enumerate_segmentations(f" {word}".encode(), small_vocab.pieces)
        ]

    joint = {}
    for language, text in texts.items():
        probs = np.full(len(small_vocab.pieces), 1 / len(small_vocab.pieces))
        for _ in range(3):
            counts = np.full(len(probs), 0.01)
            for paths in (get_weighted_paths(word, probs) for word in text.split()):
                for weight, path in paths:
                    np.add.at(counts, path, weight / sum(weight for weight, _ in paths))
            probs = counts / counts.sum()
        likelihoods = (
            sum(weight for weight, _ in get_weighted_paths(word, probs))
            for word in ("ab", "bab")
        )
        joint[language] = len(text.split()) * math.prod(likelihoods)

    trained_model = train_language_model(
        spark.createDataFrame(texts.items(), "lang string, text string").coalesce(1),
        small_vocab,
    )
    prediction = trained_model.identify(
        make_documents_df(spark, [(1, "AB, bab!")])
    ).first()
    assert prediction.lang_pred == max(joint, key=joint.get)
    assert 1 - prediction.score == pytest.approx(
        min(joint.values()) / sum(joint.values()), rel=1e-3
    )


def test_long_text_without_spaces_has_exact_likelihood_in_few_steps(vocabulary):
    lattice = Lattice(
        [("漢字" * count).encode() for count in (1, 2, 100_001)], vocabulary
    )
    log_probs = np.log(np.random.default_rng(2).random(len(vocabulary.pieces)))
    ll_single, ll_double, ll_long = lattice.log_likelihoods(log_probs[lattice.pieces])
    assert ll_long == pytest.approx(ll_single + 100_000 * (ll_double - ll_single))
    assert len(lattice._step_bounds) < 20


def test_sectioned_lattice_is_exact_when_all_pieces_overlap(vocabulary):
    words = [b"short", b"ta" * 5_000, b"a" * 3_001]
    log_probs = np.log(np.random.default_rng(4).random(len(vocabulary.pieces)))
    unsplit = Lattice(words, vocabulary, section_bytes=20_000)
    sectioned = Lattice(words, vocabulary)
    likelihoods = [
        lattice.log_likelihoods(log_probs[lattice.pieces])
        for lattice in (unsplit, sectioned)
    ]
    piece_counts = [
        np.bincount(lattice.pieces, lattice.edge_posteriors(log_probs[lattice.pieces]))
        for lattice in (unsplit, sectioned)
    ]
    np.testing.assert_allclose(*likelihoods)
    np.testing.assert_allclose(*piece_counts, rtol=1e-6)


def test_step_count_does_not_grow_with_word_length(vocabulary):
    short_lattice, long_lattice = (
        Lattice([b"a" * count], vocabulary) for count in (1_000, 200_000)
    )
    assert len(long_lattice._step_bounds) == len(short_lattice._step_bounds)


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == ["east", "north", "south"]
    np.testing.assert_allclose(np.exp(model.piece_logs).sum(axis=1), 1, rtol=1e-4)
    assert (
        model.identify(make_corpus_df(spark, 2, 200))
        .filter("lang_pred = lang AND score BETWEEN 0.9 AND 1")
        .count()
        == 200
    )


def test_identify_handles_edge_cases_and_long_texts(spark, model):
    rng = random.Random(3)
    mostly_south = f"{random_sentence(rng, 'north', 5_000)} {random_sentence(rng, 'south', 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 € ?!"),
        (4, "CIÓNADO!!"),
        (5, mostly_south),
        (None, "keitung" * 2_000),
    ]
    predictions_df = model.identify(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)"
    )
    assert collect_multiset(predictions_df) == Counter(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (4, "south", 1),
            (5, "south", 1),
            (None, "north", 1),
        ]
    )


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    same_text_df = spark.createDataFrame(
        [(1, "same", "b"), (2, "same", "a")], "doc_id long, text string, lang string"
    )
    tied_model = train_language_model(same_text_df, Vocabulary([]), iterations=1)
    assert collect_multiset(
        tied_model.identify(same_text_df), "lang_pred", "score"
    ) == {("a", 0.5): 2}
    untrained_model = train_language_model(
        same_text_df.limit(0), Vocabulary([]), iterations=1
    )
    assert collect_multiset(
        untrained_model.identify(same_text_df), "lang_pred", "score"
    ) == {("und", 0): 2}
