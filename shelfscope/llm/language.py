"""Language identification with one unigram model per language over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece. A word's probability is the sum, over all its segmentations,
of the product of the piece probabilities (Kudo, "Subword Regularization", 2018). The probabilities are learned by
expectation maximisation. Pieces never span words, so both training and scoring operate on distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import settle, from_working_copy, to_working_copy
from shelfscope.llm.lattice import LATTICE_BYTES, Lattice, LongWordLattice, Vocabulary
from shelfscope.llm.tasks import (
    make_arrow_udf,
    batch_by_size,
    iter_utf8_bytes,
    ship_package,
)
from shelfscope.llm.words import ALPHABETIC_LOWER_TABLE
from shelfscope.workspace import release

UNDETERMINED = "und"
# The model is broadcast and has one row per language, so label columns with more distinct values are rejected.
MAX_LANGUAGES = 512

# Block size for dictionary encoding. Each distinct word is processed once per block.
_DICTIONARY_BLOCK_BYTES = 16 << 20
# Scoring stores one value per word and language, so this text budget is divided by the number of languages.
_SCORE_BUFFER_BYTES = 128 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The log prior and per-piece log probabilities for each of ``languages``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    piece_logs: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

        Case, ASCII digits and ASCII punctuation are ignored, and ties go to the language that sorts first.
        Null texts, texts without letters, and all texts if the model has no languages get ``und`` and 0.
        A text of any length, with or without spaces, needs a few times its size in memory. Duplicate rows get the
        same prediction, existing columns with the output names are replaced, and empty input returns no rows.
        """
        working_df = to_working_copy(docs)
        if not self.languages:
            return from_working_copy(
                docs, working_df, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0)
            )
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = make_arrow_udf(
            docs.sparkSession,
            partial(_predict_languages, model_broadcast),
            "language string, score double",
        )
        return from_working_copy(
            docs,
            working_df.withColumn(
                "has_letter", F.col("text").rlike(r"\p{L}")
            ).withColumn("guess", predict_udf("text")),
            lang_pred=f"IF(has_letter, guess.language, '{UNDETERMINED}')",
            score="IF(has_letter, guess.score, 0D)",
        )


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    label: str = "lang",
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model for the languages in column ``label``, using all rows with a non-null text and label.

    ``smoothing`` is a pseudocount added to every piece. A language's prior is its share of the total word count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled_docs = docs.select(
        F.col(label).cast("string").alias("language"), "text"
    ).dropna()
    partial_counts = labelled_docs.mapInArrow(
        _count_words, "language string, word binary, count long"
    )
    word_counts = settle(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )

    word_totals = dict(
        word_counts.groupBy("language")
        .sum("count")
        .orderBy("language")
        .take(MAX_LANGUAGES + 1)
    )
    if len(word_totals) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    languages = list(word_totals)
    vocab_broadcast = spark.sparkContext.broadcast(vocabulary)
    piece_log_probs = _normalize_to_log_probs(
        np.ones((len(languages), len(vocabulary.pieces)))
    )
    for _ in range(iterations):
        piece_log_probs = _normalize_to_log_probs(
            _compute_expected_counts(
                word_counts, vocab_broadcast, languages, piece_log_probs
            )
            + smoothing
        )
    vocab_broadcast.destroy()
    release(word_counts)
    return LanguageModel(
        vocabulary,
        languages,
        _normalize_to_log_probs(np.array(list(word_totals.values()))),
        piece_log_probs,
    )


def _normalize_to_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True)).astype(np.float32)


def _dictionary_encode_words(
    texts: pa.Array, block_bytes: int = _DICTIONARY_BLOCK_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct words, each word's dictionary index and each text's start offset, per ``block_bytes`` of text.

    A text without words is encoded as one empty word.
    """
    normalized_texts = (
        text.translate(ALPHABETIC_LOWER_TABLE).strip()
        for text in iter_utf8_bytes(texts)
    )
    for block in batch_by_size(normalized_texts, block_bytes):
        words = pc.ascii_split_whitespace(
            pc.utf8_lower(pa.array(block, pa.binary()).view(pa.string()))
        )
        encoded = words.flatten().view(pa.binary()).dictionary_encode()
        yield encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()[
            :-1
        ]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for words, word_indices, _ in _dictionary_encode_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                counts = {
                    "language": pa.repeat(language, len(words)),
                    "word": words,
                    "count": np.bincount(word_indices),
                }
                yield pa.record_batch(counts).filter(pc.not_equal(words, b""))


def _iter_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice | LongWordLattice]]:
    """Yield the slice and lattice for each block of words. A word longer than the block size gets its own block."""
    offset = 0
    for block in batch_by_size(words.to_numpy(zero_copy_only=False), LATTICE_BYTES):
        is_long = len(block[0]) > LATTICE_BYTES
        yield slice(offset, offset + len(block)), (
            LongWordLattice(block[0], vocabulary)
            if is_long
            else Lattice(block, vocabulary)
        )
        offset += len(block)


def _compute_expected_counts(
    word_counts: DataFrame,
    vocab_broadcast: Broadcast[Vocabulary],
    languages: list[str],
    piece_log_probs: np.ndarray,
) -> np.ndarray:
    """Run the E-step: compute each piece's expected count per language under the current probabilities."""
    log_probs_broadcast = word_counts.sparkSession.sparkContext.broadcast(
        piece_log_probs
    )

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_probs = log_probs_broadcast.value.ravel()
        totals = np.zeros(len(log_probs))
        for batch in batches:
            row_offsets = pc.index_in(
                batch["language"], pa.array(languages)
            ).to_numpy() * len(vocab_broadcast.value.pieces)
            counts = batch["count"].to_numpy()
            for block, lattice in _iter_lattices(batch["word"], vocab_broadcast.value):
                if isinstance(lattice, LongWordLattice):
                    flat_indices = row_offsets[block] + np.arange(
                        len(vocab_broadcast.value.pieces)
                    )
                    totals[flat_indices] += (
                        lattice.piece_counts(log_probs[flat_indices]) * counts[block]
                    )
                else:
                    flat_indices = row_offsets[block][lattice.words] + lattice.pieces
                    np.add.at(
                        totals,
                        flat_indices,
                        lattice.edge_posteriors(log_probs[flat_indices])
                        * counts[block][lattice.words],
                    )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": totals[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell long, count double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    log_probs_broadcast.destroy()
    expected_counts = np.zeros(piece_log_probs.shape)
    expected_counts.flat[total_counts["cell"].to_numpy()] = total_counts[
        "count"
    ].to_numpy()
    return expected_counts


def _predict_languages(
    broadcast: Broadcast[LanguageModel], texts: pa.Array
) -> pa.Array:
    model = broadcast.value
    block_bytes = min(
        _DICTIONARY_BLOCK_BYTES, _SCORE_BUFFER_BYTES // len(model.languages)
    )
    text_log_likelihoods = [np.empty((0, len(model.languages)))]
    for words, word_indices, text_starts in _dictionary_encode_words(
        texts, block_bytes
    ):
        word_log_probs = np.empty((len(model.languages), len(words)), np.float32)
        for block, lattice in _iter_lattices(words, model.vocabulary):
            if isinstance(lattice, LongWordLattice):
                word_log_probs[:, block.start] = lattice.log_likelihoods(
                    model.piece_logs
                )
            else:
                word_log_probs[:, block] = [
                    lattice.log_likelihoods(log_probs[lattice.pieces])
                    for log_probs in model.piece_logs
                ]
        text_log_likelihoods.append(
            np.stack(
                [
                    np.add.reduceat(log_probs[word_indices], text_starts, dtype=float)
                    for log_probs in word_log_probs
                ],
                1,
            )
        )
    log_joint = np.concatenate(text_log_likelihoods) + model.log_priors
    scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    predictions = pa.array(model.languages).take(log_joint.argmax(axis=1))
    return pa.StructArray.from_arrays([predictions, scores], ["language", "score"])
