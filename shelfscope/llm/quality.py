"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Several
tasks train in parallel from a shared state, and their states are averaged after each epoch (McDonald et al.,
"Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import (
    estimate_num_partitions,
    settle,
    from_working_copy,
    to_working_copy,
)
from shelfscope.llm.tasks import (
    make_arrow_udf,
    batch_by_size,
    iter_utf8_bytes,
    find_run_bounds,
    ship_package,
)
from shelfscope.llm.words import WHITESPACE_TABLE, TokenizedTexts, mix64, hash_ngrams
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import release

# Minimum score for a document to be accepted.
QUALITY_THRESHOLD = 0.3

# Number of slices that the learners' states are split into for averaging.
_STATE_SLICES = 16

# Character class of each byte: lowercase and non-ASCII map to "a", uppercase to "A", digits to "0"; others are unchanged.
_CHAR_CLASSES = np.array(
    [
        ord(
            "a"
            if char.islower() or not char.isascii()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for char in map(chr, range(256))
    ],
    np.uint64,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on, sampled by a hash of their id."""
    feature_bits: int = 19
    longest_ngram: int = 2
    learners: int = 8
    """Maximum number of parallel training tasks."""
    epochs: int = 3
    updates_per_epoch: int = 2_500
    """Minimum updates per learner and epoch; a learner with fewer examples makes multiple passes over them."""
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed n-gram; the weight at index 0 is the intercept."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

        The score depends only on the text, which is never truncated. Null and empty texts get the intercept's score.
        Output columns overwrite existing columns of the same name, and empty input yields empty output.
        """
        return from_working_copy(
            docs,
            self._scored(docs),
            score="score",
            predicted=f"int(score >= {float(threshold)}D)",
        )

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score at least ``threshold``, unchanged."""
        return from_working_copy(
            docs, self._scored(docs).filter(F.col("score") >= threshold)
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_arrow_udf(
            docs.sparkSession, partial(_predict_scores, model_broadcast), "double"
        )
        return to_working_copy(docs).withColumn("score", score_udf("text"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier to predict the binary ``label`` column of ``labels`` from the texts, joined on ``doc_id``.

    Null ids, null labels and labels without a matching document are ignored. Multiple labels for a document are
    averaged, and if several texts share an id, the lexicographically smallest is used. With no training examples,
    every text scores 0.5. The model is independent of input partitioning and order.
    """
    ship_package(docs.sparkSession)
    examples_df = _build_training_examples(docs, labels, label, training.max_examples)
    num_learners = min(
        training.learners,
        estimate_num_partitions(examples_df, "1", training.updates_per_epoch),
    )
    learner_id = F.expr(f"int(pmod(xxhash64(doc_id, 1), {num_learners}))")
    sharded_df = examples_df.withColumn("learner", learner_id).repartitionById(
        num_learners, "learner"
    )
    state = np.zeros((2, 1 << training.feature_bits))
    for seed in range(training.epochs):
        state = _train_epoch(sharded_df, state, training, seed)
    release(examples_df)
    return QualityModel(_compute_weights(*state, training), training)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Materialize at most ``limit`` texts with their ``target``. The limit also bounds the broadcast size."""
    working_df = to_working_copy(docs)
    targets_df = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("double").alias("target")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
    )
    matched_df = look_up(working_df.select("doc_id"), targets_df, "doc_id").distinct()
    sampled_df = settle(matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    labelled_df = working_df.join(F.broadcast(sampled_df), "doc_id")
    examples_df = settle(
        labelled_df.groupBy("doc_id").agg(
            *named_exprs(text="min(text)", target="min(target)")
        )
    )
    release(sampled_df)
    return examples_df


def _train_epoch(
    sharded_df: DataFrame, state: np.ndarray, training: TrainingConfig, seed: int
) -> np.ndarray:
    """Train each learner on its shard, starting from ``state``, and collect the average of the resulting states."""
    state_broadcast = sharded_df.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        slices = np.array_split(
            _update_ftrl_state(
                shard, state_broadcast.value.copy(), training, seed
            ).ravel(),
            _STATE_SLICES,
        )
        return pa.table(
            {
                "slice": range(_STATE_SLICES),
                "state": [values.tobytes() for values in slices],
            }
        )

    def average_states(slice_states: pa.Table) -> pa.Table:
        mean = np.mean(
            [
                np.frombuffer(values)
                for values in sorted(slice_states["state"].to_pylist())
            ],
            axis=0,
        )
        return pa.table({"slice": slice_states["slice"][:1], "state": [mean.tobytes()]})

    states_df = sharded_df.groupBy("learner").applyInArrow(
        train_shard, "slice long, state binary"
    )
    averaged_df = settle(
        states_df.groupBy("slice").applyInArrow(average_states, states_df.schema)
    )
    mean_bytes = b"".join(row.state for row in sorted(averaged_df.collect()))
    release(averaged_df)
    state_broadcast.destroy()
    return np.frombuffer(mean_bytes).reshape(state.shape) if mean_bytes else state


def _extract_features(
    texts: list[bytes], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Featurize the texts as a CSR sparse matrix, returning the row bounds, feature indices and values.

    N-grams are built from both words and word shapes, which generalize to unseen words. Each value is the
    square root of the n-gram's relative frequency in its text, so long and short texts have the same norm.
    """
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    num_features = 1 << training.feature_bits
    hash_streams = (words.hashes, _hash_word_shapes(words))
    flat_indices = [np.arange(len(texts)) * num_features]
    for ngram_size in range(1, training.longest_ngram + 1):
        rows, starts = words.windows(ngram_size)
        for hashes in hash_streams:
            features = hash_ngrams(hashes, starts, ngram_size).view(np.int64) & (
                num_features - 1
            )
            flat_indices.append(rows * num_features + np.maximum(features, 1))
    flat_indices = np.sort(
        np.concatenate(flat_indices).astype(
            np.min_scalar_type(len(texts) * num_features)
        )
    )
    run_bounds = find_run_bounds(flat_indices)
    flat_indices = flat_indices[run_bounds[:-1]].astype(np.int64)
    counts = np.diff(run_bounds)
    rows = flat_indices >> training.feature_bits
    bounds = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * num_features)
    values = np.sqrt(counts / np.diff(run_bounds[bounds])[rows])
    values[bounds[:-1]] = 1.0
    return bounds, flat_indices & (num_features - 1), values


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape: the character classes of its first and last byte, and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    is_repeat = np.zeros(len(words.hashes) + 1, np.uint64)
    is_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeat[words.bounds] = 0
    return mix64(
        _CHAR_CLASSES[data[words.starts]] << 16
        | _CHAR_CLASSES[data[words.ends - 1]] << 8
        | is_repeat[:-1]
    )


def _iter_sparse_rows(
    texts: pa.ChunkedArray, training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batch_by_size(iter_utf8_bytes(texts)):
        bounds, features, values = _extract_features(batch, training)
        yield from (
            (features[start:end], values[start:end]) for start, end in pairwise(bounds)
        )


def _update_ftrl_state(
    examples: pa.Table, state: np.ndarray, training: TrainingConfig, seed: int
) -> np.ndarray:
    """Update ``state`` (the adjusted gradient sums and squared gradient sums) in place, one example at a time."""
    examples = examples.sort_by("doc_id")
    rows = list(_iter_sparse_rows(examples["text"], training))
    targets = examples["target"].to_numpy()
    grad_sums, sq_grad_sums = state
    order = np.random.default_rng(seed).permutation(
        max(len(rows), training.updates_per_epoch)
    ) % len(rows)
    for row_index in order:
        features, values = rows[row_index]
        old_sq_sums = sq_grad_sums[features]
        weights = _compute_weights(grad_sums[features], old_sq_sums, training)
        gradient = (_sigmoid(weights @ values) - targets[row_index]) * values
        sq_grad_sums[features] = new_sq_sums = old_sq_sums + gradient**2
        grad_sums[features] += (
            gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / training.alpha * weights
        )
    return state


def _compute_weights(
    grad_sums: np.ndarray, sq_grad_sums: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss; they are 0 where ``abs(grad_sums) <= l1``."""
    soft_thresholded = np.clip(grad_sums, -training.l1, training.l1) - grad_sums
    return soft_thresholded / (
        (training.beta + np.sqrt(sq_grad_sums)) / training.alpha + training.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _predict_scores(model: Broadcast[QualityModel], texts: pa.Array) -> pa.Array:
    scores = [np.empty(0)]
    for batch in batch_by_size(iter_utf8_bytes(texts)):
        bounds, features, values = _extract_features(batch, model.value.training)
        scores.append(
            _sigmoid(
                np.add.reduceat(model.value.weights[features] * values, bounds[:-1])
            )
        )
    return pa.array(np.concatenate(scores))
