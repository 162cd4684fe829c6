"""Bitmap sketches that prune candidate pairs using a few machine words per set, with no false negatives.

Elements are hashed into buckets, and a set's sketch stores one parity bit per bucket. If two sketches differ in a
bit, the sets differ in that bucket. By the pigeonhole principle, the Hamming distance between sketches is thus at most
the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
Bitwise Operations", 2020). Shared elements cancel out, so the filter also distinguishes pages that use one template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfscope.llm.tasks import lengths_to_bounds, pack_arrays, unpack_arrays

# Results are exact at any sketch width, but false positives increase below two bits per element.
ELEMENTS_PER_WORD = 32
MAX_SKETCH_WORDS = 1000

_PAIR_BATCH_SIZE = 1 << 16


def build_sketches(
    hashes: np.ndarray, bounds: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return concatenated sketches for the sets of ``hashes`` delimited by ``bounds``.

    ``words`` gives the width of each sketch in 64-bit words.
    """
    offsets = lengths_to_bounds(words)
    sizes = np.diff(bounds)
    word_indices = np.repeat(offsets[:-1], sizes) + (hashes >> 6).view(
        np.int64
    ) % np.repeat(words, sizes)
    sketches = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches


def sketch_cells(sets: pa.Array, words: pa.Array) -> pa.Array:
    """Apply :func:`build_sketches` to an Arrow binary array of sets, returning a binary array of sketches."""
    widths = words.to_numpy()
    return pack_arrays(
        build_sketches(*unpack_arrays(sets, np.uint64), widths),
        lengths_to_bounds(widths),
    )


def compute_hamming_budgets(
    sizes: np.ndarray, sketched_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return per-set budgets whose sum bounds the Hamming distance between the sketches of two linked sets.

    Elements not counted in ``sketched_sizes`` are unique to their set, so they are deducted from its budget up front.
    """
    return -(-sizes * (100 - percent) // (100 + percent)) - (sizes - sketched_sizes)


def compute_candidate_mask(
    sketches: np.ndarray,
    budgets: np.ndarray,
    exclusion_masks: np.ndarray,
    probes: np.ndarray,
) -> np.ndarray:
    """Flag each set (a row of ``sketches``) that is in a candidate pair involving at least one of the ``probes``.

    Pairs whose ``exclusion_masks`` share a bit are skipped.
    """
    is_candidate = np.zeros(len(sketches), bool)
    budgets = budgets.astype(np.int32)
    targets = np.flatnonzero(
        exclusion_masks & np.bitwise_and.reduce(exclusion_masks[probes]) == 0
    )
    words = np.ascontiguousarray(sketches[targets].T)
    target_budgets = budgets[targets]
    batch_size = max(_PAIR_BATCH_SIZE // max(len(targets), 1), 1)
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        distances = np.zeros((len(batch), len(targets)), np.uint16)
        for probe_words, target_words in zip(sketches[batch].T, words, strict=True):
            distances += np.bitwise_count(probe_words[:, None] ^ target_words)
        rows, columns = np.divmod(
            np.flatnonzero(distances <= budgets[batch, None] + target_budgets),
            len(targets),
        )
        left, right = batch[rows], targets[columns]
        is_valid_pair = (left != right) & (
            exclusion_masks[left] & exclusion_masks[right] == 0
        )
        is_candidate[left[is_valid_pair]] = is_candidate[right[is_valid_pair]] = True
    return is_candidate
