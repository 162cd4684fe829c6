"""Suffix array construction by two-stage sorting.

This follows Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
Suffixes are ordered by their first ``depth`` bytes, which is sufficient to find repeats of that length.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from shelfscope.llm.tasks import compute_slice_positions, find_run_bounds
from shelfscope.llm.words import sliding_uint64

_COMPARE_BATCH_SIZE = 1 << 13
_RADIX_DEPTH = 15


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text`` sorted by their first ``depth`` bytes, with ties in arbitrary order."""
    if not text:
        return np.empty(0, np.int64)
    data = np.frombuffer(text, np.uint8)
    # All suffixes in a run of equal bytes have the same type (S or L) as the last suffix in the run.
    run_bounds = find_run_bounds(data)
    run_lengths = np.diff(run_bounds)
    run_bytes = data[run_bounds[:-1]]
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    run_length_at = np.zeros(len(data), np.int32)
    run_length_at[run_bounds[1:] - 1] = run_lengths
    return _induce_l_type_suffixes(
        data,
        _sort_s_type_suffixes(text, np.flatnonzero(is_s_type), depth),
        run_length_at,
    )


def build_lcp_array(text: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``."""
    prefixes = _heads(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _COMPARE_BATCH_SIZE):
        positions = suffix_array[start - 1 : start + _COMPARE_BATCH_SIZE]
        rows = prefixes[positions].view(np.uint8).reshape(len(positions), -1)
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        min_lengths = len(text) - np.maximum(positions[1:], positions[:-1])
        lcp[start : start + _COMPARE_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), min_lengths
        )
    return lcp


def _heads(text: bytes, width: int) -> np.ndarray:
    """Return a zero-padded view of the first ``width`` bytes of every suffix."""
    return np.ndarray(len(text), f"S{width}", text + bytes(width), strides=(1,))


def _sort_s_type_suffixes(text: bytes, positions: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort the S-type suffixes (those smaller than their successors) lexicographically.

    A few radix passes over the leading bytes reduce the work for the much slower string comparison sort.
    Every step is stable, so a suffix that ends early stays ahead of those that continue with zero bytes.
    """
    order = positions[::-1]
    indices = np.arange(len(positions), dtype=np.uint64)
    digit_bytes = (64 - len(text).bit_length()) // 8
    index_mask = np.uint64((1 << (64 - 8 * digit_bytes)) - 1)
    chunks = sliding_uint64(text + bytes(_RADIX_DEPTH))
    for offset in reversed(range(0, _RADIX_DEPTH, digit_bytes)):
        digits = chunks[offset:][order].byteswap() & ~index_mask
        order = order[(np.sort(digits | indices) & index_mask).view(np.int64)]
    return order[np.argsort(_heads(text, depth)[order], kind="stable")]


def _induce_l_type_suffixes(
    data: np.ndarray, sorted_s_type: np.ndarray, run_length_at: np.ndarray
) -> np.ndarray:
    """Stage two: scan first-byte buckets in ascending order, inducing each suffix's L-type predecessor.

    Within a bucket, L-type suffixes (those larger than their successors) come first, in their successors' order.
    """
    bucket_bounds = np.searchsorted(data[sorted_s_type], np.arange(257))
    induced = [[np.empty(0, np.int64)] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte, (low, high) in enumerate(pairwise(bucket_bounds)):
        run_ends = np.concatenate(induced[byte])
        if low == high and not len(run_ends):
            continue
        # Within its own bucket, the end of a run induces the rest of the run, one byte further back per pass.
        run_indices, offsets = compute_slice_positions(run_length_at[run_ends])
        sorted_l_type = (run_ends[run_indices] - offsets)[
            np.argsort(offsets, kind="stable")
        ]
        buckets.append(
            bucket := np.concatenate([sorted_l_type, sorted_s_type[low:high]])
        )

        predecessors = bucket[(data[bucket - 1] > byte) & (bucket > 0)] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, stop in pairwise(find_run_bounds(data[predecessors]).tolist()):
            induced[data[predecessors[start]]].append(predecessors[start:stop])
    return np.concatenate(buckets)
