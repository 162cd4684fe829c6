"""Merge the token end offsets of two tokenizations of the same bytes, in independent, equally sized segments.

A merge is a path through the grid of A's and B's tokens. A binary search along a diagonal of that grid locates the
path after any number of steps, without merging (Odeh, Green, Mwassi, Shmueli and Birk, "Merge Path", 2012).
The path is split into short fixed-length segments that advance in lockstep, regardless of skew in text or token
sizes. Each segment emits its own overlaps, and groups that span segments are stitched together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

STEPS_PER_SEGMENT = 32
# Number of segments merged at once. Their arrays fit in the CPU cache regardless of text length.
SEGMENTS_PER_BATCH = 4096


class TokenOverlaps(NamedTuple):
    """Pairs of an A token and a B token that share bytes, in byte order.

    Each overlap has the indices of its two tokens, the ``end`` offset of the shared bytes, and its ``group`` id.
    ``closes`` marks the last overlap of a group, where both tokens end at the same offset.
    """

    a: np.ndarray
    b: np.ndarray
    end: np.ndarray
    group: np.ndarray
    closes: np.ndarray


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets come from A. Ties take A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (is_active := low < high).any():
        middle = (low + high) >> 1
        search_right = a_ends.take(middle, mode="clip") <= b_ends.take(
            diagonals - 1 - middle, mode="clip"
        )
        low = np.where(is_active & search_right, middle + 1, low)
        high = np.where(search_right, high, middle)
    return low


def overlaps(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    steps_per_segment: int = STEPS_PER_SEGMENT,
    segments_per_batch: int = SEGMENTS_PER_BATCH,
) -> Iterator[TokenOverlaps]:
    """Yield all overlaps in batches. The end offsets must be strictly increasing and have the same final value."""
    total_steps = len(a_ends) + len(b_ends)
    batch_steps = steps_per_segment * segments_per_batch
    num_groups = 0
    for batch_start in range(0, total_steps, batch_steps):
        diagonals = np.arange(
            batch_start, min(batch_start + batch_steps, total_steps), steps_per_segment
        )
        a_indices, ends, closes, is_overlap = _merge_segments(
            a_ends, b_ends, diagonals, steps_per_segment
        )
        is_overlap[total_steps - diagonals[-1] :, -1] = False
        closes &= is_overlap

        # Group ids start at 0 in each segment. Offsetting them by the number of groups closed earlier continues the open group.
        local_closed = closes.cumsum(axis=0, dtype=np.int32)
        cumulative_closed = num_groups + local_closed[-1].cumsum(dtype=np.int32)
        group_ids = local_closed - closes + (cumulative_closed - local_closed[-1])
        num_groups = cumulative_closed[-1]

        overlap_steps = np.flatnonzero(is_overlap.T)
        a, end, group, closes_group = (
            values.T.ravel().take(overlap_steps)
            for values in (a_indices, ends, group_ids, closes)
        )
        yield TokenOverlaps(
            a, batch_start + overlap_steps - a, end, group, closes_group
        )


def find_group_bounds(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's start index in A's tokens and in B's, followed by the end index of the last group."""
    a_bounds = [np.zeros(1, np.int32)]
    b_bounds = [np.zeros(1, np.int32)]
    for batch in overlaps(a_ends, b_ends):
        closing_indices = np.flatnonzero(batch.closes)
        a_bounds.append(batch.a.take(closing_indices) + 1)
        b_bounds.append(batch.b.take(closing_indices).astype(np.int32) + 1)
    return np.concatenate(a_bounds), np.concatenate(b_bounds)


def _merge_segments(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray, num_steps: int
) -> tuple[np.ndarray, ...]:
    """Return, per step and segment, A's index, the end offset, whether both tokens end there, and whether it advanced.

    An end offset shared by both sides takes two steps, the second of which consumes no bytes.
    """
    a = split_diagonals(a_ends, b_ends, diagonals)
    b = diagonals - a
    a_indices = np.empty((num_steps, len(a)), np.int32)
    ends = np.empty((num_steps + 1, len(a)), a_ends.dtype)
    closes = np.empty((num_steps, len(a)), bool)
    ends[0] = np.where(a > 0, a_ends[a - 1], 0)
    for step in range(num_steps):
        a_end = a_ends.take(a, mode="clip")
        b_end = b_ends.take(b, mode="clip")
        a_indices[step] = a
        np.minimum(a_end, b_end, out=ends[step + 1])
        np.equal(a_end, b_end, out=closes[step])
        a += a_end <= b_end
        b += a_end > b_end
    return a_indices, ends[1:], closes, ends[1:] > ends[:-1]
