"""A minimal perfect hash function that maps n 64-bit keys one-to-one onto the slots 0 to n - 1.

Keys are hashed into small buckets, and each bucket stores a displacement that maps its keys to free
slots (Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009). A lookup reads one
displacement, and the displacement table takes two bytes per key.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from shelfscope.llm.tasks import lengths_to_bounds

DISPLACEMENT_DTYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2

# The increment, shifts and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with SplitMix64. Every step is invertible, so distinct keys never collide."""
    mixed = keys.astype(np.uint64) + _SPLITMIX_INCREMENT
    for shift, multiplier in _SPLITMIX_ROUNDS:
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and thus displacements, for ``num_keys`` keys."""
    return num_keys // KEYS_PER_BUCKET + 1


def compute_buckets(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket of each fingerprint in a hash function built for ``num_keys`` keys."""
    return (fingerprints % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, displacements: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its bucket's displacement. A negative one encodes the slot directly.

    A key outside the original key set maps to some other key's slot.
    """
    displaced = compute_fingerprints(
        fingerprints + displacements.astype(np.uint64) * _SPLITMIX_INCREMENT
    ) % np.uint64(num_keys)
    return np.where(displacements < 0, ~displacements, displaced.astype(np.int64))


def find_displacements(fingerprints: np.ndarray) -> np.ndarray:
    """Find a displacement for each bucket such that the distinct ``fingerprints`` map to slots without collisions.

    Larger buckets are placed first, while most slots are free. All buckets of the same size try a displacement at
    once, and the first to claim a slot wins any conflict. Single-key buckets then fill the remaining slots.
    """
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("the keys of a perfect hash function must be distinct")
    buckets = compute_buckets(fingerprints, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    sorted_fingerprints = fingerprints[np.lexsort((fingerprints, buckets))]
    bucket_starts = lengths_to_bounds(sizes)
    displacements = np.zeros(len(sizes), DISPLACEMENT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        attempts = count()
        while len(pending):
            displacements[pending] = next(attempts)
            slots = compute_slots(
                sorted_fingerprints[bucket_starts[pending, None] + np.arange(size)],
                displacements[pending, None],
                num_keys,
            )
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, first_claims = np.unique(slots[candidates], return_index=True)
            placed = candidates[
                np.bincount(first_claims // size, minlength=len(candidates)) == size
            ]
            occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
    displacements[sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements
