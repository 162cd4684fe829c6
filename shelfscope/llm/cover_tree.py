"""A cover tree over integer points that assigns entire subtrees to their nearest centre at once.

Each distinct point is one node. A node's children lie within ``EXPANSION_BASE ** level`` of it and more than
``EXPANSION_BASE ** (level - 1)`` apart (Izbicki and Shelton, "Faster Cover Trees", 2015). Nodes are stored in
depth-first order, so a subtree is a contiguous range and its sum is the difference of two prefix sums.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from shelfscope.llm.tasks import pack_arrays, unpack_arrays

EXPANSION_BASE = 1.3

# Relative tolerance, far above the rounding error of a square root, so a subtree is never pruned incorrectly.
_EPSILON = 1e-9


class NodeRanges(NamedTuple):
    """Node ranges between consecutive ``bounds``, each with the index of the centre nearest to all of its nodes."""

    bounds: np.ndarray
    centres: np.ndarray


class CoverTree(NamedTuple):
    """Per-node arrays of point, parent, subtree size and subtree radius, plus the node index of each input row."""

    points: np.ndarray
    parents: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    row_nodes: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray) -> CoverTree:
        """Build a tree from one or more rows. Duplicate rows share a node."""
        points, row_points = _deduplicate_rows(rows)
        parents, radii, children_by_step = _build_tree(points.astype(float))
        sizes = np.ones(len(points), np.int32)
        for children in reversed(children_by_step):
            sizes[parents[children]] += sizes[children]
        positions = np.zeros(len(points), np.int32)
        next_positions = np.ones(len(points), np.int32)
        for children in children_by_step:
            positions[children] = next_positions[parents[children]]
            next_positions[children] = positions[children] + 1
            next_positions[parents[children]] += sizes[children]
        order = np.argsort(positions)
        return cls(
            points[order],
            positions[parents[order]],
            sizes[order],
            radii[order],
            positions[row_points],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the tree's arrays in field order."""
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def assign(self, centres: np.ndarray) -> NodeRanges:
        """Assign each node to its exact nearest centre, breaking ties by lowest index.

        If the distances from a node to its two nearest centres differ by more than twice its radius, the triangle
        inequality guarantees that its whole subtree has the same nearest centre, so the subtree is pruned. Only the
        children of the remaining nodes are visited.
        """
        unique_centres, inverse = _deduplicate_rows(centres)
        first_indices = np.unique(inverse, return_index=True)[1]
        assignments = np.full(len(self.points), -1)
        frontier = np.zeros(1, int)
        while len(frontier):
            nearest, best_sq, second_sq = _find_two_nearest_centres(
                self.points[frontier], unique_centres
            )
            assignments[frontier] = first_indices[nearest]
            is_ambiguous = np.zeros(len(self.points), bool)
            is_ambiguous[frontier] = np.sqrt(second_sq) <= (
                np.sqrt(best_sq) + 2 * self.radii[frontier]
            ) * (1 + _EPSILON)
            frontier = np.flatnonzero(is_ambiguous[self.parents[1:]]) + 1
        visited = np.flatnonzero(assignments >= 0)
        return NodeRanges(np.append(visited, len(assignments)), assignments[visited])

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return, for each centre, the element-wise sum of its assigned rows followed by their count."""
        ranges = self.assign(centres)
        row_counts = np.bincount(self.row_nodes)[:, None]
        prefix_sums = np.zeros((len(self.points) + 1, centres.shape[1] + 1), np.int64)
        np.cumsum(
            np.hstack([self.points * row_counts, row_counts]),
            axis=0,
            out=prefix_sums[1:],
        )
        totals = np.zeros((len(centres), prefix_sums.shape[1]), np.int64)
        flat_indices = ranges.centres[:, None] * totals.shape[1] + np.arange(
            totals.shape[1]
        )
        np.add.at(
            totals.ravel(),
            flat_indices.ravel(),
            np.diff(prefix_sums[ranges.bounds], axis=0).ravel(),
        )
        return totals

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each row's nearest centre and the squared distance to it."""
        ranges = self.assign(centres)
        assignments = np.repeat(ranges.centres, np.diff(ranges.bounds))
        sq_distances = _squared_norms(
            self.points.astype(np.int64) - centres[assignments]
        )
        return assignments[self.row_nodes], sq_distances[self.row_nodes]


def _build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each point's parent and radius, and the children added in each step. The first point is the root.

    Construction is vectorized across nodes. In each step, every node promotes its first pending point to a child and
    reassigns the pending points within that child's covering distance to it. A node's level is the lowest at which
    it covers all of its descendants.
    """
    count = len(points)
    parents = np.zeros(count, int)
    radii = np.zeros(count)
    cover_dists = np.full(count + 1, np.inf)
    pending = np.arange(count)
    owners = np.full(count, count)
    children_by_step = []
    while len(pending):
        first_pending = np.full(count + 1, count)
        np.minimum.at(first_pending, owners, pending)
        pivots = first_pending[owners]
        distances = np.sqrt(
            _squared_norms(points.take(pending, axis=0) - points.take(pivots, axis=0))
        )
        is_covered = distances <= cover_dists[owners]
        is_child = pending == pivots
        np.maximum.at(radii, pivots[is_covered], distances[is_covered])
        children = pending[is_child]
        parents[children] = owners[is_child] % count
        cover_dists[children] = EXPANSION_BASE ** (
            np.ceil(np.log(np.maximum(radii[children], 1)) / np.log(EXPANSION_BASE)) - 1
        )
        children_by_step.append(children)
        pending = pending[~is_child]
        owners = np.where(is_covered, pivots, owners)[~is_child]
    return parents, radii, children_by_step[1:]


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows in order of first occurrence, and the index of each input row among them."""
    encoded = pack_arrays(
        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
    ).dictionary_encode()
    return (
        unpack_arrays(encoded.dictionary, rows.dtype)[0].reshape(-1, rows.shape[1]),
        encoded.indices.to_numpy(),
    )


def _find_two_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centre (lowest index on ties) and its squared distances to the two nearest.

    The matrix product uses the fastest dtype that represents every intermediate integer exactly.
    """
    upper_bound = 4 * max(
        _squared_norms(rows.astype(float)).max() for rows in (points, centres)
    )
    dtype = (
        np.float32
        if upper_bound < 2**24
        else np.float64 if upper_bound < 2**53 else np.int64
    )
    points, centres = points.astype(dtype), centres.astype(dtype)
    partial_dists = points @ (-2 * centres.T)
    partial_dists += _squared_norms(centres)
    sq_norms = _squared_norms(points)
    rows = np.arange(len(points))
    nearest = partial_dists.argmin(axis=1)
    best_sq = partial_dists[rows, nearest] + sq_norms
    partial_dists[rows, nearest] = np.iinfo(np.int64).max - sq_norms
    return (
        nearest,
        best_sq.astype(float),
        (partial_dists.min(axis=1) + sq_norms).astype(float),
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
