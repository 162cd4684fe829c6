"""Task-local metric space partitioning for the Jaccard similarity join.

Jaccard distance (one minus the similarity) is a metric, and two sets are linked if they are within a given
*radius*. A region is partitioned into the Voronoi cells of a few pivots. By the triangle inequality, a set can
only link into another cell if that cell's pivot is at most two radii further away than its own; such sets are
*replicated* to that cell. Unrelated texts are all equidistant, so sets that are far from every pivot go to a
single outer cell instead of being replicated to all cells.

Each set has an exclusion bitmask, ``apart``. Sets that share a bit need not be compared: either both are
replicas and are compared in another cell, or both belong to a *core* that is known to be connected. Cores avoid
quadratic cost on large near-duplicate groups, but cannot be used when the search must return every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfscope.llm.sketches import (
    ELEMENTS_PER_WORD,
    MAX_SKETCH_WORDS,
    compute_hamming_budgets,
    compute_candidate_mask,
    build_sketches,
)
from shelfscope.llm.tasks import (
    lengths_to_bounds,
    compute_slice_positions,
    unpack_arrays,
)
from shelfscope.llm.words import mix64

NUM_PIVOTS = 16
# A cell that retains more than this fraction of its region is compared directly instead of being split again.
SHRINK_FACTOR = 0.9
# Each split uses two bits of the mask; the last two bits are reserved for tiled direct comparisons.
MAX_DEPTH = 30

_EPSILON = 1e-9


def replica_bit(depth: int) -> int:
    """Return the mask bit for sets replicated to another cell by the split at ``depth``."""
    return 1 << 2 * depth


def core_bit(depth: int) -> int:
    """Return the mask bit for sets in the connected core found by the split at ``depth``."""
    return 2 << 2 * depth


def select_probes(exclusion_masks: np.ndarray) -> np.ndarray:
    """Return the indices of sets without the most common mask bit; every pair to compare includes at least one."""
    mask_bits = (exclusion_masks[:, None] >> np.arange(2 * MAX_DEPTH + 2)) & 1
    return np.flatnonzero(mask_bits[:, mask_bits.sum(axis=0).argmax()] == 0)


@dataclass(frozen=True)
class Search:
    """Join settings: the minimum similarity in ``percent``, and whether to find all links or only enough to connect sets."""

    percent: int
    every_link: bool = False


class Match(NamedTuple):
    """Documents connected to ``doc_id``, with their ``similarities`` if they were compared to it directly."""

    doc_id: int
    partners: np.ndarray
    similarities: np.ndarray | None = None


@dataclass(frozen=True)
class RegionSplit:
    """Cell assignments, one row per set and home or replica cell; ``partners`` holds a linked set for core members."""

    members: np.ndarray
    cells: np.ndarray
    apart: np.ndarray
    partners: np.ndarray


@dataclass(frozen=True)
class Region:
    """A group of sets with their document ids, full sizes, exclusion masks and potentially shared elements."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    apart: np.ndarray
    elements: np.ndarray
    bounds: np.ndarray
    universe: int
    search: Search

    @classmethod
    def of(cls, table: pa.Table, config: Search) -> Region:
        """Build a region from an Arrow table, preserving row order."""
        shingles, bounds = unpack_arrays(table["shingles"], np.uint64)
        unique_shingles, elements = np.unique(shingles, return_inverse=True)
        columns = (table[name].to_numpy() for name in ("doc_id", "n_shingles", "apart"))
        return cls(*columns, elements, bounds, len(unique_shingles), config)

    def components(self, depth: int) -> np.ndarray:
        """Label each set with the smallest document id in its local connected component, splitting from ``depth``."""
        unique_ids, doc_indices = np.unique(self.doc_ids, return_inverse=True)
        labels = np.arange(len(unique_ids))
        for match in replace(self, doc_ids=doc_indices).matches(depth):
            matched_labels = labels[np.append(match.partners, match.doc_id)]
            if matched_labels.min() < matched_labels.max():
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return unique_ids[labels[doc_indices]]

    def divide(self, pivots: np.ndarray, depth: int) -> RegionSplit:
        """Assign sets to cells and find the core. Each assignment depends only on the set and the pivots."""
        distances, links = map(np.array, zip(*map(self._compare, pivots), strict=True))
        hub = links[:, pivots].sum(axis=1).argmax()
        core_pivots = np.append(hub, np.flatnonzero(links[hub, pivots]))
        in_core = links[core_pivots].any(axis=0) & (not self.search.every_link)
        partners = np.where(
            in_core, pivots[core_pivots[links[core_pivots].argmax(axis=0)]], -1
        )

        radius = 1 - self.search.percent / 100 + _EPSILON
        cell_radius = 2 * radius
        centres = [hub]
        for pivot_idx, set_idx in enumerate(pivots):
            if distances[centres, set_idx].min() > cell_radius:
                centres.append(pivot_idx)
        distances = distances[centres]
        outer_cell = len(centres)
        min_dist = distances.min(axis=0)
        home_cells = np.where(
            min_dist <= cell_radius, distances.argmin(axis=0), outer_cell
        )
        # Only one set of a linked pair needs replicating, so replicate only to cells with a higher id.
        windows = np.vstack(
            [
                distances <= np.minimum(min_dist + 2 * radius, cell_radius + radius),
                min_dist >= cell_radius - radius,
            ]
        )
        cell_ids = np.arange(outer_cell + 1)[:, None]
        cells, members = np.nonzero(
            (cell_ids == home_cells) | (windows & (cell_ids > home_cells))
        )

        new_bits = (cells != home_cells[members]) * replica_bit(depth) | (
            partners[members] >= 0
        ) * core_bit(depth)
        return RegionSplit(
            members, cells, self.apart[members] | new_bits, partners[members]
        )

    def matches(self, depth: int) -> Iterator[Match]:
        """Yield matches that together cover every required link in this region, splitting from ``depth``."""
        if len(self.sizes) < 2 or np.bitwise_and.reduce(self.apart):
            return
        if len(self.sizes) == 2 or depth >= MAX_DEPTH:
            yield from map(self._match, self._probes())
            return
        n_pivots = min(NUM_PIVOTS, round(len(self.sizes) ** 0.5))
        split = self.divide(np.arange(n_pivots) * len(self.sizes) // n_pivots, depth)
        if len(core_ids := self.doc_ids[split.members[split.partners >= 0]]):
            yield Match(core_ids[0], core_ids)
        for cell in np.unique(split.cells):
            in_cell = split.cells == cell
            has_shrunk = in_cell.sum() <= SHRINK_FACTOR * len(self.sizes)
            subregion = self._part(split.members[in_cell], split.apart[in_cell])
            yield from subregion.matches(depth + 1 if has_shrunk else MAX_DEPTH)

    def _match(self, set_idx: int) -> Match:
        distances, is_linked = self._compare(set_idx)
        is_linked &= (self.apart & self.apart[set_idx]) == 0
        return Match(
            self.doc_ids[set_idx], self.doc_ids[is_linked], 1 - distances[is_linked]
        )

    def _probes(self) -> np.ndarray:
        """Return set indices covering an endpoint of every required link, pruned with sketches if there are many."""
        probes = select_probes(self.apart)
        if len(probes) <= NUM_PIVOTS:
            return probes
        sketched_sizes = np.diff(self.bounds)
        n_words = min(
            math.ceil(sketched_sizes.mean() / ELEMENTS_PER_WORD), MAX_SKETCH_WORDS
        )
        sketches = build_sketches(
            mix64(self.elements.astype(np.uint64)),
            self.bounds,
            np.full(len(sketched_sizes), n_words),
        )
        budgets = compute_hamming_budgets(
            self.sizes, sketched_sizes, self.search.percent
        )
        return probes[
            compute_candidate_mask(
                sketches.reshape(-1, n_words), budgets, self.apart, probes
            )[probes]
        ]

    def _compare(self, set_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one set's Jaccard distance to every set, and a link mask computed with exact integer arithmetic."""
        in_set = np.zeros(self.universe, bool)
        in_set[self.elements[self.bounds[set_idx] : self.bounds[set_idx + 1]]] = True
        intersection = np.add.reduceat(
            in_set[self.elements], self.bounds[:-1], dtype=np.int64
        )
        intersection[set_idx] = self.sizes[set_idx]
        union = self.sizes + self.sizes[set_idx] - intersection
        return (
            1 - intersection / union,
            100 * intersection >= self.search.percent * union,
        )

    def _part(self, members: np.ndarray, exclusion_masks: np.ndarray) -> Region:
        lengths = np.diff(self.bounds)[members]
        member_indices, offsets = compute_slice_positions(lengths)
        elements = self.elements[self.bounds[members][member_indices] + offsets]
        doc_ids = self.doc_ids[members]
        sizes = self.sizes[members]
        return replace(
            self,
            doc_ids=doc_ids,
            sizes=sizes,
            apart=exclusion_masks,
            elements=elements,
            bounds=lengths_to_bounds(lengths),
        )
