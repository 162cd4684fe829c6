"""Segmentation lattices over a subword vocabulary, with forward-backward sums over all segmentations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import sentencepiece

from shelfscope.llm.tasks import (
    lengths_to_bounds,
    compute_slice_positions,
    find_run_bounds,
)

# Maximum number of bytes that a forward or backward pass processes sequentially.
SECTION_BYTES = 256
# Building a lattice takes several hundred times as much memory as its input words.
LATTICE_BYTES = 1 << 16


class Vocabulary:
    """A trie of byte-level pieces. A leading space marks the start of a word, and every single byte is a piece."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        intra_word_pieces = {
            piece for piece in pieces if piece and b" " not in piece[1:]
        }
        self.pieces = sorted(intra_word_pieces | {bytes([byte]) for byte in range(256)})
        self.longest = max(map(len, self.pieces))
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # State 0 is the root (the empty prefix); as a successor it means that there is no transition.
        self.successors = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            self.successors[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the lowercased pieces of a SentencePiece model file, ignoring its scores."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return cls(
            model.id_to_piece(piece_id).replace("▁", " ").lower().encode()
            for piece_id in regular_ids
        )


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    ``pieces`` and ``words`` hold the piece index and word index of each edge. Every segmentation passes through the
    boundaries that no piece spans, so the *blocks* between them (``_stretches``) are summed in parallel and their
    probabilities multiplied. This keeps the sequential passes short for scripts that are written without spaces.

    A block that is still long, such as a gene sequence, is split into a *chain* of sections. A piece belongs to the
    section in which it starts, so the last few nodes of a section (its *exit nodes*) correspond to the first few of
    the next (its *entry nodes*). All sections are processed in parallel, and only their entry-to-exit transfer
    matrices are multiplied sequentially. The results do not depend on ``section_bytes``.
    """

    def __init__(
        self,
        words: Sequence[bytes],
        vocabulary: Vocabulary,
        section_bytes: int = SECTION_BYTES,
    ) -> None:
        data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        starts, lengths, pieces = _find_piece_matches(data, vocabulary)
        block_bounds = _find_unspanned_boundaries(starts, lengths, len(data))
        self._stretch_words = np.cumsum(data[block_bounds[:-1]] == ord(" ")) - 1
        self._lay_out(starts, lengths, pieces, block_bounds, section_bytes)

    def _lay_out(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        pieces: np.ndarray,
        block_bounds: np.ndarray,
        section_bytes: int,
        num_boundary_nodes: int = 0,
    ) -> None:
        """Index the nodes and sort the edges. The lattice itself gets ``num_boundary_nodes`` entry and exit nodes."""
        section_counts = -(-np.diff(block_bounds) // section_bytes)
        block, index_in_block = compute_slice_positions(section_counts)
        sizes = np.diff(
            block_bounds[block] + index_in_block * section_bytes,
            append=block_bounds[-1],
        )
        section, offset = (
            indices[starts] for indices in compute_slice_positions(sizes)
        )
        chained = section_counts[block] > 1
        chained[[0, -1]] |= num_boundary_nodes > 0
        in_chain = chained[section]
        overlap = lengths[in_chain].max(initial=num_boundary_nodes or 1)

        node_bounds = lengths_to_bounds(sizes + np.where(chained, overlap, 1))
        section_bounds = lengths_to_bounds(section_counts)
        self._node_count = node_bounds[-1]
        self._first_nodes = node_bounds[section_bounds[:-1]]
        self._last_nodes = (node_bounds[:-1] + sizes)[section_bounds[1:] - 1]
        self._entries = node_bounds[:-1][chained, None] + np.arange(overlap)
        self._exits = self._entries + sizes[chained, None]
        self._continuations = np.flatnonzero(index_in_block[chained])

        # Edges of equal offset and length end in distinct nodes, so one vectorized update can process them all.
        step = (in_chain * section_bytes + offset) * (lengths.max() + 1) + lengths
        order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
        section = section[order]
        self._step_bounds = find_run_bounds(step[order])
        self._chain_step_bounds = self._step_bounds[
            self._step_bounds >= np.count_nonzero(~in_chain)
        ]
        self._stretches = block[section]
        self.pieces, self.words = pieces[order], self._stretch_words[self._stretches]
        self._tails = node_bounds[section] + offset[order]
        self._heads = self._tails + lengths[order]

    def log_likelihoods(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all of its segmentations."""
        forward = self._forward(edge_log_probs, self._transfers(edge_log_probs))
        return np.bincount(self._stretch_words, forward[self._last_nodes])

    def edge_posteriors(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        transfers = self._transfers(edge_log_probs)
        forward = self._forward(edge_log_probs, transfers)
        backward = self._backward(edge_log_probs, transfers)
        log_totals = forward[self._last_nodes][self._stretches]
        return np.exp(
            forward[self._tails] + edge_log_probs + backward[self._heads] - log_totals
        )

    def _transfers(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Compute each chained section's transfer matrix: the log probability of all paths from each entry to each exit."""
        steps = _bounds_to_slices(self._chain_step_bounds)
        entry_sums = (
            _propagate_log_sums(
                self._begun_at(entry), edge_log_probs, self._tails, self._heads, steps
            )
            for entry in self._entries.T
        )
        return np.stack([log_sums[self._exits] for log_sums in entry_sums], axis=1)

    def _forward(
        self,
        edge_log_probs: np.ndarray,
        transfers: np.ndarray,
        entry_log_probs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the log probability of all paths to each node from the start of its block."""
        log_sums = self._begun_at(self._first_nodes)
        if entry_log_probs is not None:
            log_sums[self._entries[0]] = entry_log_probs
        for section in self._continuations:
            log_sums[self._entries[section]] = _log_matvec(
                transfers[section - 1].T, log_sums[self._entries[section - 1]]
            )
        return _propagate_log_sums(
            log_sums,
            edge_log_probs,
            self._tails,
            self._heads,
            _bounds_to_slices(self._step_bounds),
        )

    def _backward(
        self,
        edge_log_probs: np.ndarray,
        transfers: np.ndarray,
        exit_log_probs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the log probability of all paths from each node to the end of its block."""
        log_sums = self._begun_at(self._last_nodes)
        if exit_log_probs is not None:
            log_sums[self._exits[-1]] = exit_log_probs
        for section in self._continuations[::-1]:
            log_sums[self._exits[section - 1]] = _log_matvec(
                transfers[section], log_sums[self._exits[section]]
            )
        return _propagate_log_sums(
            log_sums,
            edge_log_probs,
            self._heads,
            self._tails,
            _bounds_to_slices(self._step_bounds)[::-1],
        )

    def _begun_at(self, start_nodes: np.ndarray) -> np.ndarray:
        log_sums = np.full(self._node_count, -np.inf)
        log_sums[start_nodes] = 0.0
        return log_sums


class _WordFragment(Lattice):
    """A lattice of the pieces that start in a byte range of a word. Its exit nodes map to the next fragment's entries."""

    def __init__(
        self, word_bytes: bytes, start: int, size: int, vocabulary: Vocabulary
    ) -> None:
        size = min(size, len(word_bytes) - start)
        data = np.frombuffer(
            word_bytes[start : start + size + vocabulary.longest] + b" ", np.uint8
        )
        matches = _find_piece_matches(data, vocabulary)
        starts, lengths, pieces = (values[matches[0] < size] for values in matches)
        # A piece from the previous fragment may span any of the first boundaries.
        block_bounds = _find_unspanned_boundaries(starts, lengths, len(data))
        block_bounds = np.concatenate(
            [
                [0],
                block_bounds[
                    (block_bounds >= vocabulary.longest) & (block_bounds < size)
                ],
                [size],
            ]
        )
        self._stretch_words = np.zeros(len(block_bounds) - 1, int)
        self._lay_out(
            starts, lengths, pieces, block_bounds, SECTION_BYTES, vocabulary.longest
        )

    def advance(
        self, piece_log_probs: np.ndarray, entry_log_probs: np.ndarray
    ) -> np.ndarray:
        """Return the forward log probability from the word's start to each exit node, given that of each entry node."""
        edge_log_probs = piece_log_probs[self.pieces]
        forward = self._forward(
            edge_log_probs, self._transfers(edge_log_probs), entry_log_probs
        )
        return forward[self._last_nodes[:-1]].sum() + forward[self._exits[-1]]

    def retreat(
        self,
        piece_log_probs: np.ndarray,
        entry_log_probs: np.ndarray,
        exit_log_probs: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the edge posteriors and each entry node's backward log probability, up to an additive constant."""
        edge_log_probs = piece_log_probs[self.pieces]
        transfers = self._transfers(edge_log_probs)
        forward = self._forward(edge_log_probs, transfers, entry_log_probs)
        backward = self._backward(edge_log_probs, transfers, exit_log_probs)
        log_totals = np.append(
            forward[self._last_nodes[:-1]],
            np.logaddexp.reduce(forward[self._exits[-1]] + exit_log_probs),
        )
        posteriors = np.exp(
            forward[self._tails]
            + edge_log_probs
            + backward[self._heads]
            - log_totals[self._stretches]
        )
        return posteriors, backward[self._entries[0]]


class LongWordLattice:
    """Exact forward-backward, one fragment at a time, for a word too long for one lattice (e.g. text without spaces)."""

    def __init__(
        self, word: bytes, vocabulary: Vocabulary, fragment_bytes: int = LATTICE_BYTES
    ) -> None:
        self._fragment_at = partial(
            _WordFragment, b" " + word, size=fragment_bytes, vocabulary=vocabulary
        )
        self._starts = range(0, len(word) + 1, fragment_bytes)
        self._at_boundary = np.array([0, *[-np.inf] * (vocabulary.longest - 1)])

    def log_likelihoods(self, models: np.ndarray) -> list[float]:
        """Return the word's log probability under each model. Each row of ``models`` holds piece log probabilities."""
        forward_by_model = [self._at_boundary] * len(models)
        for fragment in map(self._fragment_at, self._starts):
            forward_by_model = list(map(fragment.advance, models, forward_by_model))
        return [log_sums[0] for log_sums in forward_by_model]

    def piece_counts(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in the word's segmentation."""
        entry_log_probs = [self._at_boundary]
        for fragment in map(self._fragment_at, self._starts[:-1]):
            entry_log_probs.append(
                fragment.advance(piece_log_probs, entry_log_probs[-1])
            )
        counts = np.zeros(len(piece_log_probs))
        exit_log_probs = self._at_boundary
        for fragment in map(self._fragment_at, reversed(self._starts)):
            posteriors, exit_log_probs = fragment.retreat(
                piece_log_probs, entry_log_probs.pop(), exit_log_probs
            )
            counts += np.bincount(fragment.pieces, posteriors, len(counts))
        return counts


def _propagate_log_sums(
    log_sums: np.ndarray,
    edge_log_probs: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    steps: Iterable[slice],
) -> np.ndarray:
    """Propagate the nodes' ``log_sums`` along the edges in place, one step at a time."""
    for step in steps:
        step_targets = targets[step]
        log_sums[step_targets] = np.logaddexp(
            log_sums[step_targets], log_sums[sources[step]] + edge_log_probs[step]
        )
    return log_sums


def _log_matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(matrix + vector, axis=1)


def _bounds_to_slices(bounds: np.ndarray) -> list[slice]:
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def _find_unspanned_boundaries(
    starts: np.ndarray, lengths: np.ndarray, num_boundaries: int
) -> np.ndarray:
    """Return the byte boundaries that no piece spans, including the first and the last."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=num_boundaries)
        for positions in (starts + 1, starts + lengths)
    )
    return np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)


def _find_piece_matches(
    data: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the start, length and piece index of every match, traversing the trie from all positions at once."""
    starts = np.arange(len(data) - 1)
    states = vocabulary.successors[0, data[:-1]]
    matches = []
    while len(starts):
        length = len(matches) + 1
        pieces = vocabulary.piece_at[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append(
            (starts[matched], np.full(len(matched), length), pieces[matched])
        )
        states = vocabulary.successors[states, data[starts + length]]
        active = np.flatnonzero(states)
        starts, states = starts[active], states[active]
    return tuple(map(np.concatenate, zip(*matches, strict=True)))
