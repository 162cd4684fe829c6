"""Pack tokenized documents into training sequences using multiway differencing.

Documents are hash-partitioned into groups of a few megabytes, so only text is shuffled, never token ids. Each task
tokenizes its group and bin-packs it with the largest differencing method of Karmarkar and Karp, "The Differencing
Method of Set Partitioning" (1982). A document is split only if it exceeds the sequence capacity or to avoid padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm import tasks
from shelfscope.llm.frames import (
    settle,
    replicate_rows,
    compute_weight_stats,
    to_working_copy,
)
from shelfscope.llm.tasks import lengths_to_bounds, compute_slice_positions
from shelfscope.llm.tokens import encoder_for

SEQUENCE_CAPACITY = 2048
EOS_ID = 1
GROUP_BYTES = 8 << 20
# Extra bins allowed, as a fraction of the minimum needed to hold all tokens. Beyond this, pieces are split instead.
CAPACITY_SLACK = 0.01

# Per-row cost in addition to the text, which bounds the number of pieces in a group.
_ROW_OVERHEAD_BYTES = 128
# A sequence id holds the group id in its high bits and the index within the group in this many low bits.
_SEQUENCE_ID_BITS = 32
_PIECE_TYPE = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
_SEQUENCE_SCHEMA = (
    f"sequence_id long, length long, ids binary, pieces array<{_PIECE_TYPE}>"
)


class PieceSlice(NamedTuple):
    """A slice of ``length`` tokens from a ``piece``, starting at offset ``skip``."""

    piece: int
    skip: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_ID,
    pad_id: int = EOS_ID,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack every token into exactly one sequence of at most ``capacity``.

    Returns one row per sequence with its ``sequence_id``, ``length``, ``ids`` (little-endian uint32) and ordered
    ``pieces``. A piece has a ``doc_id``, its ``start`` within that document's ``doc_tokens`` tokens, a ``length`` and
    an ``offset``; offsets are contiguous from 0. The ids are padded to ``capacity`` with ``pad_id``, unless the length
    is a power of two. Sequence ids are not consecutive, and the output is independent of input order and partitioning.

    Null and empty texts produce only ``end_id``. Texts are never truncated, so task memory grows with text length.
    Rows with null or duplicate ids are packed like any other, and duplicate rows are spread across groups if they
    would overflow a single one. Other columns are ignored regardless of name, and empty input yields no sequences.
    ``tokenizer_file`` only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tasks.ship_package(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = to_working_copy(docs).select("doc_id", "text", "text_key")
    size_stats = compute_weight_stats(
        texts_df,
        F.xxhash64("doc_id", "text_key"),
        f"coalesce(octet_length(text), 0L) + {_ROW_OVERHEAD_BYTES}",
    )
    if size_stats.repeats > group_bytes:
        texts_df = replicate_rows(
            settle(texts_df.groupBy(texts_df.columns).agg(F.count("*").alias("copy"))),
            "copy",
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        ids, bounds = encoder_for(tokenizer_broadcast.value).encode_with_end(
            list(tasks.iter_utf8_bytes(group["text"])), end_id
        )
        first_id = group["group"][0].as_py() << _SEQUENCE_ID_BITS
        return _build_sequences(
            group["doc_id"].combine_chunks(), ids, bounds, first_id, capacity, pad_id
        )

    num_groups = size_stats.parts(group_bytes)
    assigned_df = texts_df.withColumn(
        "group",
        F.pmod(F.xxhash64(*texts_df.drop("text").columns), F.lit(num_groups)).cast(
            "int"
        ),
    )
    return (
        assigned_df.repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with its ``sequence_id`` and its slice of ``ids``."""
    pieces_df = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return pieces_df.withColumn(
        "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )


def pack_bins(
    lengths: Sequence[int], capacity: int, slack: float = CAPACITY_SLACK
) -> list[list[PieceSlice]]:
    """Pack pieces of the given ``lengths`` into a near-minimal number of bins, each holding at most ``capacity``.

    Differencing starts with the minimum number of bins for the total length. Bins within capacity are final; the
    pieces of overfull bins are repartitioned into a larger number of bins. Once adding bins would exceed ``slack``,
    the overflow is split off and moved to the least loaded bins.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    max_bins = -(-sum(lengths) // capacity) * (1 + slack)
    final_bins = [
        (length, [piece]) for piece, length in enumerate(lengths) if length == capacity
    ]
    pending = {
        piece: length for piece, length in enumerate(lengths) if length < capacity
    }
    overfull_bins, increment = [], 1
    while pending:
        num_bins = max(
            -(-sum(pending.values()) // capacity), len(overfull_bins) + increment
        )
        if len(final_bins) + num_bins > max_bins:
            break
        partition = largest_differencing(pending, num_bins)
        final_bins += [bin_ for bin_ in partition if bin_[0] <= capacity]
        overfull_bins = [bin_ for bin_ in partition if bin_[0] > capacity]
        # Double the increment while most bins still overflow, since adding only a few would make little progress.
        increment = 2 * increment if len(overfull_bins) > 0.75 * num_bins else 1
        pending = {
            piece: lengths[piece] for _, pieces in overfull_bins for piece in pieces
        }
    bins = [
        [PieceSlice(piece, 0, lengths[piece]) for piece in pieces]
        for _, pieces in final_bins + overfull_bins
    ]
    return _redistribute_overflow(bins, capacity)


def largest_differencing(
    lengths: Mapping[int, int], count: int
) -> list[tuple[int, list[int]]]:
    """Partition pieces into at most ``count`` bins of nearly equal load, returned as ``(load, pieces)`` pairs.

    Every piece starts as its own partial partition. The two partitions with the largest load spread are merged,
    pairing the most loaded bins of one with the least loaded of the other, until only one remains.
    A partition is a heap of its non-empty bins, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-length, piece, length, [(length, [piece])])
        for piece, length in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, bins), (_, _, other_max_load, other_bins) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        smaller, larger = sorted((bins, other_bins), key=len)
        pair_range = range(len(smaller) + len(larger) - count)
        ascending, descending = [heapq.heappop(larger) for _ in pair_range], [
            heapq.heappop(smaller) for _ in pair_range
        ][::-1]
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(ascending, descending, strict=True)
        ]
        for bin_ in merged + smaller:
            heapq.heappush(larger, bin_)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == count else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, larger))
    return partitions[0][3]


def _redistribute_overflow(
    bins: list[list[PieceSlice]], capacity: int
) -> list[list[PieceSlice]]:
    """Trim the longest pieces of each overfull bin and move the excess, longest first, to the least loaded bins."""
    loads = [sum(piece_slice.length for piece_slice in bin_) for bin_ in bins]
    overflow_slices = []
    for bin_, load in zip(bins, loads, strict=True):
        while load > capacity:
            bin_.sort(key=attrgetter("length"))
            piece, _, length = bin_.pop()
            if kept_length := max(length - (load - capacity), 0):
                bin_.append(PieceSlice(piece, 0, kept_length))
            overflow_slices.append(PieceSlice(piece, kept_length, length - kept_length))
            load -= length - kept_length
    load_heap = sorted(
        (load, bin_index) for bin_index, load in enumerate(loads) if load < capacity
    )
    for piece, skip, length in sorted(
        overflow_slices, key=attrgetter("length"), reverse=True
    ):
        while length:
            load, bin_index = load_heap[0]
            slice_length = min(length, capacity - load)
            bins[bin_index].append(PieceSlice(piece, skip, slice_length))
            heapq.heapreplace(load_heap, (load + slice_length, bin_index))
            skip = skip + slice_length
            length = length - slice_length
    return bins


def _build_sequences(
    doc_ids: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    first_id: int,
    capacity: int,
    pad_id: int,
) -> pa.Table:
    """Build the sequences of one group from its documents' concatenated token ``ids``, delimited by ``bounds``."""
    doc_tokens = np.diff(bounds)
    doc_indices, index_in_doc = compute_slice_positions(-(-doc_tokens // capacity))
    bins = pack_bins(
        np.minimum(
            doc_tokens[doc_indices] - index_in_doc * capacity, capacity
        ).tolist(),
        capacity,
    )
    pieces, skips, lengths = np.array(list(chain.from_iterable(bins))).T
    doc_indices = doc_indices[pieces]
    starts = index_in_doc[pieces] * capacity + skips

    bin_bounds = lengths_to_bounds(list(map(len, bins)))
    piece_bounds = lengths_to_bounds(lengths)
    bin_indices = compute_slice_positions(np.diff(bin_bounds))[0]
    bin_loads = np.diff(piece_bounds[bin_bounds])
    offsets = piece_bounds[:-1] - piece_bounds[bin_bounds[bin_indices]]
    id_bounds = lengths_to_bounds(
        np.where(bin_loads & (bin_loads - 1), capacity, bin_loads)
    )
    packed = np.full(id_bounds[-1], pad_id, "<u4")
    for target, source, length in zip(
        id_bounds[bin_indices] + offsets,
        bounds[doc_indices] + starts,
        lengths,
        strict=True,
    ):
        packed[target : target + length] = ids[source : source + length]

    piece_structs = pa.StructArray.from_arrays(
        [doc_ids.take(doc_indices), starts, lengths, doc_tokens[doc_indices], offsets],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "length": bin_loads,
            "ids": tasks.pack_arrays(packed, id_bounds),
            "pieces": pa.ListArray.from_arrays(
                bin_bounds.astype(np.int32), piece_structs
            ),
        }
    )
