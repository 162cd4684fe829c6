"""Count fingerprints shared between texts, shuffling only a few bytes per fingerprint.

A corpus has about as many windows as words and most occur once, so one row per window would shuffle many
times the corpus size. Instead, texts are hash-partitioned into *shards* of a few megabytes. Each shard sends its
distinct fingerprints as packed arrays to hash *buckets*, and the buckets respond only for
fingerprints that are shared.

There are as many buckets as shards, so the number of direct messages would grow quadratically with corpus size until
each held a single fingerprint. Aggregation therefore has two levels: shards form about ``sqrt(shards)`` *groups* of
``seats`` shards each and send through their group's *relays*, each of which pre-aggregates a range of buckets.
This limits fan-in and fan-out to the group size and bounds skew: however frequent a fingerprint is, its bucket
receives it at most once per group. The same plan is used at every corpus size.

Messages hold sorted, delta-encoded *tags*: fingerprints truncated to their bucket ID plus 32 bits. As a result, about
one fingerprint in ten thousand collides with another, at any corpus size. There are no false negatives, and equal
fingerprints always get equal results; the operators compare the actual content afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfscope.llm.byte_planes import (
    pack_deltas,
    pack_integers,
    unpack_deltas,
    unpack_integers,
)
from shelfscope.llm.frames import TEXT_KEY_COLUMNS, compute_weight_stats
from shelfscope.llm.tasks import iter_utf8_bytes, find_run_bounds, ship_package

# A task needs about 40x this much memory. Larger shards produce fewer, larger messages.
SHARD_BYTES = 4 << 20

_HALF_HASH_BITS = 32
_ROW_OVERHEAD_BYTES = 64
_SHARDS_PER_TASK = 8
_PIECES_PER_SHARD = 4
_REQUEST_SCHEMA = "receiver long, sender long, first_rank long, tags binary, counts binary, seats binary"
_RESPONSE_SCHEMA = "asker long, ranks binary, counts binary, homes binary"

# Splits a text into chunks of roughly the given size in bytes, yielding (start offset, chunk) pairs.
type Cutter = Callable[[bytes, int], Iterable[tuple[int, bytes]]]


class Fingerprints(Protocol):
    """Fingerprint occurrences in a shard: the 64-bit hash of each and the row index of the text containing it."""

    hashes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class GlobalCounts:
    """Corpus-wide counts for the fingerprints of one shard."""

    distinct: np.ndarray
    """The shard's distinct fingerprints, in ascending order."""
    ranks: np.ndarray
    """For each occurrence, its index in ``distinct``."""
    counts: np.ndarray
    """For each distinct fingerprint, the number of texts or text chunks that contain it."""
    homes: np.ndarray
    """For each distinct fingerprint, -1 if unshared. Otherwise 0, or with ``with_homes`` an ID derived from shards containing it."""


class _ShardLayout(NamedTuple):
    """The number of ``shards`` in a corpus and the number of ``tasks`` per stage."""

    shards: int
    tasks: int

    @property
    def seats(self) -> int:
        return math.isqrt(self.shards - 1) + 1

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartition(self.tasks, key).groupBy(key)


def map_with_global_counts[Found: Fingerprints](
    texts_df: DataFrame,
    fingerprint_fn: Callable[[list[bytes]], Found],
    map_fn: Callable[[pa.Table, Found, GlobalCounts], pa.Table],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
    *,
    cut: Cutter | None = None,
    with_homes: bool = False,
) -> DataFrame:
    """Call ``map_fn`` on each shard of a working copy with its rows, its fingerprints and their global counts.

    Duplicate rows hash to the same shard. If they would exceed the shard size, they are collapsed into one row
    whose ``repeats`` column holds the original row count. If ``cut`` is given, long texts are split across
    shards with one row per chunk. The ``start`` column holds each row's offset in its original text.
    """
    ship_package(texts_df.sparkSession)
    sharded_df, layout = _assign_shards(texts_df, shard_bytes, cut)
    grouped_shards = layout.grouped(sharded_df, "shard")
    group_size = layout.seats

    def build_shard_requests(shard: pa.Table) -> pa.Table:
        distinct, counts = _count_fingerprints(
            fingerprint_fn(list(iter_utf8_bytes(shard["text"])))
        )
        tags = (
            distinct // np.uint64(math.ceil(2**_HALF_HASH_BITS / group_size**2))
        ).view(np.int64)
        shard_id = shard["shard"][0].as_py()
        relay_ids = (
            shard_id - shard_id % group_size + (tags >> _HALF_HASH_BITS) // group_size
        )
        return _build_requests(
            shard_id,
            relay_ids,
            tags,
            counts,
            np.full(len(tags), shard_id % group_size * with_homes),
        )

    def map_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints = fingerprint_fn(list(iter_utf8_bytes(shard["text"])))
        distinct, ranks = np.unique(fingerprints.hashes, return_inverse=True)
        return map_fn(
            shard,
            fingerprints,
            GlobalCounts(distinct, ranks, *_decode_responses(responses, len(distinct))),
        )

    responses_df = _build_responses(
        grouped_shards.applyInArrow(build_shard_requests, _REQUEST_SCHEMA),
        layout,
        with_homes,
    )
    return grouped_shards.cogroup(layout.grouped(responses_df, "asker")).applyInArrow(
        map_shard, schema
    )


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of unsigned 32-bit values, in ascending order."""
    pairs = np.sort(
        (first.astype(np.uint64) << _HALF_HASH_BITS) | second.astype(np.uint64)
    )
    pairs = pairs[find_run_bounds(pairs)[:-1]]
    return (pairs >> _HALF_HASH_BITS).view(np.int64), pairs.astype(np.uint32).astype(
        np.int64
    )


def _assign_shards(
    texts_df: DataFrame, shard_bytes: int, cut: Cutter | None
) -> tuple[DataFrame, _ShardLayout]:
    """Return the texts or their chunks with a ``shard`` column, along with the shard layout."""
    stats = compute_weight_stats(
        texts_df,
        F.xxhash64(*TEXT_KEY_COLUMNS),
        f"coalesce(octet_length(text), 0) + {_ROW_OVERHEAD_BYTES}",
    )
    if stats.repeats > shard_bytes:
        df = texts_df.groupBy(*TEXT_KEY_COLUMNS, "text").agg(
            F.count("*").alias("repeats")
        )
    else:
        df = texts_df.withColumn("repeats", F.expr("1L"))
    df = df.selectExpr(
        *TEXT_KEY_COLUMNS, "repeats", "0L AS start", "binary(text) AS text"
    )
    if cut and stats.heaviest > shard_bytes:
        is_long = F.expr(f"coalesce(length(text), 0) > {shard_bytes}")
        chunks_df = _pieces(
            df.filter(is_long), cut, -(-shard_bytes // _PIECES_PER_SHARD)
        )
        df = df.filter(~is_long).unionByName(chunks_df)

    num_shards = stats.parts(shard_bytes)
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    layout = _ShardLayout(
        num_shards,
        tasks=max(
            min(shuffle_partitions, num_shards**2), num_shards // _SHARDS_PER_TASK
        ),
    )
    return (
        df.withColumn(
            "shard", F.pmod(F.xxhash64(*TEXT_KEY_COLUMNS, "start"), F.lit(num_shards))
        ),
        layout,
    )


def _pieces(df: DataFrame, cut: Cutter, chunk_bytes: int) -> DataFrame:
    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(iter_utf8_bytes(batch["text"])):
                source_row = batch.select([*TEXT_KEY_COLUMNS, "repeats"]).slice(
                    row_index, 1
                )
                for start, chunk in cut(text, chunk_bytes):
                    yield source_row.append_column(
                        "start", pa.array([start])
                    ).append_column("text", pa.array([chunk]))

    return df.mapInArrow(
        split_texts, "doc_id long, text_key long, repeats long, start long, text binary"
    )


def _build_responses(
    requests_df: DataFrame, layout: _ShardLayout, with_homes: bool
) -> DataFrame:
    """Build the responses to the shards. Each relay merges its requests and queries the buckets as a single shard would."""
    group_size = layout.seats

    def forward_requests(requests: pa.Table) -> pa.Table:
        batch = _RequestBatch(requests)
        relay_id = requests["receiver"][0].as_py()
        min_shard_offsets = batch.combined(np.minimum, batch.numbers("seats"))
        return _build_requests(
            relay_id,
            batch.tags >> _HALF_HASH_BITS,
            batch.tags,
            batch.totals(),
            min_shard_offsets,
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        batch = _RequestBatch(requests)
        homes = np.zeros_like(batch.tags)
        if with_homes:
            shard_ids = batch.senders() // group_size * group_size + batch.numbers(
                "seats"
            )
            homes = batch.combined(
                np.minimum, shard_ids
            ) * layout.shards + batch.combined(np.maximum, shard_ids)
        return batch.replies(batch.totals(), homes)

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        batch = _RequestBatch(requests)
        return batch.replies(*_decode_responses(responses, len(batch.tags)))

    relays = layout.grouped(requests_df, "receiver")
    responses_df = layout.grouped(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), "receiver"
    ).applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA)
    return relays.cogroup(layout.grouped(responses_df, "asker")).applyInArrow(
        forward_responses, _RESPONSE_SCHEMA
    )


class _RequestBatch:
    """The requests to one relay or bucket. Their *entries* are concatenated; ``tags`` holds the distinct tags."""

    def __init__(self, requests: pa.Table) -> None:
        self._messages = requests
        tags, self._bounds = unpack_deltas(requests["tags"])
        order = np.argsort(tags, kind="stable")
        tags = tags[order]
        is_first = np.append(True, tags[1:] != tags[:-1])
        self.tags = tags[is_first]
        self._firsts = order[is_first]
        # Duplicate tags are rare, so entries after the first are stored separately, each with its index in ``tags``.
        duplicate_indices = np.flatnonzero(~is_first)
        self._further = order[duplicate_indices]
        self._further_tags = duplicate_indices - np.arange(
            1, len(duplicate_indices) + 1
        )

    def numbers(self, column: str) -> np.ndarray:
        """Decode a packed column into one integer per entry."""
        return unpack_integers(self._messages[column])[0]

    def senders(self) -> np.ndarray:
        """Return the sender ID of each entry."""
        return np.repeat(self._messages["sender"].to_numpy(), np.diff(self._bounds))

    def combined(self, reduce_op: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-entry values to one value per tag."""
        results = values[self._firsts]
        reduce_op.at(results, self._further_tags, values[self._further])
        return results

    def totals(self) -> np.ndarray:
        """Return the number of texts containing each tag, summed over all senders."""
        return self.combined(np.add, self.numbers("counts"))

    def replies(self, counts: np.ndarray, homes: np.ndarray) -> pa.Table:
        """Build a response for each sender with the counts and home IDs of its shared tags."""
        tag_indices = np.flatnonzero(counts > 1)
        shared_entries, tag_indices = distinct_pairs(
            np.append(self._firsts[tag_indices], self._further),
            np.append(tag_indices, self._further_tags),
        )
        request_indices = np.searchsorted(self._bounds, shared_entries, "right") - 1
        ranks = (self._messages["first_rank"].to_numpy() - self._bounds[:-1])[
            request_indices
        ] + shared_entries
        bounds = find_run_bounds(request_indices)
        return pa.table(
            {
                "asker": self._messages["sender"].to_numpy()[
                    request_indices[bounds[:-1]]
                ],
                "ranks": pack_deltas(ranks, bounds),
                "counts": pack_integers(counts[tag_indices], bounds),
                "homes": pack_integers(homes[tag_indices], bounds),
            }
        )


def _count_fingerprints(fingerprints: Fingerprints) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct fingerprints and the number of texts containing each."""
    distinct, ranks = np.unique(fingerprints.hashes, return_inverse=True)
    return distinct, np.bincount(distinct_pairs(ranks, fingerprints.rows)[0])


def _build_requests(
    sender_id: int,
    receiver_ids: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    shard_offsets: np.ndarray,
) -> pa.Table:
    """Build one request per receiver: its sorted ``tags``, each with its text count and lowest shard offset in the group."""
    bounds = find_run_bounds(receiver_ids)
    return pa.table(
        {
            "receiver": receiver_ids[bounds[:-1]],
            "sender": np.full(len(bounds) - 1, sender_id),
            "first_rank": bounds[:-1],
            "tags": pack_deltas(tags, bounds),
            "counts": pack_integers(counts, bounds),
            "seats": pack_integers(shard_offsets, bounds),
        }
    )


def _decode_responses(
    responses: pa.Table, num_tags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each requested tag's count and home ID. Tags are identified by rank, so responses stay valid for a recomputed shard or relay."""
    counts = np.ones(num_tags, np.int64)
    homes = np.full(num_tags, -1)
    shared_ranks, _ = unpack_deltas(responses["ranks"])
    counts[shared_ranks], _ = unpack_integers(responses["counts"])
    homes[shared_ranks], _ = unpack_integers(responses["homes"])
    return counts, homes
