"""Exact substring deduplication using many suffix arrays, each small enough for a single task.

The *anchor* of a window is its minimizer: the substring of about two thirds its length with the smallest hash.
Equal windows have equal anchors, so a window whose anchor occurs in no other document cannot be a duplicate. The
remaining windows are shuffled as text *fragments*, partitioned by an ``address`` key derived from the shards that
contain their anchor. This keeps a copied passage contiguous and sends all occurrences of a window to the same
suffix array, where they sort next to each other.

A skewed address is salted into several partitions. Each partition is deduplicated locally, and its remaining
windows are repartitioned by anchor and then, if a partition is still too large, by their full content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import (
    TEXT_KEY_COLUMNS,
    estimate_num_partitions,
    settle,
    from_working_copy,
    to_working_copy,
)
from shelfscope.llm.spans import merge_span_lists, slices_outside_spans
from shelfscope.llm.suffix_array import build_lcp_array, build_suffix_array
from shelfscope.llm.tally import SHARD_BYTES, GlobalCounts, map_with_global_counts
from shelfscope.llm.tasks import (
    make_arrow_udf,
    batch_by_size,
    lengths_to_bounds,
    iter_utf8_bytes,
    compute_slice_positions,
    find_run_bounds,
)
from shelfscope.llm.words import HASH_MULTIPLIER, mix64, sliding_uint64
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import release

WINDOW_BYTES = 50
# Maximum bytes of text per address in one suffix array. Building an array needs about 60x its text size in memory.
SUFFIX_ARRAY_BYTES = 1 << 20

# Longer runs are split into several fragments so that they can be sorted in different partitions.
_WINDOWS_PER_FRAGMENT = 1 << 14
_HASH_BATCH_SIZE = 1 << 15
_FRAGMENT_SCHEMA = (
    "doc_id long, text_key long, start long, content binary, address long"
)
_MATCH_SCHEMA = "doc_id long, text_key long, start long, stop long, content binary"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "n_spans": pa.int64(),
        "kept_bytes": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    array_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_bytes``, which is binary
    because a removal may split a multi-byte character. Null text is treated as empty. Duplicates within a document,
    or between rows with the same id, are kept. Rows with a null id are neither deduplicated nor matched against.
    A text larger than ``shard_bytes`` is searched in overlapping chunks across tasks, with the same result.
    Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    working_df = to_working_copy(docs)
    spans = _find_duplicate_spans(
        working_df.filter("doc_id IS NOT NULL"), window, shard_bytes, array_bytes
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_byte_spans,
        "n_bytes long, n_removed long, n_spans long, kept_bytes binary",
    )
    result_df = working_df.join(spans, TEXT_KEY_COLUMNS, "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return from_working_copy(
        docs, result_df, **{name: f"cut.{name}" for name in _REMOVAL_RESULT_TYPE.names}
    )


def _find_duplicate_spans(
    working_df: DataFrame, window: int, shard_bytes: int, array_bytes: int
) -> DataFrame:
    """Return an array of duplicate ``spans`` for each text that shares substrings with earlier documents."""
    anchor_length = -(-window * 5 // 8)
    anchor_fn = partial(_AnchorRuns, window=window, length=anchor_length)
    split_fn = partial(_split_overlapping_chunks, overlap=window - 1)
    fragments = map_with_global_counts(
        working_df,
        anchor_fn,
        _extract_shared_fragments,
        _FRAGMENT_SCHEMA,
        shard_bytes,
        cut=split_fn,
        with_homes=True,
    )
    match_dfs = [_search(fragments, window, array_bytes, divide=True)]
    for length in (anchor_length, window):
        unresolved_df = match_dfs[-1].filter("content IS NOT NULL")
        if unresolved_df.isEmpty():
            break
        fragments = _split_by_anchor(unresolved_df, window, length)
        match_dfs.append(
            _search(fragments, window, array_bytes, divide=length < window)
        )

    duplicates_df = reduce(DataFrame.unionByName, match_dfs).filter("content IS NULL")
    spans = settle(
        duplicates_df.groupBy(*TEXT_KEY_COLUMNS).agg(
            F.expr("collect_set(struct(start, stop)) AS spans")
        )
    )
    release(*match_dfs)
    return spans


def _split_overlapping_chunks(
    text: bytes, size: int, overlap: int
) -> Iterator[tuple[int, bytes]]:
    return (
        (start, text[start : start + size + overlap])
        for start in range(0, len(text) - overlap, size)
    )


class _AnchorRuns:
    """Runs of consecutive windows that share an anchor, as half-open ranges from ``starts`` to ``stops``."""

    def __init__(self, texts: list[bytes], window: int, length: int) -> None:
        self._texts, self._window = texts, window
        batch_runs, row_offset = [], 0
        for batch in batch_by_size(texts, _HASH_BATCH_SIZE):
            hashes, rows, starts, stops = _compute_anchor_runs(batch, window, length)
            batch_runs.append((hashes, rows + row_offset, starts, stops))
            row_offset += len(batch)
        self.hashes, self.rows, self.starts, self.stops = map(
            np.concatenate, zip(*batch_runs, strict=True)
        )

    def fragments(self, source_rows: pa.Table, addresses: np.ndarray) -> pa.Table:
        """Merge adjacent runs with the same address into fragments, dropping runs with a negative address.

        ``source_rows`` gives each text's document and its ``start`` offset within that document.
        """
        bounds = find_run_bounds(self.rows, addresses)
        has_address = addresses[bounds[:-1]] >= 0
        first_runs = bounds[:-1][has_address]
        last_runs = bounds[1:][has_address] - 1
        run_idx, fragment_idx = compute_slice_positions(
            -(
                (self.starts[first_runs] - self.stops[last_runs])
                // _WINDOWS_PER_FRAGMENT
            )
        )
        rows = self.rows[first_runs][run_idx]
        starts = self.starts[first_runs][run_idx] + fragment_idx * _WINDOWS_PER_FRAGMENT
        stops = (
            np.minimum(starts + _WINDOWS_PER_FRAGMENT, self.stops[last_runs][run_idx])
            + self._window
            - 1
        )
        byte_ranges = zip(rows.tolist(), starts.tolist(), stops.tolist(), strict=True)
        return (
            source_rows.select(TEXT_KEY_COLUMNS)
            .take(rows)
            .append_column(
                "start", pa.array(source_rows["start"].to_numpy()[rows] + starts)
            )
            .append_column(
                "content",
                pa.array(
                    [self._texts[row][start:stop] for row, start, stop in byte_ranges],
                    pa.binary(),
                ),
            )
            .append_column("address", pa.array(addresses[first_runs][run_idx]))
        )


def _compute_anchor_runs(
    texts: list[bytes], window: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return each run's hash, text index, start and stop. Rolling hashes and sliding minima are built by doubling."""
    bounds = lengths_to_bounds([len(text) for text in texts])
    covered = min(length, 8)
    hashes = sliding_uint64(b"".join(texts) + bytes(window)) << np.uint64(
        64 - 8 * covered
    )
    while step := min(covered, length - covered):
        hashes = (
            hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * covered)) + hashes[step:]
        )
        covered = covered + step
    hashes *= HASH_MULTIPLIER
    while step := min(covered - length + 1, window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step

    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    breaks = np.append(True, hashes[1:] != hashes[:-1])
    breaks[bounds] = breaks[window_ends] = True
    breaks = np.flatnonzero(breaks)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, bounds)))
    valid_runs = np.flatnonzero(breaks[:-1] < window_ends[rows])
    rows = rows[valid_runs]
    return (
        mix64(hashes[breaks[valid_runs]]),
        rows,
        breaks[valid_runs] - bounds[rows],
        breaks[valid_runs + 1] - bounds[rows],
    )


def _extract_shared_fragments(
    shard: pa.Table, anchors: _AnchorRuns, tally: GlobalCounts
) -> pa.Table:
    return anchors.fragments(shard, tally.homes[tally.ranks])


def _split_by_anchor(unresolved_df: DataFrame, window: int, length: int) -> DataFrame:
    """Re-split fragments so that each window's address is the hash of its anchor of ``length`` bytes."""

    def split_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_rows = pa.table(batch)
            for texts in batch_by_size(iter_utf8_bytes(batch["content"])):
                anchors = _AnchorRuns(texts, window, length)
                yield from anchors.fragments(
                    source_rows, (anchors.hashes >> 1).view(np.int64)
                ).to_batches()
                source_rows = source_rows[len(texts) :]

    return unresolved_df.mapInArrow(split_fragments, _FRAGMENT_SCHEMA)


def _search(
    fragments: DataFrame, window: int, array_bytes: int, *, divide: bool
) -> DataFrame:
    """Run the suffix array search. Each output row is a duplicate span, or unresolved ``content`` of a salted address.

    Small addresses are hashed into shared suffix arrays that average half of ``array_bytes``.
    """
    fragments = settle(fragments.withColumn("size", F.length("content")))
    num_shared_arrays = estimate_num_partitions(fragments, "2 * size", array_bytes)
    salt_counts_df = fragments.groupBy("address").agg(
        F.expr(f"ceil(sum(size) / {array_bytes}) AS parts")
    )
    salted_key_expr = "xxhash64(address, pmod(xxhash64(doc_id, start), parts))"
    keyed_df = look_up(
        fragments, salt_counts_df.filter(f"{divide} AND parts > 1"), "address", "left"
    ).withColumn(
        "array",
        F.expr(
            f"IF(parts IS NULL, pmod(xxhash64(address), {num_shared_arrays}), {salted_key_expr})"
        ),
    )

    def search_partition(partition: pa.Table) -> pa.Table:
        return _find_partition_duplicates(partition, window)

    matches_df = settle(
        keyed_df.groupBy("array").applyInArrow(search_partition, _MATCH_SCHEMA)
    )
    release(fragments)
    return matches_df


def _find_partition_duplicates(fragments: pa.Table, window: int) -> pa.Table:
    """Find the windows that also occur in an earlier document within ``fragments``."""
    contents = list(iter_utf8_bytes(fragments["content"]))
    text = b"".join(contents)
    sizes = np.array([len(content) for content in contents])
    # Label each position with its document's rank if a full window starts there, else with a sentinel above all ranks.
    doc_ranks = np.unique(fragments["doc_id"].to_numpy(), return_inverse=True)[1]
    sentinel_rank = len(contents)
    run_lengths = np.column_stack(
        [sizes - window + 1, np.full(len(sizes), window - 1)]
    ).ravel()
    position_ranks = np.repeat(
        np.column_stack([doc_ranks, np.full(len(sizes), sentinel_rank)]).astype(
            np.int32
        ),
        run_lengths,
    )

    suffix_array = build_suffix_array(text, window)
    group_starts = np.flatnonzero(build_lcp_array(text, suffix_array, window) < window)
    suffix_ranks = position_ranks[suffix_array]
    min_ranks = np.repeat(
        np.minimum.reduceat(suffix_ranks, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_duplicate = np.empty(len(suffix_array), bool)
    is_duplicate[suffix_array] = suffix_ranks > min_ranks

    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    bounds = find_run_bounds(rows, position_ranks, is_duplicate)
    is_salted = fragments["parts"][0].is_valid
    output_mask = (position_ranks[bounds[:-1]] != sentinel_rank) & (
        is_duplicate[bounds[:-1]] | is_salted
    )
    starts = bounds[:-1][output_mask]
    stops = bounds[1:][output_mask] + window - 1
    offsets = (fragments["start"].to_numpy() - lengths_to_bounds(sizes)[:-1])[
        rows[starts]
    ]
    unresolved = [
        None if is_duplicate[start] else text[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return (
        fragments.select(TEXT_KEY_COLUMNS)
        .take(rows[starts])
        .append_column("start", pa.array(starts + offsets))
        .append_column("stop", pa.array(stops + offsets))
        .append_column("content", pa.array(unresolved, pa.binary()))
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, merged_spans in zip(
        iter_utf8_bytes(texts), merge_span_lists(spans), strict=True
    ):
        kept_bytes = b"".join(slices_outside_spans(text, merged_spans))
        results.append(
            (len(text), len(text) - len(kept_bytes), len(merged_spans), kept_bytes)
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)
