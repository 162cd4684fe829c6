"""Detection and removal of benchmark contamination in training documents.

Hashes of the benchmark's word windows (n-grams) are broadcast. Every window of every document is looked up
in them, and each hit is verified word by word to rule out hash collisions. Documents are not shuffled unless
the benchmark requires multiple broadcasts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import (
    TEXT_KEY_COLUMNS,
    settle,
    from_working_copy,
    to_working_copy,
)
from shelfscope.llm.spans import merge_spans, slices_outside_spans
from shelfscope.llm.tasks import make_arrow_udf, batch_by_size, iter_utf8_bytes
from shelfscope.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedTexts
from shelfscope.workspace import release

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# Maximum benchmark text per broadcast. The in-memory index is about 12 times this size.
BROADCAST_BYTES = 8 << 20

_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": pa.list_(pa.int32()),
        "items": pa.list_(pa.string()),
    }
)
_HITS_SPARK_TYPE = "struct<n_words: long, words: array<int>, items: array<string>>"

type _Item = tuple[str | None, bytes]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Mark the words of each document that belong to a ``window``-word n-gram also found in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; a non-empty item shorter than ``window`` counts as one window.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A benchmark larger than
    ``broadcast_bytes`` is broadcast in chunks of that size, with one pass over the documents per chunk.

    Adds ``n_words``, ``hit_words`` (zero-based positions), ``n_hit``, ``item_ids`` (sorted strings) and
    ``contaminated``, which is true if at least one word and at least ``percent`` percent of all words match.
    Null texts have no words. Items with a null id produce hits but are omitted from ``item_ids``. Rows are
    evaluated independently regardless of id, and texts are never truncated. Output columns overwrite input
    columns of the same name, and empty input produces empty output.
    """
    return from_working_copy(
        docs,
        _with_hits(to_working_copy(docs), benchmark, window, broadcast_bytes),
        n_words="hits.n_words",
        hit_words="sort_array(hits.words)",
        n_hit="bigint(size(hits.words))",
        item_ids="sort_array(hits.items)",
        contaminated=_is_contaminated_sql(percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`mark_contamination` would flag and return the rest unchanged."""
    scanned_df = _with_hits(to_working_copy(docs), benchmark, window, broadcast_bytes)
    return from_working_copy(
        docs, scanned_df.filter(f"NOT ({_is_contaminated_sql(percent)})")
    )


def remove_hit_spans(marked: DataFrame) -> DataFrame:
    """Add ``kept_text``, the text with matched spans removed, to the output of :func:`mark_contamination`."""
    remove_hits_udf = make_arrow_udf(marked.sparkSession, _remove_hit_words, "string")
    hit_text = F.when(F.size("hit_words") > 0, F.col("text"))
    return marked.withColumn(
        "kept_text", F.coalesce(remove_hits_udf(hit_text, "hit_words"), "text")
    )


def _is_contaminated_sql(percent: int) -> str:
    return f"size(hits.words) > 0 AND 100L * size(hits.words) >= {int(percent)} * hits.n_words"


def _with_hits(
    df: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Add the ``hits`` struct, merged across all benchmark chunks. Chunks are broadcast one at a time.

    Passes for additional chunks materialize only their hits, so the corpus is never copied.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = df.sparkSession
    chunks = _split_benchmark(benchmark, broadcast_bytes)
    # A struct join key is null-safe in its fields, so rows with a null id still join to their hits.
    df = df.withColumn("identity", F.struct(*TEXT_KEY_COLUMNS))

    def scan_chunk(items: Sequence[_Item]) -> tuple[DataFrame, Broadcast]:
        index = spark.sparkContext.broadcast(_BenchmarkIndex(items, window))
        return (
            df.withColumn(
                "hits",
                make_arrow_udf(spark, partial(_scan_for_hits, index), _HITS_SPARK_TYPE)(
                    "text"
                ),
            ),
            index,
        )

    def materialize_hits(items: Sequence[_Item]) -> DataFrame:
        scanned_df, index = scan_chunk(items)
        hits_df = settle(
            scanned_df.filter("size(hits.words) > 0").select(
                "identity", "hits.words", "hits.items"
            )
        )
        index.destroy()
        return hits_df

    first_chunk = next(chunks, [])
    hit_dfs = [materialize_hits(items) for items in chunks]
    scanned_df, _ = scan_chunk(first_chunk)
    return _merge_stored_hits(scanned_df, hit_dfs) if hit_dfs else scanned_df


def _merge_stored_hits(df: DataFrame, hit_dfs: list[DataFrame]) -> DataFrame:
    """Merge each row's ``hits`` with those materialized by other passes, joining on ``identity``."""
    agg_exprs = {
        field: f"array_distinct(flatten(collect_set({field})))"
        for field in ("words", "items")
    }
    extra_hits_df = settle(
        reduce(DataFrame.unionByName, hit_dfs)
        .groupBy("identity")
        .agg(*named_exprs(**agg_exprs))
    )
    release(*hit_dfs)
    merged_fields = (
        F.expr(f"array_union(hits.{field}, coalesce({field}, array())) AS {field}")
        for field in agg_exprs
    )
    return df.join(extra_hits_df, "identity", "left").withColumn(
        "hits", F.struct("hits.n_words", *merged_fields)
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[list[_Item]]:
    """Lazily fetch the benchmark items in chunks of at most ``max_bytes``."""
    rows = (
        benchmark.filter("text IS NOT NULL")
        .selectExpr("string(item_id)", "binary(text)")
        .toLocalIterator()
    )
    items = ((item_id, bytes(text)) for item_id, text in rows)
    return batch_by_size(
        items, max_bytes, size=lambda item: len(item[0] or "") + len(item[1])
    )


class _WindowHashSet:
    """A set of fixed-width windows, stored as sorted hashes with a bitmap prefilter that rejects most misses."""

    def __init__(
        self, words: TokenizedTexts, window_starts: np.ndarray, width: int
    ) -> None:
        hashes = words.window_hashes(window_starts, width)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._first_words = window_starts[order]
        self._mask = (16 << len(hashes).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[hashes.view(np.int64) & self._mask] = True

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each hash found in the set, with the start positions of the windows that have it."""
        indices = np.flatnonzero(self._occupied[hashes.view(np.int64) & self._mask])
        low, high = (
            np.searchsorted(self._hashes, hashes[indices], side)
            for side in ("left", "right")
        )
        for match in np.flatnonzero(low < high):
            yield indices[match], self._first_words[low[match] : high[match]]


class _BenchmarkIndex:
    """An index of the word windows in a chunk of benchmark items, keyed by window width."""

    def __init__(self, items: Sequence[_Item], window: int) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._words = words = TokenizedTexts(
            [text for _, text in items], ALPHANUMERIC_LOWER_TABLE
        )
        starts_by_width = {
            width: words.bounds[:-1][words.counts == width]
            for width in range(1, window)
        }
        starts_by_width[window] = words.windows(window)[1]
        self._sets = {
            width: _WindowHashSet(words, starts, width)
            for width, starts in starts_by_width.items()
            if len(starts)
        }

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, list[int], list[str]]]:
        """Yield each text's word count, matched word positions and matching item ids."""
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWER_TABLE)
        hit_words = [set() for _ in texts]
        hit_items = [set() for _ in texts]
        items_by_ngram: dict[bytes, set[str | None]] = {}
        for width, hash_set in self._sets.items():
            rows, window_starts = words.windows(width)
            for window_index, candidates in hash_set.matches(
                words.window_hashes(window_starts, width)
            ):
                ngram = words.spell(window_starts[window_index], width)
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_with(ngram, candidates, width)
                if items_by_ngram[ngram]:
                    start = (
                        window_starts[window_index] - words.bounds[rows[window_index]]
                    )
                    hit_words[rows[window_index]].update(range(start, start + width))
                    hit_items[rows[window_index]].update(items_by_ngram[ngram])
        for count, positions, items in zip(
            words.counts.tolist(), hit_words, hit_items, strict=True
        ):
            yield count, list(positions), list(items - {None})

    def _items_with(
        self, ngram: bytes, candidates: np.ndarray, width: int
    ) -> set[str | None]:
        verified_starts = [
            start for start in candidates if self._words.spell(start, width) == ngram
        ]
        return {
            self._ids[item]
            for item in np.searchsorted(self._words.bounds, verified_starts, "right")
            - 1
        }


def _scan_for_hits(index: Broadcast[_BenchmarkIndex], texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hits
            for block in batch_by_size(iter_utf8_bytes(texts))
            for hits in index.value.scan(block)
        ],
        _HITS_ARROW_TYPE,
    )


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    """Remove each span of matched words, including separators inside it; return null for texts with no hits."""

    def remove_spans(text: bytes, positions: list[int]) -> bytes:
        words = TokenizedTexts([text], ALPHANUMERIC_LOWER_TABLE)
        spans = merge_spans((position, position + 1) for position in positions)
        return b"".join(
            slices_outside_spans(
                text,
                [(words.starts[start], words.ends[stop - 1]) for start, stop in spans],
            )
        )

    rows = zip(iter_utf8_bytes(texts), hit_words.to_pylist(), strict=True)
    return pa.array(
        [
            remove_spans(text, positions) if positions else None
            for text, positions in rows
        ],
        pa.string(),
    )
