"""Utilities for removing possibly overlapping spans from a sequence."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def merge_span_lists(span_lists: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """Apply :func:`merge_spans` to each list of ``start``/``stop`` structs, treating a null list as empty."""
    for spans in span_lists:
        fields = (
            [spans.values.field(name).to_pylist() for name in ("start", "stop")]
            if spans.is_valid
            else []
        )
        yield merge_spans(zip(*fields, strict=True))


def clip_spans(
    spans: list[tuple[int, int]], begin: int, end: int
) -> list[tuple[int, int]]:
    """Clip sorted, disjoint spans to ``[begin, end)`` and return them relative to ``begin``."""
    overlapping = spans[
        bisect_right(spans, begin, key=itemgetter(1)) : bisect_left(
            spans, end, key=itemgetter(0)
        )
    ]
    return [
        (max(start, begin) - begin, min(stop, end) - begin)
        for start, stop in overlapping
    ]


def slices_outside_spans[Items: Sequence](
    items: Items, spans: Iterable[tuple[int, int]]
) -> Iterator[Items]:
    """Yield the slices of ``items`` before, between and after sorted, disjoint spans."""
    position = 0
    for start, stop in spans:
        yield items[position:start]
        position = stop
    yield items[position:]
