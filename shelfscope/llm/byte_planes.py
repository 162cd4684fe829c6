"""Byte-plane encoding of integer slices into binary cells, using the smallest byte width that fits each slice.

A cell stores the width, then the least significant byte of every value, then the next byte of every value, and so on.
When few values are large, the higher *planes* are mostly zeros and compress well during a shuffle.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfscope.llm.tasks import lengths_to_bounds

_VALUE_DTYPE = np.dtype("<i8")


def pack_integers(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice between consecutive ``bounds`` as a cell. Slices must be non-empty and values non-negative."""
    return pa.array(
        (_encode_cell(values[start:stop]) for start, stop in pairwise(bounds)),
        pa.binary(),
    )


def unpack_integers(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_integers` into flattened values and per-cell bounds."""
    cell_planes = list(map(_read_planes, cells.to_pylist()))
    bounds = lengths_to_bounds([planes.shape[1] for planes in cell_planes])
    values = np.zeros(bounds[-1], _VALUE_DTYPE)
    for planes, (start, stop) in zip(cell_planes, pairwise(bounds), strict=True):
        _fill_from_planes(values[start:stop], planes)
    return values, bounds


def pack_deltas(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like :func:`pack_integers`, but delta-encode ascending slices as a first value followed by differences."""
    chunks = (values[start:stop] for start, stop in pairwise(bounds))
    return pa.array(
        (
            chunk[:1].astype(_VALUE_DTYPE).tobytes() + _encode_cell(np.diff(chunk))
            for chunk in chunks
        ),
        pa.binary(),
    )


def unpack_deltas(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_deltas` into flattened values and per-cell bounds."""
    parsed = [
        (
            np.frombuffer(cell, _VALUE_DTYPE, 1)[0],
            _read_planes(cell, _VALUE_DTYPE.itemsize),
        )
        for cell in cells.to_pylist()
    ]
    bounds = lengths_to_bounds(
        [delta_planes.shape[1] + 1 for _, delta_planes in parsed]
    )
    values = np.zeros(bounds[-1], _VALUE_DTYPE)
    for (first_value, delta_planes), (start, stop) in zip(
        parsed, pairwise(bounds), strict=True
    ):
        values[start] = first_value
        _fill_from_planes(values[start + 1 : stop], delta_planes)
        np.cumsum(values[start:stop], out=values[start:stop])
    return values, bounds


def _encode_cell(values: np.ndarray) -> bytes:
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    raw_bytes = np.ascontiguousarray(values, _VALUE_DTYPE).view(np.uint8)
    return b"".join(
        [
            bytes([width]),
            *(
                raw_bytes[plane :: _VALUE_DTYPE.itemsize].copy()
                for plane in range(width)
            ),
        ]
    )


def _read_planes(cell: bytes, start: int = 0) -> np.ndarray:
    return np.frombuffer(cell, np.uint8)[start + 1 :].reshape(cell[start], -1)


def _fill_from_planes(zeroed_out: np.ndarray, planes: np.ndarray) -> None:
    for byte_index, plane in enumerate(planes):
        zeroed_out.view(np.uint8)[byte_index :: _VALUE_DTYPE.itemsize] = plane
