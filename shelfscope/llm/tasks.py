"""Utilities for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Arrays derived from this much text fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
# If a file that executors have already fetched is overwritten, all later tasks in the session fail.
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, unless it was submitted as an archive."""
    archive_name = f"{_PACKAGE_DIR.name}-code.zip"
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(archive_name) for path in spark.sparkContext.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", archive_name)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    str(source_path.relative_to(_PACKAGE_DIR.parent)),
                    source_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so the optimiser does not duplicate it into downstream filters."""
    ship_package(spark)
    return F.arrow_udf(
        lambda *columns: func(*columns), return_type
    ).asNondeterministic()


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def batch_by_size[Item](
    items: Iterable[Item],
    max_bytes: int = BLOCK_BYTES,
    size: Callable[[Item], int] = len,
) -> Iterator[list[Item]]:
    """Group consecutive items into batches of at most ``max_bytes``; an oversized item gets its own batch."""
    batch, batch_bytes = [], 0
    for item in items:
        item_bytes = size(item) + 1
        if batch and batch_bytes + item_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item_bytes
    if batch:
        yield batch


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices with at most ``max_bytes`` in their ``text`` column, along with those texts as bytes."""
    for batch in batches:
        offset = 0
        for texts in batch_by_size(iter_utf8_bytes(batch["text"]), max_bytes):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer ``key_column`` changes, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        keys = batch[key_column].to_numpy()
        for start, stop in pairwise(find_run_bounds(keys)):
            yield int(keys[start]), batch[start:stop]


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the slices of ``values`` between consecutive ``bounds`` as binary values, which Spark moves without parsing."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_arrays`, returning the concatenated values and the bounds of each slice."""
    buffers = packed.to_numpy(zero_copy_only=False).tolist()
    return (
        np.frombuffer(b"".join(buffers), dtype),
        lengths_to_bounds(list(map(len, buffers))) // np.dtype(dtype).itemsize,
    )


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated slices with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the maximal runs over which all of the equal-length key arrays are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def compute_slice_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's slice index and offset within that slice, for concatenated slices of the given lengths."""
    slice_idx = np.repeat(np.arange(len(lengths)), lengths)
    return slice_idx, np.arange(len(slice_idx)) - lengths_to_bounds(lengths)[slice_idx]
