"""Buffered readers for processing arbitrarily large files within a task's memory limit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa

_READ_AHEAD_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 14


class LazyFileBytes:
    """A sliceable, searchable view of an open file that buffers only the most recently read range."""

    def __init__(
        self, file: pa.NativeFile, read_ahead: int = _READ_AHEAD_BYTES
    ) -> None:
        self._file = file
        self._size = file.size()
        self._read_ahead = read_ahead
        self._held_from, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if stop <= start:
            return b""
        if start < self._held_from or stop > self._held_from + len(self._held):
            read_size = min(max(stop - start, self._read_ahead), self._size - start)
            self._held_from, self._held = start, self._file.read_at(read_size, start)
        return self._held[start - self._held_from : stop - self._held_from]

    def chunks(self, start: int, stop: int) -> Iterator[bytes]:
        """Iterate over the bytes in ``[start, stop)`` in chunks of a few kilobytes."""
        return (
            self[offset : min(offset + _CHUNK_BYTES, stop)]
            for offset in range(start, stop, _CHUNK_BYTES)
        )

    def has(self, marker: bytes, position: int) -> bool:
        """Return whether ``marker`` occurs at ``position``."""
        return self[position : position + len(marker)] == marker

    def next(self, marker: bytes, start: int) -> int:
        """Return the first position of ``marker`` at or after ``start``, or the file size if not found."""
        for offset in range(start, self._size, _CHUNK_BYTES):
            if (
                index := self[offset : offset + _CHUNK_BYTES + len(marker) - 1].find(
                    marker
                )
            ) >= 0:
                return offset + index
        return self._size


class LazyGzipBytes:
    """A view of the gzip member at ``offset``, decompressed on demand as it is sliced and searched.

    Once the member is fully decompressed, ``stored_end`` is its end offset in the file. Truncated or corrupt
    data raises ``ValueError`` or ``zlib.error``.
    """

    def __init__(self, source: LazyFileBytes, offset: int) -> None:
        self.stored_end = offset
        self._chunks = source.chunks(offset, len(source))
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._held_from, self._held = 0, bytearray()

    def __getitem__(self, span: slice) -> bytes:
        while self._held_from + len(self._held) < span.stop and not self._inflater.eof:
            self._inflate()
        return bytes(
            self._held[span.start - self._held_from : span.stop - self._held_from]
        )

    def has(self, marker: bytes, position: int) -> bool:
        """Return whether ``marker`` occurs at ``position``."""
        return self[position : position + len(marker)] == marker

    def next(self, marker: bytes, start: int) -> int:
        """Return the first position of ``marker`` at or after ``start``, or the decompressed size if not found."""
        start -= self._held_from
        while (index := self._held.find(marker, start)) < 0 and not self._inflater.eof:
            start = max(start, len(self._held) - len(marker))
            self._inflate()
        return self._held_from + (len(self._held) if index < 0 else index)

    def forget(self, position: int) -> None:
        """Discard buffered bytes before ``position``. They must not be accessed again."""
        del self._held[: position - self._held_from]
        self._held_from = position

    def _inflate(self) -> None:
        if not (chunk := next(self._chunks, b"")):
            raise ValueError("the member is cut short")
        self._held += self._inflater.decompress(chunk)
        self.stored_end += len(chunk) - len(self._inflater.unused_data)
