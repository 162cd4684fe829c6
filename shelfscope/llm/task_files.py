"""Read and write raw files from within tasks, since Spark's built-in formats cannot do so incrementally.

Tasks access storage through PyArrow: local and network file systems, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``address`` once the ``with`` block succeeds."""
    fs, path = _resolve_filesystem(address)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def opened(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve an absolute local path or a Hadoop-style URI to a PyArrow file system and path."""
    uri = (
        f"file:{address}"
        if address.startswith("/")
        else re.sub(r"^s3[an]:", "s3:", address)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))
