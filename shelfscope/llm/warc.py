"""Write and read WARC files (ISO 28500), reporting the offset and checksum of every stored record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.functions.columns import named_exprs
from shelfscope.llm.frames import estimate_num_partitions, settle
from shelfscope.llm.stored_bytes import LazyGzipBytes, LazyFileBytes
from shelfscope.llm.task_files import opened, publishing
from shelfscope.llm.tasks import batch_by_size, iter_utf8_bytes, ship_package
from shelfscope.sinks.filesystem import Folder
from shelfscope.workspace import release, materialize_and_release

# Target uncompressed size of each output file.
TARGET_FILE_BYTES = 32 << 20
# Small files are packed into one read task, up to roughly this many bytes on disk.
_BYTES_PER_TASK = 16 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_ESTIMATED_HEADER_BYTES = 300
_BATCH_BYTES = 8 << 20
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "intact": pa.bool_(),
        "place": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write each row's ``url`` and ``html`` as a resource record, and return the ``records`` count per ``file``.

    Each record is a separate gzip member, so it can be read directly from its offset. A null URL is written as
    ``about:blank`` and null HTML as empty content. Duplicate rows are preserved, other columns are ignored, and
    empty input produces no files. Pages are never truncated. Output is deterministic and each file is committed
    atomically, so tasks are safe to retry. ``path`` must be a new or empty directory.
    """
    ship_package(pages.sparkSession)
    output_dir = Folder(pages.sparkSession, path)
    if output_dir.names_in("."):
        raise FileExistsError(f"{path} is not empty")
    output_dir.make(".")
    base_uri = output_dir.store_address
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    df = pages.selectExpr(
        "coalesce(url, 'about:blank') AS url", "coalesce(html, '') AS html"
    )
    df = df.select(
        "*",
        *named_exprs(
            key="xxhash64(url, html)",
            size=f"octet_length(html) + {_ESTIMATED_HEADER_BYTES}L",
        ),
    )
    key_sizes = settle(df.groupBy("key").agg(F.sum("size").alias("load")))
    num_files = estimate_num_partitions(key_sizes, "load", file_bytes)
    skewed_keys = materialize_and_release(
        key_sizes,
        key_sizes.selectExpr("key", f"ceil(2 * load / {file_bytes}) AS parts").where(
            "parts > 1"
        ),
    )

    def write_file(group: pa.Table) -> pa.Table:
        name = f"pages-{group['number'][0].as_py():06d}.warc.gz"
        page_counts = zip(
            iter_utf8_bytes(group["url"]),
            iter_utf8_bytes(group["html"]),
            group["copies"].to_pylist(),
            strict=True,
        )
        sorted_pages = (
            (url, html)
            for url, html, copies in sorted(page_counts)
            for _ in range(copies)
        )
        records = (
            _serialize_record(url, html, warc_date, f"{name}#{index}")
            for index, (url, html) in enumerate(sorted_pages)
        )
        with publishing(f"{base_uri}/{name}") as file:
            file.writelines(
                gzip.compress(record, compresslevel=1, mtime=0) for record in records
            )
        return pa.table({"file": [name], "records": [len(group)]})

    partitioned_df = _assign_file_numbers(df, skewed_keys, num_files).repartitionById(
        num_files, "number"
    )
    manifest = settle(
        partitioned_df.groupBy("number").applyInArrow(
            write_file, "file string, records long"
        )
    )
    release(skewed_keys)
    return manifest


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List the relative ``file`` name and full ``address`` of every ``*.warc`` and ``*.warc.gz`` under ``path``.

    Hidden files are included. Each large file gets its own partition; small files are packed together.
    """
    input_dir = Folder(spark, path)
    sizes = {
        name: size
        for name, size in sorted(input_dir.files().items())
        if name.endswith((".warc", ".warc.gz"))
    }
    file_groups = list(batch_by_size(sizes, _BYTES_PER_TASK, size=sizes.get))
    task_ids = pa.array(
        (task_id for task_id, names in enumerate(file_groups) for _ in names),
        pa.int32(),
    )
    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(sizes, pa.string()), "task": task_ids})
    )
    address = F.concat(F.lit(f"{input_dir.store_address}/"), "file").alias("address")
    return files_df.repartitionById(len(file_groups) or 1, "task").select(
        "file", address
    )


def read_warc(
    spark: SparkSession, path: str, *, with_content: bool = True
) -> DataFrame:
    """Read the archives under ``path`` into one row per record. Each file is read by a single task.

    ``offset``, ``length`` and ``sha256`` describe the bytes on disk, and the rows of a ``file`` cover every byte.
    Records in the same gzip member share these three values and differ in their zero-based index, ``place``. A byte
    range that fails checksum validation or parsing yields a row with ``intact`` false and null ``record_type``,
    ``url`` and ``content``; reading resumes at the next record. An empty file yields no rows.

    Files are streamed a few megabytes at a time, so task memory depends only on the largest record.
    """
    ship_package(spark)
    schema = (
        _RECORD_SCHEMA
        if with_content
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("content"))
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            with opened(archive["address"]) as file:
                for rows in batch_by_size(
                    _parse_archive(archive["file"], LazyFileBytes(file)),
                    _BATCH_BYTES,
                    size=_estimate_row_bytes,
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return list_archive_files(spark, path).mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def _estimate_row_bytes(row: dict) -> int:
    return len(row["content"] or b"") + _ESTIMATED_HEADER_BYTES


def _assign_file_numbers(
    df: DataFrame, skewed_keys: DataFrame, num_files: int
) -> DataFrame:
    """Assign each page a file ``number`` and its count of ``copies`` in that file, salting skewed keys across files."""
    unskewed_df = df.join(skewed_keys, "key", "left_anti").selectExpr(
        "url", "html", "key", "0L AS part", "1L AS copies"
    )
    salted_df = (
        df.join(skewed_keys, "key")
        .groupBy("url", "html", "key", "parts")
        .count()
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .selectExpr("url", "html", "key", "part", "(count + part) DIV parts AS copies")
        .where("copies > 0")
    )
    file_number_sql = f"int((pmod(key, {num_files}) + part) % {num_files}) AS number"
    return unskewed_df.unionByName(salted_df).selectExpr(
        "url", "html", "copies", file_number_sql
    )


def _serialize_record(url: bytes, html: bytes, warc_date: str, location: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    header_lines = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{digest}/{location}').urn}>",
        f"WARC-Date: {warc_date}",
        f"WARC-Target-URI: {quote(url, safe=string.punctuation)}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    ]
    return "\r\n".join(header_lines).encode() + _BLANK_LINE + html + _BLANK_LINE


def _parse_archive(file_name: str, data: LazyFileBytes) -> Iterator[dict]:
    is_gzipped, offset = file_name.endswith(".gz"), 0
    while offset < len(data):
        try:
            if is_gzipped:
                end, records = _read_gzip_member(data, offset)
            else:
                end, *record = _read_record(data, offset)
                records = [record]
        except (ValueError, zlib.error):
            end, records = data.next(
                _GZIP_MAGIC if is_gzipped else _WARC_MAGIC, offset + 1
            ), [({}, None)]
        digest = hashlib.sha256()
        for chunk in data.chunks(offset, end):
            digest.update(chunk)
        for index, (headers, content) in enumerate(records):
            yield {
                "file": file_name,
                "offset": offset,
                "length": end - offset,
                "sha256": digest.hexdigest(),
                "intact": content is not None,
                "place": index,
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "content": content,
            }
        offset = end


def _read_gzip_member(
    data: LazyFileBytes, offset: int
) -> tuple[int, Iterable[tuple[dict[str, str], bytes]]]:
    """Validate a whole gzip member and return its end offset and records. Multi-record members are read twice."""
    member = LazyGzipBytes(data, offset)
    records = _iter_member_records(member)
    head = [next(records)]
    num_remaining = sum(1 for _ in records)
    return member.stored_end, (
        _iter_member_records(LazyGzipBytes(data, offset)) if num_remaining else head
    )


def _iter_member_records(
    member: LazyGzipBytes,
) -> Iterator[tuple[dict[str, str], bytes]]:
    position = 0
    while position == 0 or member[position : position + 1]:
        position, headers, content = _read_record(member, position)
        member.forget(position)
        yield headers, content


def _read_record(
    data: LazyFileBytes | LazyGzipBytes, offset: int
) -> tuple[int, dict[str, str], bytes]:
    """Return the end offset, headers and content of the record at ``offset``; raise ``ValueError`` if it is corrupt."""
    if not data.has(_WARC_MAGIC, offset):
        raise ValueError("no record starts here")
    header_end = data.next(_BLANK_LINE, offset)
    if not data.has(_BLANK_LINE, header_end):
        raise ValueError("the header is cut short")
    header_parts = (
        line.partition(":")
        for line in data[offset:header_end].decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in header_parts}
    content_start = header_end + len(_BLANK_LINE)
    content_end = content_start + int(headers.get("content-length", ""))
    if content_end < content_start or not data.has(_BLANK_LINE, content_end):
        raise ValueError("the record does not end where its length says")
    content = data[content_start:content_end]
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest != digest.hex() and expected_digest.rstrip(
            "="
        ) != base64.b32encode(digest).decode().lower().rstrip("="):
            raise ValueError("the content does not match its digest")
    return content_end + len(_BLANK_LINE), headers, content
