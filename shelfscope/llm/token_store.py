"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time document lookups.

    <folder>/shard-<number>.bin    raw little-endian token ids of all documents, in ascending order of doc_id
    <folder>/index-<number>.bin    the displacement table of a perfect hash function, followed by one entry per slot
    <folder>/manifest.json         the token id dtype and the size of each file; written last

Keys are hash-partitioned across the index files. A lookup takes three reads: displacement, index entry and token ids.
Each entry stores its key's fingerprint, which distinguishes a stored key from an unknown key in the same slot.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.llm import tasks
from shelfscope.llm.frames import settle, to_working_copy
from shelfscope.llm.perfect_hash import (
    DISPLACEMENT_DTYPE,
    bucket_count,
    compute_buckets,
    find_displacements,
    compute_fingerprints,
    compute_slots,
)
from shelfscope.llm.stored_bytes import LazyFileBytes
from shelfscope.llm.task_files import opened, publishing
from shelfscope.llm.tokens import ENCODING_BYTES, encoder_for
from shelfscope.scaling.ordering import with_range_number, with_exclusive_prefix_sum
from shelfscope.sinks.filesystem import Folder
from shelfscope.workspace import release

EOS_ID = 0
KEYS_PER_INDEX = 1 << 16

# The default is one shard per shuffle partition, with the text size per shard clamped to this range.
_LEAST_SHARD_BYTES = 8 << 20
_MOST_SHARD_BYTES = 512 << 20
# Fixed overhead per row, so that empty texts also count toward the shard size.
_ROW_OVERHEAD_BYTES = 32
_BATCH_BYTES = 4 << 20
_READ_AHEAD_BYTES = 1 << 20
_SORT_COLUMNS = ["doc_id", "text_key"]
_MANIFEST_FILE = "manifest.json"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
# The seed of Spark's xxhash64.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store: its ``address``, the ``id_type``, and the size of each shard and index file."""

    address: str
    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]

    @classmethod
    def open(cls, address: str) -> TokenStore:
        """Open the store at an absolute path or URI. Only :meth:`fetch` needs Spark, so training can run without it."""
        with opened(f"{address}/{_MANIFEST_FILE}") as file:
            return cls(address, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if it is missing. Takes three reads regardless of store size."""
        spark_hash = xxhash.xxh64_digest(
            int(doc_id).to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        partition_id = int.from_bytes(spark_hash, signed=True) % len(self.index_keys)
        fingerprint = compute_fingerprints(np.array([doc_id]))
        num_keys = self.index_keys[partition_id]
        if not num_keys:
            return None
        with opened(_index_path(self.address, partition_id)) as file:
            displacement = _read_array_element(
                file, DISPLACEMENT_DTYPE, 0, compute_buckets(fingerprint, num_keys)
            )
            (entry,) = _read_array_element(
                file,
                _INDEX_ENTRY_DTYPE,
                _entries_offset(num_keys),
                compute_slots(fingerprint, displacement, num_keys),
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        return np.frombuffer(self._payload(*entry.item()[1:]), self.id_type)

    def window(self, start: int, length: int) -> np.ndarray:
        """Return up to ``length`` token ids from offset ``start`` in the concatenation of all documents."""
        shard = bisect_right(self._shard_starts, start) - 1
        return np.frombuffer(
            self._payload(shard, start - self._shard_starts[shard], length),
            self.id_type,
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` column and return one row for each distinct key found in the store.

        Each row has the ``doc_id``, its global token offset ``start``, its ``n_tokens`` and the ``ids`` as
        little-endian uint32 values. Keys are repartitioned first by index file and then by shard, so each file is
        opened by one task and read sequentially. No token data is shuffled.
        """
        tasks.ship_package(keys.sparkSession)
        max_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            keys.select(F.col("doc_id").cast("long").alias("doc_id"))
            .dropna()
            .distinct()
            .withColumn("part", F.expr(_index_partition_sql(len(self.index_keys))))
            .repartitionById(min(len(self.index_keys), max_partitions), "part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _LOCATION_SCHEMA)
            .repartitionById(min(len(self.shard_tokens), max_partitions) or 1, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    @cached_property
    def _shard_starts(self) -> list[int]:
        return tasks.lengths_to_bounds(self.shard_tokens).tolist()

    def _payload(self, shard: int, offset: int, length: int) -> bytes:
        """Read ``length`` token ids from ``offset`` in a shard, continuing into the following shards if needed."""
        itemsize = np.dtype(self.id_type).itemsize
        chunks = []
        while length > 0 and shard < len(self.shard_tokens):
            read_length = min(length, self.shard_tokens[shard] - offset)
            with opened(_shard_path(self.address, shard)) as file:
                chunks.append(file.read_at(read_length * itemsize, offset * itemsize))
            shard = shard + 1
            offset = 0
            length = length - read_length
        return b"".join(chunks)

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, keyed_batches in groupby(
            tasks.split_batches_by_key(batches, "part"), itemgetter(0)
        ):
            if not (num_keys := self.index_keys[partition_id]):
                continue
            with opened(_index_path(self.address, partition_id)) as file:
                displacements = np.frombuffer(
                    file.read(_entries_offset(num_keys)), DISPLACEMENT_DTYPE
                )
                entries = np.frombuffer(file.read(), _INDEX_ENTRY_DTYPE)
            for _, batch in keyed_batches:
                fingerprints = compute_fingerprints(batch["doc_id"].to_numpy())
                candidates = entries[
                    compute_slots(
                        fingerprints,
                        displacements[compute_buckets(fingerprints, num_keys)],
                        num_keys,
                    )
                ]
                locations = _build_location_batch(
                    batch["doc_id"],
                    candidates["shard"],
                    candidates["offset"],
                    candidates["n_tokens"],
                )
                yield locations.filter(candidates["fingerprint"] == fingerprints)

    def _read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsize = np.dtype(self.id_type).itemsize
        for shard, batch in tasks.split_batches_by_key(batches, "shard"):
            locations = zip(
                *(
                    batch[column].to_pylist()
                    for column in ("doc_id", "offset", "n_tokens")
                ),
                strict=True,
            )
            with opened(_shard_path(self.address, shard)) as file:
                shard_data, shard_length = (
                    LazyFileBytes(file, _READ_AHEAD_BYTES),
                    self.shard_tokens[shard],
                )
                if len(shard_data) != shard_length * itemsize:
                    raise OSError(
                        f"{_shard_path(self.address, shard)} does not have the size that was recorded"
                    )
                for block in tasks.batch_by_size(
                    locations, _BATCH_BYTES // itemsize, size=itemgetter(2)
                ):
                    payload = b"".join(
                        shard_data[offset * itemsize : (offset + length) * itemsize]
                        + (
                            self._payload(shard + 1, 0, offset + length - shard_length)
                            if offset + length > shard_length
                            else b""
                        )
                        for _, offset, length in block
                    )
                    doc_ids, offsets, lengths = np.array(block).T
                    ids = tasks.pack_arrays(
                        np.frombuffer(payload, self.id_type).astype("<u4"),
                        tasks.lengths_to_bounds(lengths),
                    )
                    global_offsets = offsets + self._shard_starts[shard]
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": global_offsets,
                            "n_tokens": lengths,
                            "ids": ids,
                        }
                    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = EOS_ID,
    shard_bytes: int | None = None,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize each row, append ``end_id``, and write the token ids and their index to a new or empty ``folder``.

    Each shard covers about ``shard_bytes`` of text, stored as uint16 ids if the vocabulary fits and uint32 otherwise.
    Shards are written block by block, so task memory depends only on the longest text, which is never split. Output is
    deterministic and a file becomes visible only once complete, so tasks are safe to retry.

    Null and empty texts are encoded as just ``end_id``. Rows that share a ``doc_id``, including duplicates, are stored
    contiguously and indexed as one document. Rows with a null ``doc_id`` come first and can only be read by offset.
    Other columns are ignored regardless of their names, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    output_dir = Folder(docs.sparkSession, folder)
    if output_dir.names_in("."):
        raise FileExistsError(f"{folder} is not empty")
    output_dir.make(".")
    tasks.ship_package(spark)
    address = output_dir.store_address
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2" if max(encoder_for(definition).id_count - 1, end_id) < 1 << 16 else "<u4"
    )

    texts_df = to_working_copy(docs).select(*_SORT_COLUMNS, "text")
    start_keys = _shard_starts(texts_df, shard_bytes)
    locations_df = settle(
        with_range_number(texts_df, _SORT_COLUMNS, start_keys, "shard")
        .repartitionById(len(start_keys) or 1, "shard")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            partial(
                _write_shards,
                address,
                spark.sparkContext.broadcast(definition),
                end_id,
                id_type,
            ),
            _LOCATION_SCHEMA,
        )
    )
    shard_stats = sorted(
        locations_df.groupBy("shard")
        .agg(*named_exprs(tokens="sum(n_tokens)", keyed="count(doc_id)"))
        .collect()
    )
    index_keys = _write_index(
        locations_df,
        address,
        -(-sum(row.keyed for row in shard_stats) // keys_per_index) or 1,
    )
    release(locations_df)
    manifest = {
        "id_type": id_type,
        "shard_tokens": [row.tokens for row in shard_stats],
        "index_keys": index_keys,
    }
    output_dir.publish_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore.open(address)


def _shard_starts(
    df: DataFrame, shard_bytes: int | None
) -> list[tuple[int | None, int]]:
    """Return each shard's first sort key, balancing shards by text size. Collects one row per shard to the driver."""
    sizes_df = settle(
        df.groupBy(*_SORT_COLUMNS).agg(
            *named_exprs(
                size=f"sum(coalesce(octet_length(text), 0L) + {_ROW_OVERHEAD_BYTES})"
            )
        )
    )
    if not shard_bytes:
        total_bytes = sizes_df.agg(F.sum("size")).first()[0]
        num_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        shard_bytes = min(
            max(-(-(total_bytes or 0) // int(num_partitions)), _LEAST_SHARD_BYTES),
            _MOST_SHARD_BYTES,
        )
    offsets_df = with_exclusive_prefix_sum(sizes_df, _SORT_COLUMNS, "size", "before")
    start_rows = (
        offsets_df.groupBy(F.expr(f"before DIV {int(shard_bytes)}"))
        .agg(F.min(F.struct(*_SORT_COLUMNS)))
        .collect()
    )
    release(sizes_df, offsets_df)
    return [start_key for _, start_key in sorted(start_rows)]


def _write_shards(
    address: str,
    definition: Broadcast[str],
    end_id: int,
    id_type: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize sorted rows into shard files and yield the location of each row's token ids."""
    for shard, keyed_batches in groupby(
        tasks.split_batches_by_key(batches, "shard"), itemgetter(0)
    ):
        with publishing(_shard_path(address, shard)) as file:
            tokens_written = 0
            for block, texts in tasks.iter_text_blocks(
                map(itemgetter(1), keyed_batches), ENCODING_BYTES
            ):
                ids, bounds = encoder_for(definition.value).encode_with_end(
                    texts, end_id
                )
                file.write(ids.astype(id_type))
                yield _build_location_batch(
                    block["doc_id"],
                    np.full(len(texts), shard),
                    tokens_written + bounds[:-1],
                    np.diff(bounds),
                )
                tokens_written += len(ids)


def _write_index(places: DataFrame, address: str, parts: int) -> list[int]:
    """Write each index file in a separate task and return the number of keys per file."""

    def write_partition(group: pa.Table) -> pa.Table:
        partition_id = group["part"][0].as_py()
        fingerprints = compute_fingerprints(group["doc_id"].to_numpy())
        displacements = find_displacements(fingerprints)
        entries = np.empty(len(group), _INDEX_ENTRY_DTYPE)
        slots = compute_slots(
            fingerprints,
            displacements[compute_buckets(fingerprints, len(group))],
            len(group),
        )
        for field in _INDEX_ENTRY_DTYPE.names:
            entries[field][slots] = (
                fingerprints if field == "fingerprint" else group[field].to_numpy()
            )
        with publishing(_index_path(address, partition_id)) as file:
            file.write(displacements.tobytes() + entries.tobytes())
        return pa.table({"part": [partition_id], "keys": [len(group)]})

    key_counts = dict(
        places.dropna()
        .groupBy("doc_id")
        .agg(*named_exprs(first="min(struct(shard, offset))", n_tokens="sum(n_tokens)"))
        .selectExpr(
            "doc_id", "first.*", "n_tokens", f"{_index_partition_sql(parts)} AS part"
        )
        .repartitionById(parts, "part")
        .groupBy("part")
        .applyInArrow(write_partition, "part long, keys long")
        .collect()
    )
    return [key_counts.get(partition_id, 0) for partition_id in range(parts)]


def _build_location_batch(
    doc_ids: pa.Array, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [doc_ids, shards.astype(np.int32), offsets, lengths],
        ["doc_id", *_INDEX_ENTRY_DTYPE.names[1:]],
    )


def _index_partition_sql(parts: int) -> str:
    return f"int(pmod(xxhash64(doc_id), {parts}))"


def _entries_offset(keys: int) -> int:
    return bucket_count(keys) * DISPLACEMENT_DTYPE.itemsize


def _read_array_element(
    file: pa.NativeFile, kind: np.dtype, start: int, place: np.ndarray
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(kind.itemsize, start + place.item() * kind.itemsize), kind
    )


def _shard_path(address: str, shard: int) -> str:
    return f"{address}/shard-{shard:07d}.bin"


def _index_path(address: str, part: int) -> str:
    return f"{address}/index-{part:07d}.bin"
