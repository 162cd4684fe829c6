"""Byte-level alignment of two tokenizations of a corpus, for cross-tokenizer model distillation.

Tokenizer A is a byte-level BPE whose input is prefixed with a space; B is a SentencePiece model, which adds that
space itself. Token boundaries common to both split a text into *groups*, and the pair of tokens that ends a group is
a *link*. Corpus-wide link counts give the best-matching A id for each B id. Texts and tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm import merge_path, tasks
from shelfscope.llm.frames import to_working_copy
from shelfscope.llm.tasks import lengths_to_bounds
from shelfscope.llm.tokens import Encoder, SentencePieceEncoder

# Each distinct word is encoded once per encode block, which is then aligned in smaller blocks.
_ENCODE_BLOCK_BYTES = 4 << 20
_ALIGN_BLOCK_BYTES = 1 << 19
# Separator after an id in serialized groups: within a side, after side A, after a group, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")
_AFTER_A, _AFTER_GROUP, _AFTER_TEXT = 1, 2, 3


class _TokenBatch(NamedTuple):
    """Flattened token ``ids`` of a batch of texts, with per-text ``bounds`` and token end byte offsets (``ends``)."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class TokenizerPair:
    """Tokenizers A and B, loaded from files that only need to exist on the driver.

    Neither adds special tokens, and special token strings are treated as plain text. A text has no tokens if it is
    null or empty, or if either tokenization does not round-trip byte for byte. Texts are never truncated, so memory
    use is proportional to the longest one. Rows are processed independently: duplicates and rows with null ids are
    kept and counted once per occurrence. Other columns are ignored regardless of name, and empty input produces
    empty output.
    """

    def __init__(self, byte_bpe_file: str, sentencepiece_file: str) -> None:
        self._files = (
            Path(byte_bpe_file).read_text(encoding="utf-8"),
            Path(sentencepiece_file).read_bytes(),
        )
        self._id_type = _get_aligner(*self._files).id_type

    def align(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``groups`` and ``links``.

        ``groups`` has the format ``a1,a2|b1;a3|b2,b3``, with decimal ids; parse it with :func:`parse_alignment_groups`.
        ``links`` holds the A and B id of each link as little-endian uint16, or uint32 if the ids require it.
        """
        schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
        return self._map(docs, _Aligner.groups, schema)

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return one row per overlapping pair of A and B tokens, i.e. the sparse projection matrix between them.

        Each row has the ``doc_id``, the ``group``, both tokens' positions and ids, and the ``shared`` byte count.
        """
        schema = "doc_id long, group long, a_place long, b_place long, a_id long, b_id long, shared long"
        return self._map(docs, _Aligner.overlaps, schema)

    def link_counts(self, aligned: DataFrame) -> DataFrame:
        """Count links by ``a_id`` and ``b_id``; ``is_best`` flags the top ``count`` per ``b_id``, including ties.

        Linked tokens end at the same offset, so one is a suffix of the other. The result size is therefore bounded
        by the total token length of the two vocabularies, regardless of corpus size.
        """
        return (
            aligned.select("links")
            .mapInArrow(
                partial(_count_links, self._id_type), "a_id long, b_id long, count long"
            )
            .groupBy("a_id", "b_id")
            .agg(F.sum("count").alias("count"))
            .withColumn(
                "is_best",
                F.col("count") == F.max("count").over(Window.partitionBy("b_id")),
            )
        )

    def score_links(self, aligned: DataFrame, counts: DataFrame) -> DataFrame:
        """Add ``n_links``, ``n_best`` (links flagged ``is_best``) and ``count_sum`` (the sum of the link counts).

        Broadcasts the result of :meth:`link_counts`, whose size is bounded. Links missing from it count as 0.
        """
        table = counts.toArrow()
        pairs = np.stack([table["a_id"], table["b_id"]], axis=1).astype(self._id_type)
        metrics = (
            np.append(table[name].to_numpy(), 0).astype(np.int64)
            for name in ("is_best", "count")
        )
        lookup = aligned.sparkSession.sparkContext.broadcast(
            (_encode_link_keys(pairs.ravel()), *metrics)
        )
        result_type = "n_links long, n_best long, count_sum long"
        score_udf = tasks.make_arrow_udf(
            aligned.sparkSession,
            partial(_score_links, self._id_type, lookup),
            result_type,
        )
        scored = aligned.withColumn("n_links", score_udf("links"))
        return scored.withColumns(
            {
                name: F.col("n_links")[name]
                for name in ("n_links", "n_best", "count_sum")
            }
        )

    def _map(
        self,
        docs: DataFrame,
        build_batches: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        tasks.ship_package(docs.sparkSession)
        files = docs.sparkSession.sparkContext.broadcast(self._files)

        def align_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in tasks.iter_text_blocks(batches, _ENCODE_BLOCK_BYTES):
                aligner = _get_aligner(*files.value)
                for row_slice, a, b in aligner.tokenize(texts):
                    yield from build_batches(aligner, rows["doc_id"][row_slice], a, b)

        return (
            to_working_copy(docs)
            .select("doc_id", "text")
            .mapInArrow(align_partition, schema)
        )


def parse_alignment_groups(aligned: DataFrame) -> DataFrame:
    """Parse the serialized ``groups`` column into an array of structs with the id arrays ``a`` and ``b``."""
    a, b = (
        f"CAST(split(substring_index(one, '|', {side}), ',') AS ARRAY<INT>)"
        for side in (1, -1)
    )
    return aligned.withColumn(
        "groups",
        F.expr(
            f"transform(array_remove(split(groups, ';'), ''), one -> named_struct('a', {a}, 'b', {b}))"
        ),
    )


class _Aligner:
    """Holds both tokenizers and lookup tables for the bytes and serialized form of each token id."""

    def __init__(self, definition: str, model: bytes) -> None:
        self._a = Encoder(definition, special_as_text=True)
        self._b = SentencePieceEncoder(model)
        self._spellings = [
            pa.array(encoder.spellings(), pa.binary()) for encoder in (self._a, self._b)
        ]
        vocab_size = max(map(len, self._spellings))
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._written = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(vocab_size)
                for separator in _SEPARATORS
            ]
        )

    def tokenize(
        self, texts: list[bytes]
    ) -> Iterator[tuple[slice, _TokenBatch, _TokenBatch]]:
        """Yield the row slice and both tokenizations for each block of texts."""
        prefixed = [b" " + text if text else b"" for text in texts]
        encoded, stop = [self._a.encode(prefixed), self._b.encode(texts)], 0
        for block in tasks.batch_by_size(prefixed, _ALIGN_BLOCK_BYTES):
            start, stop = stop, stop + len(block)
            sides = [
                (ids[bounds[start] : bounds[stop]], np.diff(bounds[start : stop + 1]))
                for ids, bounds in encoded
            ]
            yield slice(start, stop), *self._faithful(
                sides, pa.array(block, pa.binary())
            )

    def groups(
        self, doc_ids: pa.Array, a: _TokenBatch, b: _TokenBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the record batches for :meth:`TokenizerPair.align`."""
        a_bounds, b_bounds = merge_path.find_group_bounds(a.ends, b.ends)
        text_bounds = np.searchsorted(a_bounds, a.bounds)
        links = np.stack(
            [a.ids.take(a_bounds[1:] - 1), b.ids.take(b_bounds[1:] - 1)], axis=1
        ).astype(self.id_type)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_a": np.diff(a.bounds),
                "n_b": np.diff(b.bounds),
                "n_groups": np.diff(text_bounds),
                "groups": self._write(a, b, a_bounds, b_bounds),
                "links": tasks.pack_arrays(links.ravel(), 2 * text_bounds),
            }
        )

    def overlaps(
        self, doc_ids: pa.Array, a: _TokenBatch, b: _TokenBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the record batches for :meth:`TokenizerPair.overlaps`."""
        prev_end = 0
        first_groups = np.full(len(doc_ids), np.iinfo(np.int64).max)
        for chunk in merge_path.overlaps(a.ends, b.ends):
            rows = np.searchsorted(a.bounds, chunk.a, side="right") - 1
            np.minimum.at(first_groups, rows, chunk.group)
            columns = {
                "doc_id": doc_ids.take(rows),
                "group": chunk.group - first_groups[rows],
                "a_place": chunk.a - a.bounds[rows],
                "b_place": chunk.b - b.bounds[rows],
                "a_id": a.ids[chunk.a].astype(int),
                "b_id": b.ids[chunk.b].astype(int),
                "shared": np.diff(chunk.end, prepend=prev_end).astype(int),
            }
            prev_end = chunk.end.max(initial=prev_end)
            yield pa.record_batch(columns)

    def _faithful(
        self, sides: list[tuple[np.ndarray, np.ndarray]], texts: pa.Array
    ) -> list[_TokenBatch]:
        """Build token batches from each side's ids and per-text counts, emptying texts that fail either round trip."""
        token_batches, is_lossless = [], np.ones(len(texts), bool)
        for (ids, counts), vocab_bytes in zip(sides, self._spellings, strict=True):
            token_bytes = vocab_bytes.take(ids)
            bounds = lengths_to_bounds(counts)
            is_lossless &= pc.equal(_concat_cells(token_bytes, bounds), texts).to_numpy(
                zero_copy_only=False
            )
            token_batches.append(
                _TokenBatch(ids, bounds, _get_offsets(token_bytes)[1:])
            )
        if all(is_lossless[counts > 0].all() for _, counts in sides):
            return token_batches
        filtered_sides = [
            (ids[np.repeat(is_lossless, counts)], counts * is_lossless)
            for ids, counts in sides
        ]
        return self._faithful(filtered_sides, texts)

    def _write(
        self, a: _TokenBatch, b: _TokenBatch, a_bounds: np.ndarray, b_bounds: np.ndarray
    ) -> pa.Array:
        """Serialize each text's groups using the lookup table of precomputed id-and-separator strings."""
        a_codes, b_codes = (
            side.ids.astype(np.int32) * len(_SEPARATORS) for side in (a, b)
        )
        a_codes[a_bounds[1:] - 1] += _AFTER_A
        b_codes[b_bounds[1:] - 1] += _AFTER_GROUP
        b_codes[np.unique(b.bounds)[1:] - 1] += _AFTER_TEXT - _AFTER_GROUP
        codes = np.empty(len(a_codes) + len(b_codes), np.int32)
        codes[
            np.arange(len(a_codes), dtype=np.int32)
            + np.repeat(b_bounds[:-1], np.diff(a_bounds))
        ] = a_codes
        codes[
            np.arange(len(b_codes), dtype=np.int32)
            + np.repeat(a_bounds[1:], np.diff(b_bounds))
        ] = b_codes
        return _concat_cells(self._written.take(codes), a.bounds + b.bounds)


@cache
def _get_aligner(definition: str, model: bytes) -> _Aligner:
    return _Aligner(definition, model)


def _get_offsets(cells: pa.Array) -> np.ndarray:
    return np.frombuffer(cells.buffers()[1], np.int32, len(cells) + 1)


def _concat_cells(cells: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the cells between consecutive bounds without copying the data buffer."""
    offsets = pa.py_buffer(_get_offsets(cells)[bounds])
    return pa.Array.from_buffers(
        cells.type, len(bounds) - 1, [None, offsets, cells.buffers()[2]]
    )


def _encode_link_keys(ids: np.ndarray) -> np.ndarray:
    """Reinterpret each consecutive pair of ids as a single integer key."""
    return ids.view(f"<u{2 * ids.itemsize}")


def _iter_link_blocks(
    links: pa.Array, id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield link keys and per-row bounds in blocks of a few megabytes."""
    for block in tasks.batch_by_size(tasks.iter_utf8_bytes(links), _ENCODE_BLOCK_BYTES):
        keys = _encode_link_keys(np.frombuffer(b"".join(block), id_type))
        yield keys, lengths_to_bounds(list(map(len, block))) // keys.itemsize


def _count_links(
    id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, _ in _iter_link_blocks(batch["links"], id_type):
            unique_keys, counts = pc.value_counts(keys).flatten()
            a_ids, b_ids = (
                unique_keys.to_numpy().view(id_type).reshape(-1, 2).T.astype(int)
            )
            yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})


def _score_links(
    id_type: np.dtype, known: Broadcast[tuple[np.ndarray, ...]], links: pa.Array
) -> pa.Array:
    known_keys, *metrics = known.value
    scores = [np.empty((3, 0), np.int64)]
    for keys, bounds in _iter_link_blocks(links, id_type):
        indices = (
            pc.index_in(keys, pa.array(known_keys))
            .fill_null(len(known_keys))
            .to_numpy()
        )
        scores.append(
            [
                np.diff(bounds),
                *(
                    np.diff(lengths_to_bounds(metric.take(indices))[bounds])
                    for metric in metrics
                ),
            ]
        )
    return pa.StructArray.from_arrays(
        np.hstack(scores), ["n_links", "n_best", "count_sum"]
    )
