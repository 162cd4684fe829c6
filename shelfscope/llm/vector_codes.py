"""Product quantization of vectors to one byte per subvector, with codebooks trained on the full dataset.

Each task builds cover trees over its own vectors once and materializes them. Each iteration of Lloyd's algorithm then
traverses the stored trees and emits only a sum and count per centroid, so vectors are never shuffled. All arithmetic
uses integers, which makes the result independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from shelfscope.functions.columns import named_exprs
from shelfscope.llm import tasks
from shelfscope.llm.cover_tree import CoverTree
from shelfscope.scaling.joins import look_up
from shelfscope.session import tune_session
from shelfscope.workspace import materialize, materialize_and_release

# Number of vector components per block, which bounds both task memory and the cost of building the block's trees.
BLOCK_COMPONENTS = 1 << 18

_OUTPUT_COLUMNS = ("code", "error")
_IS_FINITE_VECTOR = "forall(vector, x -> abs(x) < double('inf'))"
# Each stored row takes megabytes, and by default Parquet does not close a row group until it has 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for training ``entries`` centroids in each of ``parts`` subspaces over ``rounds`` iterations.

    Each vector component x is converted to the integer ``floor(scale * x)``.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: float = 1024

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256 or self.scale <= 0:
            raise ValueError(
                "parts and scale must be positive, and entries from 1 to 256"
            )

    def whole_parts(self, vectors: pa.Array, width: int) -> np.ndarray:
        """Convert vectors to integer subvectors of shape (parts, rows, width), zero-padding short vectors."""
        quantized = np.zeros((len(vectors), self.parts * width), np.int32)
        has_value = (
            np.arange(quantized.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        )
        quantized[has_value] = np.floor(
            vectors.flatten().to_numpy().astype(float) * self.scale
        )
        return quantized.reshape(len(vectors), self.parts, width).transpose(1, 0, 2)


class CompressionResult(NamedTuple):
    """The encoded ``rows`` and the integer ``codebooks``, of shape (parts, entries, width)."""

    rows: DataFrame
    codebooks: np.ndarray
    settings: QuantizationConfig

    def codebook_table(self) -> DataFrame:
        """Return one row per ``part`` and ``entry`` with the centroid's ``components`` on the original scale."""
        num_subspaces, num_centroids, width = self.codebooks.shape
        subspace_ids, centroid_ids = tasks.compute_slice_positions(
            np.full(num_subspaces, num_centroids)
        )
        table = pa.table(
            {
                "part": subspace_ids,
                "entry": centroid_ids,
                "components": _matrix_to_list_array(
                    self._restored().reshape(-1, width)
                ),
            }
        )
        return self.rows.sparkSession.createDataFrame(table)

    def decode(self, encoded_df: DataFrame, output_col: str = "decoded") -> DataFrame:
        """Add ``output_col`` with the vector reconstructed from each row's ``code``."""
        decode_udf = tasks.make_arrow_udf(
            encoded_df.sparkSession,
            partial(_decode_vectors, self._restored()),
            "array<float>",
        )
        return encoded_df.withColumn(output_col, decode_udf("code"))

    def _restored(self) -> np.ndarray:
        return ((self.codebooks + 0.5) / self.settings.scale).astype(np.float32)


def compress_vectors(
    df: DataFrame,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
    settings: QuantizationConfig = QuantizationConfig(),
    block_components: int = BLOCK_COMPONENTS,
) -> CompressionResult:
    """Train codebooks on all rows and replace ``vector_col`` with ``code`` and ``error`` columns.

    Codebooks are initialized with the subvectors of the rows with the smallest ``key_col``. Each iteration assigns
    every subvector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of
    its cluster's mean; centroids of empty clusters are unchanged. ``code`` holds one byte per subvector, and ``error``
    is the squared quantization error on the integer scale.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are zero-padded to the maximum
    length, rounded up to a multiple of ``settings.parts``. Rows are not deduplicated. Null keys sort last, and equal
    keys are ordered by ascending vector. Fewer rows than ``settings.entries`` produce a smaller codebook, and empty
    input produces an empty result. Other columns are passed through, except that existing ``code`` and ``error``
    columns are replaced. Raises ``ValueError`` if components are so large that an error could overflow 64 bits.
    """
    spark = df.sparkSession
    tune_session(spark)
    tasks.ship_package(spark)
    vector_col, key_col, *column_names = (
        name.lower() for name in (vector_col, key_col, *df.columns)
    )
    passthrough_cols = {
        f"carried_{i}": df.columns[i]
        for i, name in enumerate(column_names)
        if name not in (vector_col, *_OUTPUT_COLUMNS)
    }
    valid_df = (
        df.toDF(*(f"carried_{i}" for i in range(len(column_names))))
        .select(
            *named_exprs(
                vector=f"carried_{column_names.index(vector_col)}",
                carried=F.struct(*passthrough_cols),
            )
        )
        .filter(_IS_FINITE_VECTOR)
    )
    width = _get_subvector_dim(valid_df, settings)
    seeds_df = valid_df.orderBy(
        F.asc_nulls_last(f"carried.carried_{column_names.index(key_col)}"), "vector"
    ).limit(settings.entries)
    codebooks = settings.whole_parts(
        seeds_df.select("vector").toArrow()[0].combine_chunks(), width
    ).astype(np.int64)

    passthrough_schema = valid_df.schema["carried"].dataType
    block_schema = (
        StructType()
        .add("carried", ArrayType(passthrough_schema))
        .add("trees", ArrayType(BinaryType()))
    )
    build_trees = partial(
        _build_cover_trees,
        settings,
        width,
        max(block_components // (settings.parts * width), 1),
    )
    trees_df = materialize(
        valid_df.mapInArrow(build_trees, block_schema), options=_SMALL_ROW_GROUP_OPTIONS
    )
    for _ in range(settings.rounds):
        codebooks = _update_codebooks(trees_df, codebooks)
    encoded_schema = (
        StructType()
        .add("carried", passthrough_schema)
        .add("code", "binary")
        .add("error", "long")
    )
    encoded_df = materialize_and_release(
        trees_df,
        trees_df.mapInArrow(partial(_encode_batches, codebooks), encoded_schema).select(
            "carried.*", *_OUTPUT_COLUMNS
        ),
    )
    return CompressionResult(
        encoded_df.toDF(*passthrough_cols.values(), *_OUTPUT_COLUMNS),
        codebooks,
        settings,
    )


def with_group_error(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``error`` per ``group_col`` value, treating nulls as one group."""
    keyed_df = encoded_df.withColumn(output_col, F.struct(group_col))
    totals_df = keyed_df.groupBy(output_col).agg(
        F.sum("error").alias(f"{output_col}_sum")
    )
    return (
        look_up(keyed_df, totals_df, output_col)
        .withColumn(output_col, F.col(f"{output_col}_sum"))
        .drop(f"{output_col}_sum")
    )


def _get_subvector_dim(valid_df: DataFrame, settings: QuantizationConfig) -> int:
    agg_exprs = (
        "max(size(vector))",
        "max(greatest(array_max(vector), -array_min(vector)))",
    )
    max_length, max_abs_value = (
        value or 0 for value in valid_df.selectExpr(*agg_exprs).first()
    )
    width = max(-(-max_length // settings.parts), 1)
    if (
        2 * (max_abs_value * settings.scale + 1)
        >= (2**63 / (settings.parts * width)) ** 0.5
    ):
        raise ValueError(
            f"a component of {max_abs_value} is too large for a scale of {settings.scale}"
        )
    return width


def _build_cover_trees(
    settings: QuantizationConfig,
    width: int,
    block_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of vectors, with their passthrough columns and a serialized cover tree per subspace."""
    for batch in batches:
        for start, stop in pairwise(
            np.linspace(0, len(batch), -(-len(batch) // block_rows) + 1, dtype=int)
        ):
            block = batch[start:stop]
            trees = [
                CoverTree.build(subvectors).to_bytes()
                for subvectors in settings.whole_parts(block["vector"], width)
            ]
            passthrough = pa.ListArray.from_arrays([0, len(block)], block["carried"])
            yield pa.record_batch({"carried": passthrough, "trees": [trees]})


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[CoverTree]]]:
    for batch in batches:
        for i, trees in enumerate(batch["trees"]):
            yield batch[i : i + 1], list(map(CoverTree.from_bytes, trees.as_py()))


def _update_codebooks(trees_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration. Tasks pre-aggregate their trees, so the driver collects only codebook-sized totals."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for _, trees in _deserialize_blocks(batches):
            totals += [
                tree.totals(codebook)
                for tree, codebook in zip(trees, codebooks, strict=True)
            ]
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.flat[nonzero_indices]}
        )

    totals_table = (
        trees_df.select("trees")
        .mapInArrow(aggregate_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[totals_table[0].to_numpy()] = totals_table[1].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode_batches(
    codebooks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, trees in _deserialize_blocks(batches):
        centroid_ids, errors = np.stack(
            [
                tree.nearest(codebook)
                for tree, codebook in zip(trees, codebooks, strict=True)
            ],
            2,
        )
        codes = tasks.pack_arrays(
            centroid_ids.astype(np.uint8).ravel(),
            np.arange(len(centroid_ids) + 1) * len(trees),
        )
        yield pa.record_batch(
            {
                "carried": block["carried"].flatten(),
                "code": codes,
                "error": errors.sum(axis=1),
            }
        )


def _decode_vectors(restored: np.ndarray, codes: pa.Array) -> pa.Array:
    num_subspaces, _, width = restored.shape
    centroid_ids = tasks.unpack_arrays(codes, np.uint8)[0].reshape(-1, num_subspaces)
    return _matrix_to_list_array(
        restored[np.arange(num_subspaces), centroid_ids].reshape(
            -1, num_subspaces * width
        )
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
