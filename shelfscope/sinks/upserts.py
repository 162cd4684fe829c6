"""A merge-on-read table where the cost of an upsert depends only on the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sinks.versioned import AppendResult, Partition, VersionedTable

# Streaming jobs compact a partition once this many batches have been appended to it.
CROWDED = 32


def count_layers_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest layers to compact, given the layer sizes from oldest to newest.

    Compaction starts at the oldest layer that is no larger than all newer layers combined, and covers at least two
    layers. A layer is therefore rewritten once an equal amount of data has been appended after it, which keeps
    write amplification logarithmic.
    """
    candidate_indices = (
        index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return len(sizes) - next(candidate_indices, len(sizes) - 2)


class UpsertTable:
    """A table that ``merge_fn`` reduces to one row per key. Batches are appended on write and merged on read.

    ``merge_fn`` must preserve the schema and be safe to reapply to its own output, like a grouped max or sum.
    ``partition_by`` must depend only on the key. Use :meth:`compact` to restore read performance.
    Set ``clustered`` if the output of ``merge_fn`` is already clustered by partition, to avoid a shuffle on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        self.stored = VersionedTable(spark, path, partition_by, clustered=clustered)
        self._merge = merge_fn

    def upsert(
        self, batch_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> AppendResult:
        """Merge the rows within a batch and append them, without reading or rewriting existing files."""
        return self.stored.append(self._merge(batch_df), notes)

    def read(self) -> DataFrame:
        """Return one row per key, skipping the merge for partitions that are compacted or hold a single batch."""
        layer_counts = self.stored.layers()
        single_layer_partitions = [
            partition for partition, count in layer_counts.items() if count == 1
        ]
        return self.stored.read(single_layer_partitions).unionByName(
            self._merged(layer_counts.keys() - single_layer_partitions)
        )

    def compact(self, min_batches: int = 2) -> None:
        """Compact each partition with at least ``min_batches`` layers into one layer, in a single commit."""
        partitions_to_compact = [
            partition
            for partition, count in self.stored.layers().items()
            if count >= min_batches
        ]
        if partitions_to_compact:
            self.stored.write(self._merged(partitions_to_compact))

    def compact_by_size(self, min_batches: int = CROWDED) -> None:
        """Compact only the newest layers of each partition that has at least ``min_batches`` layers.

        :func:`count_layers_to_compact` chooses how many. Streaming jobs can call this after every batch, because
        small batches are merged with each other rather than with the full history.
        """
        partitions_to_compact = [
            partition
            for partition, count in self.stored.layers().items()
            if count >= min_batches
        ]
        if partitions_to_compact:
            layer_counts = {
                partition: count_layers_to_compact(self.stored.layer_sizes(partition))
                for partition in partitions_to_compact
            }
            self.stored.fold(layer_counts, self._merge)

    def _merged(self, partitions: Iterable[Partition]) -> DataFrame:
        return self._merge(self.stored.read(partitions))
