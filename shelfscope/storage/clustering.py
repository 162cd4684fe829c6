"""Cluster observations by item into balanced range partitions, with an index for partition pruning.

    <path>/edition-<number>/pieces/piece=<number>/*.parquet
    <path>/edition-<number>/index/*.parquet

Deliveries mix all items, so in load order even a single-item report scans every file of its periods. After clustering,
each partition (``piece``) holds an item range of one periodicity, or a period range of an item that is too large to
share a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.measures import TOTAL_VALUE
from shelfscope.scaling.ordering import with_range_number, with_exclusive_prefix_sum
from shelfscope.sinks.editions import EditionStore
from shelfscope.sources.extract import ExtractFilter
from shelfscope.sources.panel import CompositeSource, Panel, Reader
from shelfscope.sources.schemas import SCHEMAS
from shelfscope.workspace import materialize, release

DEFAULT_SHARDS = 32
ROW_GROUP_BYTES = 16 << 20

_ITEM_KEY = ["periodicity", "item_id"]
_SORT_COLUMNS = [*_ITEM_KEY, "period_id"]
# Small items are grouped into roughly this many strata per partition; the strata are then packed into partitions.
_STRATA_PER_PARTITION = 8
# Maximum number of range predicates per scan; the index and the semi-join do the remaining filtering.
_RANGES_PER_SCAN = 64
# Spark's hash skips nulls, so also hash a null indicator for each column.
_ROW_HASH = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in SCHEMAS['observations'].names)})"
_VALIDATION_AGGREGATES = {
    "row_count": "count(*)",
    "checksum": f"sum(CAST({_ROW_HASH} AS DECIMAL(19, 0)))",
}


class RowMismatchError(RuntimeError):
    """The row count or checksum of the written partitions does not match the source."""


def cluster_observations(
    panel: Panel,
    destination: str,
    shares: int = DEFAULT_SHARDS,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Publish all observations unchanged in range partitions and return the partition index.

    No partition holds more than ``1 / shares`` of the rows, unless it contains a single item and period.
    The index lists each ``piece`` with its ``periodicity``, min and max item and period (nulls first), ``row_count``,
    ``checksum``, ``value`` and high-water mark (``reach``). A partition of any size is written by multiple tasks,
    into files sorted by item. The output becomes visible to readers only after its row count and checksum have been
    validated against the source.
    """
    if shares < 1:
        raise ValueError(f"shares must be at least 1, not {shares}")
    observations = panel.pinned().observations
    item_period_stats = materialize(
        observations.groupBy(*_SORT_COLUMNS).agg(*named_exprs(**_VALIDATION_AGGREGATES))
    )
    expected = _totals(item_period_stats)
    lower_bounds = _compute_partition_bounds(
        item_period_stats, max(expected.row_count // shares, 1)
    )
    release(item_period_stats)
    with EditionStore(panel.spark, destination).new() as edition_dir:
        partitioned_df = with_range_number(
            observations, _SORT_COLUMNS, lower_bounds, "piece"
        )
        (
            partitioned_df.repartitionByRange(
                "piece", "item_id", "period_id", "store_id", F.expr(_ROW_HASH)
            )
            .sortWithinPartitions("piece", "item_id", "period_id", "store_id")
            .write.partitionBy("piece")
            .option("parquet.block.size", row_group_bytes)
            .parquet(f"{edition_dir}/pieces")
        )
        written_df = panel.spark.read.schema(partitioned_df.schema).parquet(
            f"{edition_dir}/pieces"
        )
        index = materialize(_build_index(written_df), f"{edition_dir}/index")
        if (actual := _totals(index)) != expected:
            raise RowMismatchError(
                f"{edition_dir} holds {actual}, but the source held {expected}"
            )
    return index


class ClusteredObservations(CompositeSource):
    """A panel source that reads ``observations`` from the current edition of the clustered table.

    A report lists and scans only the partitions that may contain its items and periods, whether it selects items
    by id or by tag. The same item ranges are pushed down to skip row groups within those partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = EditionStore(spark, path).current().path
        self._pieces = spark.read.parquet(f"{self._folder}/index").collect()

    @property
    def reach(self) -> int | None:
        """The high-water mark: the latest ``loaded_at`` in epoch microseconds, or None if no row has one."""
        return max(
            (piece.reach for piece in self._pieces if piece.reach is not None),
            default=None,
        )

    def assemble(
        self, read: Reader, schema: StructType, extract: ExtractFilter
    ) -> DataFrame:
        paths = [
            f"{self._folder}/pieces/piece={piece.piece}"
            for piece in self._pieces
            if _may_match_extract(piece, extract)
        ]
        df = self._spark.read.schema(schema).parquet(*paths)
        if not extract.items:
            return df
        return df.filter(
            extract.items.ranges.coarsened(_RANGES_PER_SCAN).condition("item_id")
        )


def _may_match_extract(piece: Row, extract: ExtractFilter) -> bool:
    if extract.items:
        if piece.last_item is None:
            return False
        if not extract.items.ranges.within(
            -(2**63) if piece.first_item is None else piece.first_item, piece.last_item
        ):
            return False
    return extract.periods is None or any(
        _nulls_first_key(piece.first_period)
        <= _nulls_first_key(period_id)
        <= _nulls_first_key(piece.last_period)
        for period_id in extract.periods.get(piece.periodicity, ())
    )


def _compute_partition_bounds(item_period_stats: DataFrame, max_rows: int) -> list[Row]:
    """Return each partition's lower bound (periodicity, item, period), collecting only a few strata per partition."""
    item_counts = item_period_stats.groupBy(*_ITEM_KEY).agg(
        *named_exprs(row_count="sum(row_count)")
    )
    large_items = item_counts.filter(f"row_count > {max_rows}").select(
        F.struct(*_ITEM_KEY).alias("large_item")
    )
    key_counts = (
        item_period_stats.drop("checksum")
        # Safe to broadcast: there are fewer than 2 * shares large items.
        .join(
            F.broadcast(large_items), F.struct(*_ITEM_KEY) == F.col("large_item")
        ).unionByName(
            item_counts.filter(f"row_count <= {max_rows}"), allowMissingColumns=True
        )
    )
    bin_size = max(max_rows // _STRATA_PER_PARTITION, 1)
    key_offsets = with_exclusive_prefix_sum(
        key_counts, _SORT_COLUMNS, "row_count", "before"
    )
    # Keys share a stratum only if their rows start and end in the same bin.
    strata = (
        key_offsets.groupBy(
            "periodicity",
            "large_item",
            F.expr(f"before DIV {bin_size}"),
            F.expr(f"(before + row_count - 1) DIV {bin_size}"),
        )
        .agg(
            *named_exprs(
                before="min(before)",
                start=F.min(F.struct(*_SORT_COLUMNS)),
                row_count="sum(row_count)",
            )
        )
        .collect()
    )
    release(key_offsets)
    lower_bounds = []
    current_size = 0
    current_group = None
    for stratum in sorted(strata, key=lambda row: row.before):
        if (
            stratum.periodicity,
            stratum.large_item,
        ) != current_group or current_size + stratum.row_count > max_rows:
            lower_bounds.append(stratum.start)
            current_size = 0
            current_group = (stratum.periodicity, stratum.large_item)
        current_size += stratum.row_count
    return lower_bounds


def _build_index(df: DataFrame) -> DataFrame:
    def min_nulls_first(column: str) -> str:
        return f"IF(count({column}) < count(*), NULL, min({column}))"

    return df.groupBy("piece", "periodicity").agg(
        *named_exprs(first_item=min_nulls_first("item_id"), last_item="max(item_id)"),
        *named_exprs(
            first_period=min_nulls_first("period_id"), last_period="max(period_id)"
        ),
        *named_exprs(
            **_VALIDATION_AGGREGATES,
            value=TOTAL_VALUE,
            reach="unix_micros(max(loaded_at))",
        ),
    )


def _totals(stats_df: DataFrame) -> Row:
    return stats_df.agg(
        *named_exprs(
            **{name: f"coalesce(sum({name}), 0)" for name in _VALIDATION_AGGREGATES}
        )
    ).first()


def _nulls_first_key(number: int | None) -> tuple[int, ...]:
    return () if number is None else (number,)
