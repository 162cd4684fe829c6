"""An incrementally loaded replica of a live panel's observations that never exposes a partial delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.measures import TOTAL_VALUE
from shelfscope.sinks.versioned import VersionedTable
from shelfscope.sources.extract import ExtractFilter
from shelfscope.sources.panel import CompositeSource, Panel, Reader
from shelfscope.vocabulary import IS_MONTHLY, MONTHLY, PERIOD_KEY

# Partition values look like w2402 or m2402. Dropping the century bounds the partition count for any input ids.
_PERIOD_ID_MODULUS = 10_000
_PARTITION_EXPR = (
    f"concat_ws('', IF({IS_MONTHLY}, 'm', 'w'), pmod(period_id, {_PERIOD_ID_MODULUS}))"
)


class ObservationMirror(CompositeSource):
    """A snapshot of a source's observations up to a high-water mark, as of when the mirror was opened or last updated.

    Each run fetches only the rows loaded since the previous run and commits them atomically with the new high-water
    mark. A failed run therefore changes nothing and is safe to retry; of two concurrent runs, the second to commit is
    rejected. The source must load each delivery atomically, in ``loaded_at`` order. The mirror is itself a source of
    ``observations``, with partition pruning by report period.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _PARTITION_EXPR)

    @property
    def reach(self) -> int | None:
        """The high-water mark: the latest copied ``loaded_at`` in epoch microseconds, or None if nothing was copied."""
        return self._table.notes.get("reach")

    def update(self, source: Panel, run_id: int | None = None) -> None:
        """Incrementally load the observations in ``source`` that are not yet in the mirror."""
        self.copy(source, self.next_mark(source), run_id)

    def next_mark(self, source: Panel) -> int | None:
        """Return the high-water mark for a run starting now, or None if there are no new rows."""
        return source.loaded(after=self.reach).high_water_mark()

    def copy(
        self, source: Panel, high_water_mark: int | None, run_id: int | None = None
    ) -> None:
        """Copy rows up to ``high_water_mark`` under ``run_id`` (default: the next id). Later rows are deferred."""
        run_id = self._table.notes.get("run", 0) + 1 if run_id is None else run_id
        if high_water_mark is not None and (
            self.reach is None or high_water_mark > self.reach
        ):
            new_rows = source.loaded(
                after=self.reach, until=high_water_mark
            ).observations
            self._table.append(
                new_rows.withColumn("run", F.lit(run_id)),
                notes={"reach": high_water_mark, "run": run_id},
            )
        elif not self._table.exists:
            self._table.append(
                source.observations.limit(0).withColumn("run", F.lit(run_id))
            )

    def compact(self, min_runs: int = 2) -> None:
        """Compact the partitions that contain files from at least ``min_runs`` runs, preserving every row."""
        if fragmented := [
            partition
            for partition, run_count in self._table.layers().items()
            if run_count >= min_runs
        ]:
            self._table.write(self._table.read(fragmented))

    def history(self) -> DataFrame:
        """Return the ``row_count``, ``last_loaded_at`` and ``value`` copied per ``run`` and period."""
        metrics = named_exprs(
            row_count="count(*)", last_loaded_at="max(loaded_at)", value=TOTAL_VALUE
        )
        return self._table.read().groupBy("run", *PERIOD_KEY).agg(*metrics)

    def assemble(
        self, read: Reader, schema: StructType, extract: ExtractFilter
    ) -> DataFrame:
        if extract.periods is None:
            return self._table.read()
        return self._table.read(
            f"{'m' if periodicity == MONTHLY else 'w'}{period_id % _PERIOD_ID_MODULUS}"
            for periodicity, period_ids in extract.periods.items()
            for period_id in period_ids
        )
