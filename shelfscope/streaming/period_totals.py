"""Running sales totals per store and period, where a correction supersedes the original record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.columns import cast_decimals_to_double, named_exprs
from shelfscope.operators.measures import derive_measures
from shelfscope.operators.versions import current_versions
from shelfscope.plans.redeliveries import PERIOD_PARTITION_EXPR
from shelfscope.scaling.joins import look_up
from shelfscope.sinks.upserts import CROWDED, UpsertTable
from shelfscope.sinks.versioned import Partition, VersionedTable
from shelfscope.streaming.job import StreamingJob
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT, STORE_PERIOD_KEY

_TOTAL_AGGREGATES = {
    "records": "count(*)",
    "fact_sales": "coalesce(sum(fact_sales), 0)",
    "value": "coalesce(sum(value), 0)",
}


class PeriodTotals(StreamingJob):
    """Maintains totals over the current version of every record.

    Corrections can arrive arbitrarily late, so record versions are stored in ``<destination>/records`` rather
    than in streaming state. Each batch upserts its versions, then recomputes totals only for the affected
    stores and periods. Both steps are idempotent.
    """

    def read(self) -> DataFrame:
        """Return the record count, sales and value per period and store."""
        return cast_decimals_to_double(self._totals().read().drop("revision"))

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of deliveries into the records and totals tables."""
        path = f"{self.destination}/records"
        records_table = UpsertTable(
            self.panel.spark,
            path,
            PERIOD_PARTITION_EXPR,
            current_versions,
            clustered=True,
        )
        upsert_result = records_table.upsert(batch.filter(IS_SCAN_OR_AUDIT))
        affected_records = _get_affected_records(
            records_table.stored, upsert_result.partitions
        )
        new_totals = (
            derive_measures(affected_records)
            .groupBy(*STORE_PERIOD_KEY)
            .agg(*named_exprs(**_TOTAL_AGGREGATES))
        )
        totals_table = self._totals()
        totals_table.upsert(
            new_totals.withColumn("revision", F.lit(records_table.stored.version))
        )
        for table in (records_table, totals_table):
            table.compact_by_size(CROWDED)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(lambda batch, _: self.apply(batch))

    def _totals(self) -> UpsertTable:
        return UpsertTable(
            self.panel.spark,
            self.table_path,
            PERIOD_PARTITION_EXPR,
            _get_latest_revisions,
        )


def _get_affected_records(
    table: VersionedTable, partitions: Sequence[Partition]
) -> DataFrame:
    """Return the current records for the stores and periods in the batch just written to ``partitions``.

    Each batch is deduplicated on write, so only partitions that also contain earlier batches are merged again.
    """
    layer_counts = table.layers()
    updated_partitions = {
        partition for partition in partitions if layer_counts[partition] > 1
    }
    new_records = table.read(set(partitions) - updated_partitions)
    if not updated_partitions:
        return new_records
    affected_keys = (
        table.read_last_layers(updated_partitions).select(*STORE_PERIOD_KEY).distinct()
    )
    versions = look_up(
        table.read(updated_partitions), affected_keys, STORE_PERIOD_KEY, "left_semi"
    )
    return new_records.unionByName(current_versions(versions, by_range=False))


def _get_latest_revisions(totals: DataFrame) -> DataFrame:
    latest = totals.groupBy(*STORE_PERIOD_KEY).agg(
        F.max(F.struct("revision", *_TOTAL_AGGREGATES)).alias("newest")
    )
    return latest.select(*STORE_PERIOD_KEY, "newest.*")
