"""Daily row counts per retailer, including rows that arrive too late for the regular report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.dates import utc_date
from shelfscope.sinks.upserts import CROWDED, UpsertTable
from shelfscope.streaming.job import StreamingJob
from shelfscope.vocabulary import PERIOD_KEY

_DAILY_KEY = ["load_date", "periodicity", "retailer"]
_COUNT_CONDITIONS = {
    "row_count": "true",
    "late_rows": "delay > 7",
    "unknown_period_rows": "delay IS NULL",
}


class DeliveryMonitor(StreamingJob):
    """Maintains delivery metrics per UTC load date, periodicity and retailer, including the current day.

    Each batch writes partial aggregates that are merged on read, so files may arrive in any order.
    The batch id is committed with the aggregates, so a replayed batch is not double-counted.
    """

    def read(self) -> DataFrame:
        """Return the daily metrics so far."""
        return self._table().read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's metrics, unless this or a later ``batch_id`` has already been committed."""
        table = self._table()
        if batch_id <= table.stored.notes.get("last_batch", -1):
            return
        counts = named_exprs(
            **{
                metric: f"IF({condition}, 1L, 0L)"
                for metric, condition in _COUNT_CONDITIONS.items()
            }
        )
        metrics = (
            batch.join(self.panel.stores, "store_id", "left")
            .join(F.broadcast(self.panel.periods), PERIOD_KEY, "left")
            .withColumn("load_date", utc_date("loaded_at"))
            .withColumn("delay", F.datediff("load_date", "end_date"))
            .select(*_DAILY_KEY, *counts, F.col("delay").alias("max_delay_days"))
        )
        table.upsert(metrics, notes={"last_batch": batch_id})
        table.compact_by_size(CROWDED)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(self.apply)

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.panel.spark,
            self.table_path,
            "year(load_date) * 100 + month(load_date)",
            _aggregate_by_day,
        )


def _aggregate_by_day(figures: DataFrame) -> DataFrame:
    sums = {metric: f"sum({metric})" for metric in _COUNT_CONDITIONS}
    return figures.groupBy(*_DAILY_KEY).agg(
        *named_exprs(**sums, max_delay_days="max(max_delay_days)")
    )
