"""Deduplicated alerts for incoming prices that deviate from their benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.operators.measures import derive_measures
from shelfscope.operators.stores import with_store
from shelfscope.pricing.deviations import flag_deviations
from shelfscope.sinks.filesystem import Folder
from shelfscope.sources.panel import Panel
from shelfscope.streaming.job import StreamingJob
from shelfscope.vocabulary import OBSERVATION_KEY

_SCHEMA = "periodicity string, period_id int, store_id string, item_id bigint, code string, fact_price double"
ALERT_KEY = [*OBSERVATION_KEY, "fact_price"]


def detect_price_alerts(observations: DataFrame, panel: Panel) -> DataFrame:
    """Return the alert key and ``loaded_at`` of each observation that deviates from its benchmark."""
    flagged = flag_deviations(
        with_store(derive_measures(observations), panel.stores), panel.price_benchmarks
    )
    return flagged.filter("deviates").selectExpr(
        *OBSERVATION_KEY, "double(fact_price) AS fact_price", "loaded_at"
    )


class PriceAlerts(StreamingJob):
    """Appends each distinct deviating price exactly once, no matter how late a store resends it.

    Each batch is deduplicated against the output table. This avoids streaming state, which could
    never be evicted here, and makes it safe to replay a fully or partially written batch.
    """

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.panel.spark.read.schema(_SCHEMA).parquet(self.table_path)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(lambda batch, _: self.apply(batch))

    def apply(self, batch: DataFrame) -> None:
        """Append the batch's alerts that are not already in the output table."""
        alerts = detect_price_alerts(batch, self.panel).select(*ALERT_KEY).distinct()
        if Folder(self.panel.spark, self.destination).exists("table"):
            (min_period_id,) = batch.selectExpr("coalesce(min(period_id), 0)").first()
            alerts = alerts.subtract(
                self.read().filter(f"period_id >= {min_period_id} OR period_id IS NULL")
            )
        alerts.write.mode("append").parquet(self.table_path)
