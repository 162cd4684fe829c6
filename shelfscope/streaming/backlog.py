"""Track which price alerts are still awaiting analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.columns import named_exprs
from shelfscope.plans.redeliveries import PERIOD_PARTITION_EXPR
from shelfscope.sinks.upserts import CROWDED, UpsertTable
from shelfscope.sources.panel import Panel
from shelfscope.streaming.alerts import ALERT_KEY, detect_price_alerts
from shelfscope.streaming.job import StreamingJob
from shelfscope.vocabulary import HAS_PRICE_CORRECTION, OBSERVATION_KEY


class ReviewBacklog(StreamingJob):
    """Consumes the delivery and ``reviews`` streams and maintains each alert with its latest review.

    A review may arrive long before or after its alert, so no watermark could bound the state of a stream-stream
    join. Instead, both streams are upserted into one row per alert, keeping the earliest load time and the latest
    review. The merge is idempotent and order-independent, so duplicates and replays are safe.
    """

    def __init__(self, panel: Panel, destination: str, reviews: DataFrame) -> None:
        super().__init__(panel, destination)
        self._reviews = reviews

    def read(self) -> DataFrame:
        """Return each alert with its ``status``: ``open``, ``accepted`` or ``corrected``."""
        alerts = self._table().read().filter("raised_at IS NOT NULL")
        return alerts.selectExpr(
            *ALERT_KEY,
            "raised_at",
            "coalesce(answer.status, 'open') AS status",
            "answer.review_id",
            "answer.reviewed_at",
        )

    def apply(self, deliveries: DataFrame, reviews: DataFrame) -> None:
        """Upsert one batch from each stream into the output table; either may be empty."""
        alerts = detect_price_alerts(deliveries, self.panel).withColumnRenamed(
            "loaded_at", "raised_at"
        )
        outcome_expr = f"struct(reviewed_at, review_id, IF({HAS_PRICE_CORRECTION}, 'corrected', 'accepted') AS status)"
        outcomes = reviews.select(
            *OBSERVATION_KEY,
            *named_exprs(fact_price="double(fact_price)", answer=outcome_expr),
        )
        table = self._table()
        table.upsert(alerts.unionByName(outcomes, allowMissingColumns=True))
        table.compact_by_size(CROWDED)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        streams = {"delivery": deliveries, "review": self._reviews}
        delivery_events, review_events = (
            df.select(F.struct(*df.columns).alias(name)) for name, df in streams.items()
        )

        def process_batch(batch: DataFrame, _: int) -> None:
            self.apply(
                *(
                    batch.filter(f"{name} IS NOT NULL").select(f"{name}.*")
                    for name in streams
                )
            )

        return delivery_events.unionByName(
            review_events, allowMissingColumns=True
        ).writeStream.foreachBatch(process_batch)

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.panel.spark,
            self.table_path,
            f"coalesce({PERIOD_PARTITION_EXPR}, 'undated')",
            _aggregate_by_alert,
        )


def _aggregate_by_alert(events: DataFrame) -> DataFrame:
    return events.groupBy(*ALERT_KEY).agg(
        *named_exprs(raised_at="min(raised_at)", answer="max(answer)")
    )
