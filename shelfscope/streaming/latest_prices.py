"""Track the current and previous price per store and item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.columns import all_not_null_sql, computed_once, named_exprs
from shelfscope.operators.measures import derive_measures
from shelfscope.sinks.upserts import CROWDED, UpsertTable
from shelfscope.streaming.job import StreamingJob
from shelfscope.vocabulary import IS_MONTHLY, SERIES_KEY


class LatestPrices(StreamingJob):
    """Maintains the two most recent periods per store and item, each with its latest price.

    An older period can never re-enter the top two, so only two are retained, and each batch writes only its own
    top two. The merge takes maxima, so late, duplicate and replayed batches are safe.
    """

    def read(self) -> DataFrame:
        """Return one row per periodicity, store and item with its current and previous price."""
        return (
            self._table()
            .read()
            .selectExpr(
                *SERIES_KEY,
                "newest[0].period_id AS period_id",
                "newest[0].latest.price AS price",
                "get(newest, 1).period_id AS previous_period_id",
                "get(newest, 1).latest.price AS previous_price",
            )
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of deliveries into the price table."""
        prices = computed_once(
            derive_measures(batch.filter(all_not_null_sql(*SERIES_KEY, "period_id"))),
            "fact_price",
        )
        entry_expr = "struct(period_id, struct(loaded_at, double(fact_price) AS price) AS latest)"
        table = self._table()
        table.upsert(
            prices.filter("fact_price > 0").selectExpr(
                *SERIES_KEY, f"array({entry_expr}) AS newest"
            )
        )
        table.compact_by_size(CROWDED)

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(lambda batch, _: self.apply(batch))

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.panel.spark,
            self.table_path,
            f"IF({IS_MONTHLY}, 'm', 'w')",
            _get_latest_two_periods,
        )


def _get_latest_two_periods(prices: DataFrame) -> DataFrame:
    return (
        prices.selectExpr(*SERIES_KEY, "inline(newest)")
        .groupBy(*SERIES_KEY, "period_id")
        .agg(*named_exprs(latest="max(latest)"))
        .groupBy(*SERIES_KEY)
        .agg(
            *named_exprs(
                newest="slice(sort_array(collect_list(struct(period_id, latest)), false), 1, 2)"
            )
        )
    )
