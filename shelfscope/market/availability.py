"""Item distribution and out-of-stock metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.operators.facts import store_item_prices, with_period_weight
from shelfscope.operators.stores import with_store
from shelfscope.operators.versions import current_versions
from shelfscope.scaling.joins import look_up
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import (
    IS_AUDIT,
    ITEM_PERIOD_KEY,
    PERIOD_KEY,
    STORE_PERIOD_KEY,
)


def item_distribution(panel: Panel) -> DataFrame:
    """Compute the weighted share of each period's active stores that sell each item.

    ``numeric_distribution`` is the share of stores; ``weighted_distribution`` is the share of store turnover.
    """
    prices = store_item_prices(panel)
    store_turnover = prices.groupBy(*STORE_PERIOD_KEY, "default_weight").agg(
        *named_exprs(turnover="sum(value)")
    )
    active_stores = (
        with_period_weight(store_turnover, panel)
        .filter("weight > 0")
        .selectExpr(
            *STORE_PERIOD_KEY, "weight", f"{_weighted_total_sql('turnover')} AS trade"
        )
    )
    period_totals = active_stores.groupBy(*PERIOD_KEY).agg(
        *named_exprs(all_weight="sum(weight)", all_trade="sum(trade)")
    )
    return (
        look_up(prices, active_stores, STORE_PERIOD_KEY)
        .groupBy(*ITEM_PERIOD_KEY)
        .agg(
            *named_exprs(
                store_count="count(*)", weight="sum(weight)", trade="sum(trade)"
            )
        )
        .transform(look_up, period_totals, PERIOD_KEY)
        .selectExpr(
            *ITEM_PERIOD_KEY,
            "store_count",
            "double(weight) / double(all_weight) AS numeric_distribution",
            "double(trade) / double(all_trade) AS weighted_distribution",
        )
    )


def out_of_stock_rates(panel: Panel) -> DataFrame:
    """Compute the weighted out-of-stock rate and periods of cover per item and period from current audit records."""
    store_inventory = (
        current_versions(panel.observations.filter(IS_AUDIT))
        .filter(all_not_null_sql("item_id", "slot1"))
        .groupBy(*STORE_PERIOD_KEY, "item_id")
        .agg(*named_exprs(stock="sum(slot1)", sales="sum(slot4)"))
    )
    return (
        with_period_weight(with_store(store_inventory, panel.stores), panel)
        .filter("weight > 0")
        .groupBy(*ITEM_PERIOD_KEY)
        .agg(
            *named_exprs(
                store_count="count(*)",
                out_of_stock_rate="double(sum(IF(stock <= 0, weight, 0))) / double(sum(weight))",
                expanded_stock=f"sum({_weighted_total_sql('stock')})",
                expanded_sales=f"sum({_weighted_total_sql('sales')})",
            )
        )
        .selectExpr(
            "* EXCEPT (expanded_sales)",
            "IF(expanded_sales > 0, double(expanded_stock) / double(expanded_sales), NULL) AS periods_of_cover",
        )
    )


def _weighted_total_sql(total_col: str) -> str:
    """Build SQL for a scale-4 total times the weight. Reducing its precision first keeps the product at scale 10."""
    return f"CAST({total_col} AS DECIMAL(24, 4)) * weight"
