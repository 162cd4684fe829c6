"""Entry points that compute market metrics over a full panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.market import availability, totals, trends
from shelfscope.operators.facts import (
    expanded_records,
    measured_records,
    store_item_prices,
)
from shelfscope.scaling.shares import estimate_num_tasks
from shelfscope.sources.panel import Panel, open_panel


def market_totals(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Aggregate expanded sales and value by market, category and period."""
    panel = open_panel(spark, data)
    return totals.market_totals(
        expanded_records(panel), panel.products, panel.store_markets, panel.markets
    )


def category_rollup(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Roll up expanded sales and value per channel and period at module, supergroup and total grain."""
    panel = open_panel(spark, data)
    num_tasks = estimate_num_tasks(panel.observations)
    return totals.category_rollup(
        expanded_records(panel), panel.products, measured_records(panel), num_tasks
    )


def tag_totals(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Aggregate monthly expanded sales and value per hierarchy node, keyed by the node's tag."""
    panel = open_panel(spark, data)
    return totals.tag_totals(
        expanded_records(panel), panel.hierarchy_nodes, panel.site.alphabet
    )


def brand_shares(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Rank brands by their share of expanded value within each category and period."""
    panel = open_panel(spark, data)
    return totals.brand_shares(
        expanded_records(panel), panel.products, panel.site.attributes
    )


def item_distribution(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute each item's numeric distribution (share of stores) and weighted distribution (share of turnover)."""
    return availability.item_distribution(open_panel(spark, data))


def out_of_stock_rates(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute each item's out-of-stock rate and periods of stock cover."""
    return cast_decimals_to_double(
        availability.out_of_stock_rates(open_panel(spark, data))
    )


def chained_price_index(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute a chained price index per category, comparing only matched store-item pairs."""
    panel = open_panel(spark, data)
    return trends.chained_price_index(
        store_item_prices(panel), panel.periods, panel.products
    )


def value_change_breakdown(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Decompose each category's change in value into price, volume, gained listings and lost listings."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        trends.value_change_breakdown(
            store_item_prices(panel), panel.periods, panel.products
        )
    )
