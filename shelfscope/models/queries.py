"""Entry points that fit and apply each model on a whole panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.models import (
    anomalies,
    benchmarks,
    demand,
    descriptions,
    edits,
    matching,
    segments,
)
from shelfscope.operators.facts import store_item_prices
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.vocabulary import IS_MONTHLY, IS_WEEKLY


def price_elasticity(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Estimate the price elasticity of each item's weekly sales."""
    return demand.price_elasticity(
        store_item_prices(open_panel(spark, data)).filter(IS_WEEKLY)
    )


def forecast_store_sales(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Forecast weekly sales per store and item at the reported price, for validating deliveries."""
    panel = open_panel(spark, data)
    weekly_prices = store_item_prices(panel).filter(IS_WEEKLY)
    return cast_decimals_to_double(
        demand.forecast_store_sales(
            weekly_prices, panel.products, standard.LAST_HISTORY_WEEK
        )
    )


def estimate_benchmarks(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Estimate each item's price from its category, brand and pack, training on other items' benchmarks."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        benchmarks.estimate_benchmarks(
            panel.products, panel.price_benchmarks, panel.site.attributes
        )
    )


def predict_edited_rows(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Predict the probability that each new record needs a manual edit."""
    return edits.predict_edited_rows(open_panel(spark, data), standard.EDIT_HISTORY_END)


def classify_descriptions(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Predict the category of each retailer description, for routing uncoded records to a coder."""
    panel = open_panel(spark, data)
    return descriptions.classify_descriptions(
        panel.observations, panel.products, panel.code_texts
    )


def match_descriptions_to_items(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Match each retailer description to the most similar catalogue item."""
    panel = open_panel(spark, data)
    return matching.match_descriptions_to_items(
        panel.observations, panel.products, panel.code_texts
    )


def store_segments(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Cluster stores into up to five segments by monthly sales mix."""
    panel = open_panel(spark, data)
    # K-means initialization depends on row order, so repartitioning the prices would change the segments.
    monthly_prices = store_item_prices(panel, dealt=False).filter(IS_MONTHLY)
    return cast_decimals_to_double(
        segments.store_segments(monthly_prices, panel.products)
    )


def price_anomaly_scores(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute each record's combined anomaly score over price, sales, factor and history, with a draft comment."""
    return anomalies.price_anomaly_scores(open_panel(spark, data))
