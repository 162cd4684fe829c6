"""Estimation queries that run over a whole panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.estimation import (
    clipping,
    gaps,
    price_levels,
    raking,
    sampling,
    sketches,
)
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.operators.facts import expanded_records, store_item_prices
from shelfscope.quality.deliveries import missing_deliveries
from shelfscope.sinks.editions import publish_table
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.vocabulary import IS_MONTHLY
from shelfscope.workspace import new_work_dir


def clipped_benchmarks(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute a benchmark price per item, iteratively removing outliers until none remain."""
    return cast_decimals_to_double(
        clipping.compute_clipped_benchmarks(store_item_prices(open_panel(spark, data)))
    )


def rake_store_weights(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Rake store weights to match the channel and area totals in every period."""
    return raking.rake_store_weights(open_panel(spark, data))


def estimate_missing_deliveries(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Impute sales for missing deliveries from each store's last delivery and the trend in other stores."""
    panel = open_panel(spark, data)
    missing = missing_deliveries(panel.observations, panel.store_samples).filter(
        "finding = 'missing'"
    )
    return gaps.estimate_missing_deliveries(missing, store_item_prices(panel))


def store_price_levels(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Estimate each store's price level from its monthly prices, controlling for assortment."""
    return price_levels.estimate_store_price_levels(
        store_item_prices(open_panel(spark, data)).filter(IS_MONTHLY)
    )


def approx_price_quantiles(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute approximate price quantiles per item over the full panel history."""
    return sketches.estimate_price_bands(open_panel(spark, data).observations)


def approx_panel_coverage(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Write coverage sketches and use them to estimate distinct stores and listings per category."""
    panel = open_panel(spark, data)
    path = f"{destination or new_work_dir(spark, 'coverage')}/summaries"
    coverage_sketches = publish_table(
        sketches.build_coverage_sketches(panel.observations, panel.products), path
    )
    return sketches.estimate_coverage(coverage_sketches)


def approx_frequent_items(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find heavy hitters: items with so many records that selecting them makes a report very large."""
    return sketches.find_frequent_items(open_panel(spark, data).observations)


def expanded_value_intervals(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Estimate the sampling error of each category's monthly expanded value by bootstrapping stores."""
    panel = open_panel(spark, data)
    return sampling.bootstrap_expanded_value_intervals(
        expanded_records(panel).filter(IS_MONTHLY), panel.products
    )


def review_sample(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Draw a reproducible stratified sample of 20 prices per channel and period."""
    return cast_decimals_to_double(
        sampling.draw_review_sample(store_item_prices(open_panel(spark, data)))
    )
