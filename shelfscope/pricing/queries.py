"""Query entry points that run the price checks over a full panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.operators.calendar import get_latest_period_ids
from shelfscope.operators.facts import (
    measured_records,
    store_item_prices,
    with_period_weight,
)
from shelfscope.operators.measures import expand_measures
from shelfscope.pricing import deviations, history, imputation, peers
from shelfscope.scaling.shares import estimate_num_tasks
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.vocabulary import IS_MONTHLY, MONTHLY, OBSERVATION_KEY


def benchmark_deviations(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return observed prices that differ from their benchmark by more than 50%."""
    panel = open_panel(spark, data)
    deviations_df = deviations.benchmark_deviations(
        measured_records(panel), panel.price_benchmarks
    )
    price_cols = ["fact_price", "mean_price", "price_ratio", "outside_range"]
    return cast_decimals_to_double(
        deviations_df.select(
            *OBSERVATION_KEY, "record_type", "store_group", *price_cols
        )
    )


def suggest_conversion_factors(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Suggest registered conversion factors that would explain deviating scan prices."""
    panel = open_panel(spark, data)
    deviations_df = deviations.benchmark_deviations(
        measured_records(panel), panel.price_benchmarks
    )
    suggestions_df = deviations.suggest_conversion_factors(
        deviations_df, panel.cross_codes
    )
    price_cols = [
        "conv_factor",
        "fact_price",
        "mean_price",
        "suggested_factor",
        "suggested_price",
    ]
    return cast_decimals_to_double(suggestions_df.select(*OBSERVATION_KEY, *price_cols))


def slipped_decimal_points(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return deviating prices explained by a misplaced decimal point, with the corrected price."""
    panel = open_panel(spark, data)
    deviations_df = deviations.benchmark_deviations(
        measured_records(panel), panel.price_benchmarks
    )
    price_cols = ["fact_price", "mean_price", "places", "corrected_price"]
    return cast_decimals_to_double(
        deviations.slipped_decimal_points(deviations_df).select(
            *OBSERVATION_KEY, *price_cols
        )
    )


def stale_benchmarks(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return benchmarks that disagree with most monthly store prices and therefore cause false positives."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        deviations.stale_benchmarks(
            store_item_prices(panel).filter(IS_MONTHLY), panel.price_benchmarks
        )
    )


def review_queue(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return the top ten suspect prices per category and period, ranked by impact on expanded value."""
    panel = open_panel(spark, data)
    deviations_df = deviations.benchmark_deviations(
        measured_records(panel), panel.price_benchmarks
    )
    return cast_decimals_to_double(
        deviations.review_queue(
            expand_measures(with_period_weight(deviations_df, panel)), panel.products
        )
    )


def peer_price_outliers(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return store prices that are outliers among all stores for the same item and period."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        peers.peer_price_outliers(
            store_item_prices(panel), tasks=estimate_num_tasks(panel.observations)
        )
    )


def retailer_price_index(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute each retailer's price index against competitor prices for the same items."""
    return cast_decimals_to_double(
        peers.retailer_price_index(store_item_prices(open_panel(spark, data)))
    )


def price_jumps(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return sudden price changes within a store, distinguishing temporary spikes from lasting changes."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        history.price_jumps(
            store_item_prices(panel),
            panel.periods,
            estimate_num_tasks(panel.observations),
        )
    )


def price_spells(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return long runs of unchanged prices, which may have been carried forward."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        history.price_spells(store_item_prices(panel), panel.periods)
    )


def promotion_episodes(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return runs of consecutive weeks with sales below the regular price, along with their sales uplift."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        history.promotion_episodes(panel.observations, panel.periods)
    )


def price_grid(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Pivot the last six months of prices to one row per store and item, and join the benchmark."""
    panel = open_panel(spark, data)
    month_ids = get_latest_period_ids(
        panel.periods, MONTHLY, standard.LAST_MONTH, standard.MONTHS_BACK
    )
    prices = store_item_prices(panel.during(MONTHLY, month_ids))
    return cast_decimals_to_double(
        history.price_grid(
            prices, panel.price_benchmarks, month_ids, standard.MONTHS_BACK
        )
    )


def impute_audit_prices(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Impute missing audit prices from the store's price history or from peer stores."""
    return cast_decimals_to_double(
        imputation.impute_audit_prices(open_panel(spark, data).observations)
    )
