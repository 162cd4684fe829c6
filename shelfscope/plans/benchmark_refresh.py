"""Recompute benchmark prices from observed store prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import unit_price
from shelfscope.operators.benchmarks import BENCHMARK_KEY, max_benchmarks
from shelfscope.operators.facts import store_item_prices
from shelfscope.sinks.versioned import VersionedTable
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import IS_MONTHLY


def observed_benchmarks(prices: DataFrame, min_prices: int = 3) -> DataFrame:
    """Compute the mean store price as ``new_price`` for each item and store group with at least ``min_prices`` rows."""
    return (
        prices.filter("store_group IS NOT NULL")
        .groupBy(*BENCHMARK_KEY)
        .agg(*named_exprs(price_total="sum(price)", price_count="count(*)"))
        .filter(f"price_count >= {min_prices}")
        .select(
            *BENCHMARK_KEY, unit_price("price_total", "price_count").alias("new_price")
        )
    )


def upsert_benchmarks(table: VersionedTable, new_prices: DataFrame) -> None:
    """Upsert new prices into the table, recording each row's ``old_price`` and the ``action`` taken."""
    existing_prices = table.read().selectExpr(
        *BENCHMARK_KEY, "mean_price AS old_price", "true AS was_stored"
    )
    table.write(
        existing_prices.join(new_prices, BENCHMARK_KEY, "full").selectExpr(
            *BENCHMARK_KEY,
            "old_price",
            "coalesce(new_price, old_price) AS mean_price",
            "CASE WHEN new_price IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action",
        )
    )


def refresh_benchmarks(panel: Panel, destination: str) -> DataFrame:
    """Update the benchmark table at ``destination`` from the monthly prices, and return it.

    If the table does not exist, it is seeded from the panel's source benchmarks, which are never modified.
    """
    table = VersionedTable(panel.spark, destination)
    if not table.exists:
        table.write(
            max_benchmarks(panel.price_benchmarks).filter("store_group IS NOT NULL")
        )
    upsert_benchmarks(
        table, observed_benchmarks(store_item_prices(panel).filter(IS_MONTHLY))
    )
    return table.read()
