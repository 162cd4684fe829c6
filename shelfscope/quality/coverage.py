"""Coverage checks for rows that reports silently drop, leave without a benchmark or give a default weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.benchmarks import (
    BENCHMARK_KEY,
    join_benchmarks,
    usable_benchmarks,
)
from shelfscope.operators.items import HAS_CATEGORY, has_attributes
from shelfscope.operators.measures import derive_measures
from shelfscope.operators.stores import stores_with_valid_membership, with_store
from shelfscope.sinks.editions import publish_table
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import (
    IS_SCAN_OR_AUDIT,
    PERIOD_KEY,
    REPORTABLE_CHANNELS,
    STORE_PERIOD_KEY,
)

_OUTCOME = f"""
    CASE WHEN ({IS_SCAN_OR_AUDIT}) IS NOT TRUE THEN 'other_record_type'
         WHEN is_listed IS NULL THEN 'unknown_period'
         WHEN in_channel IS NULL THEN 'unknown_store'
         WHEN NOT in_channel THEN 'other_channel'
         WHEN item_id IS NULL THEN 'uncoded'
         WHEN has_category IS NULL THEN 'unknown_item'
         WHEN NOT has_category THEN 'no_category'
         WHEN NOT has_attributes THEN 'no_attributes'
         ELSE 'reportable' END"""


def with_outcome(
    panel: Panel, channels: Sequence[str] = REPORTABLE_CHANNELS
) -> DataFrame:
    """Add an ``outcome`` to each observation: the first reason it is excluded from reports, or ``reportable``."""
    periods = panel.periods.selectExpr(*PERIOD_KEY, "true AS is_listed")
    stores = panel.stores.select(
        "store_id",
        F.col("channel").isin(list(channels)).eqNullSafe(True).alias("in_channel"),
    )
    item_flags = named_exprs(
        has_category=HAS_CATEGORY, has_attributes=has_attributes(panel.site.attributes)
    )
    products = panel.products.select("item_id", *item_flags)
    return (
        panel.observations.join(F.broadcast(periods), PERIOD_KEY, "left")
        .join(stores, "store_id", "left")
        .join(products, "item_id", "left")
        .selectExpr(*panel.observations.columns, f"{_OUTCOME} AS outcome")
    )


def report_row_funnel(panel: Panel, quarantine_path: str) -> DataFrame:
    """Publish non-reportable observations to ``quarantine_path`` and return row counts by period and outcome.

    The reportable count is the period total minus the quarantined rows, so the joins run only once.
    """
    quarantined_df = publish_table(
        with_outcome(panel).filter("outcome <> 'reportable'"), quarantine_path
    )
    count_deltas = quarantined_df.selectExpr(
        *PERIOD_KEY, "stack(2, outcome, 1, 'reportable', -1) AS (outcome, change)"
    )
    return (
        panel.observations.selectExpr(
            *PERIOD_KEY, "'reportable' AS outcome", "1 AS change"
        )
        .unionByName(count_deltas)
        .groupBy(*PERIOD_KEY, "outcome")
        .agg(*named_exprs(row_count="sum(change)"))
        .filter("row_count > 0")
    )


def benchmark_gaps(prices: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Return items sold in a store group without a usable benchmark, with the sales value left unchecked."""
    covered_keys = usable_benchmarks(price_benchmarks).select(*BENCHMARK_KEY).distinct()
    covered_items = covered_keys.groupBy("item_id").agg(
        *named_exprs(covered_groups="count(*)")
    )
    group_cols = ["periodicity", *BENCHMARK_KEY]
    agg_exprs = {
        "store_count": "count(DISTINCT store_id)",
        "value": "sum(value)",
        "last_period": "max(period_id)",
    }
    return (
        join_benchmarks(prices, covered_keys, "left_anti")
        .groupBy(*group_cols)
        .agg(*named_exprs(**agg_exprs))
        .join(covered_items, "item_id", "left")
        .selectExpr(
            *group_cols,
            *agg_exprs,
            "covered_groups IS NOT NULL AS benchmarked_elsewhere",
        )
    )


def weight_fallbacks(panel: Panel) -> DataFrame:
    """Return the stores and periods whose records fall back to the default weight, with the ``reason``."""
    store_period_totals = (
        derive_measures(panel.observations.filter("period_id IS NOT NULL"))
        .groupBy(*STORE_PERIOD_KEY)
        .agg(*named_exprs(records="count(*)", value="coalesce(sum(value), 0)"))
    )
    memberships = stores_with_valid_membership(
        panel.store_markets, panel.markets
    ).selectExpr("*", "true AS has_market")
    weight_counts = panel.store_samples.groupBy(*STORE_PERIOD_KEY).agg(
        *named_exprs(weights="count(sample_weight)")
    )
    reason_sql = """
        CASE WHEN has_market IS NULL THEN 'no_market'
             WHEN weights IS NULL THEN 'no_sample'
             WHEN weights = 0 THEN 'null_weight' END"""
    fallbacks = (
        store_period_totals.join(memberships, STORE_PERIOD_KEY, "left")
        .join(weight_counts, STORE_PERIOD_KEY, "left")
        .withColumn("reason", F.expr(reason_sql))
        .filter("reason IS NOT NULL")
    )
    return with_store(fallbacks, panel.stores).select(
        *STORE_PERIOD_KEY, "reason", "default_weight", "records", "value"
    )
