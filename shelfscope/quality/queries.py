"""Entry points that run the data quality checks on a full panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.operators.facts import measured_records, store_item_prices
from shelfscope.operators.stores import sample_weights
from shelfscope.quality import coding, coverage, deliveries, lookups, revisions
from shelfscope.scaling.shares import estimate_num_tasks
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.workspace import new_work_dir


def report_row_funnel(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Count observations excluded from reports by period and reason, and write those rows to quarantine."""
    quarantine_path = f"{destination or new_work_dir(spark, 'left-out')}/quarantine"
    return coverage.report_row_funnel(open_panel(spark, data), quarantine_path)


def benchmark_gaps(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find traded items that have no usable benchmark in a store group."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        coverage.benchmark_gaps(store_item_prices(panel), panel.price_benchmarks)
    )


def weight_fallbacks(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find where reports fall back to a store's default weight, with the reason and the value affected."""
    return cast_decimals_to_double(coverage.weight_fallbacks(open_panel(spark, data)))


def store_quality_scorecard(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Count uncoded, unpriced, edited and deviating records per store."""
    panel = open_panel(spark, data)
    return deliveries.store_quality_scorecard(
        measured_records(panel), panel.price_benchmarks
    )


def missing_deliveries(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find sampled stores that delivered no rows, or far fewer than usual, in a period."""
    panel = open_panel(spark, data)
    return deliveries.missing_deliveries(panel.observations, panel.store_samples)


def double_counted_value(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Measure how much duplicates and superseded versions add to each store's reported value."""
    panel = open_panel(spark, data)
    reportable = coverage.with_outcome(panel).filter("outcome = 'reportable'")
    return cast_decimals_to_double(
        deliveries.double_counted_value(
            reportable, estimate_num_tasks(panel.observations)
        )
    )


def period_revisions(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Measure how late-arriving and corrected data changes category values 3, 7, 14 and 28 days after period end."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        revisions.period_revisions(panel.observations, panel.periods, panel.products)
    )


def audit_stock_balance(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find audit records whose stock does not reconcile with the previous stock, purchases and sales."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        deliveries.audit_stock_balance(panel.observations, panel.periods)
    )


def weekly_monthly_reconciliation(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find stores and items whose weekly scan data does not reconcile with their monthly data."""
    panel = open_panel(spark, data)
    return cast_decimals_to_double(
        deliveries.weekly_monthly_reconciliation(panel.observations, panel.periods)
    )


def repeated_lookup_keys(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find duplicate description and benchmark keys, which cause join fan-out in reports."""
    panel = open_panel(spark, data)
    return lookups.repeated_lookup_keys(
        measured_records(panel), panel.code_texts, panel.price_benchmarks
    )


def suffix_range_conflicts(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find description suffixes whose validity ranges overlap or can never match."""
    return lookups.suffix_range_conflicts(open_panel(spark, data).code_texts)


def sample_weight_outliers(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find sample weights far from the store's median, which distort all of its expanded figures."""
    panel = open_panel(spark, data)
    weights = sample_weights(panel.store_samples, panel.store_markets, panel.markets)
    return cast_decimals_to_double(lookups.sample_weight_outliers(weights))


def hierarchy_differences(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find items that the two standard hierarchies classify differently."""
    return lookups.hierarchy_differences(
        open_panel(spark, data).hierarchy_nodes, *standard.HIERARCHY_IDS
    )


def code_reassignments(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find when a product code was reassigned to another item, which breaks price histories."""
    return coding.code_reassignments(open_panel(spark, data).observations)


def description_mismatches(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find retailer descriptions with low similarity to the item they were matched to."""
    panel = open_panel(spark, data)
    return coding.description_mismatches(
        panel.observations, panel.products, panel.code_texts
    )


def linked_item_groups(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Find groups of items linked by shared product codes, directly or transitively."""
    return coding.linked_item_groups(open_panel(spark, data).observations)
