"""Entry points that run the analyst review jobs on a full panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.operators.facts import measured_records, store_item_prices
from shelfscope.plans.report import STANDARD_MONTHLY, select_items_by_tags
from shelfscope.pricing import deviations, history, peers
from shelfscope.reviews import accuracy, comments, corrections
from shelfscope.scaling.shares import estimate_num_tasks
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.workspace import materialize, new_work_dir


def apply_price_corrections(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Write the corrected records and rejected corrections, and return the outcome of each price correction."""
    panel = open_panel(spark, data)
    destination = destination or new_work_dir(spark, "corrected-records")
    validated = corrections.apply_corrections(
        panel.observations, panel.report_reviews, destination
    )
    return cast_decimals_to_double(
        validated.select("review_id", "outcome", "old_value", "new_value", "new_price")
    )


def price_check_accuracy(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Evaluate each price check against the analysts' review labels, per category."""
    panel = open_panel(spark, data)
    prices = materialize(store_item_prices(panel))
    num_tasks = estimate_num_tasks(prices)
    findings = {
        "benchmark_deviations": deviations.benchmark_deviations(
            measured_records(panel), panel.price_benchmarks
        ),
        # These tasks both aggregate and sort their prices, so double the task count to halve the rows per task.
        "peer_price_outliers": peers.peer_price_outliers(prices, tasks=2 * num_tasks),
        "price_jumps": history.price_jumps(prices, panel.periods, num_tasks),
    }
    return accuracy.evaluate_check_accuracy(
        findings, panel.report_reviews, panel.products
    )
