"""Standard reports and maintenance jobs that run over a full panel.

Each job writes its output to ``destination``, or to a new work directory if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double, named_exprs
from shelfscope.operators.selection import SELECTION_COLUMNS, select_items
from shelfscope.plans import batch_reports, benchmark_refresh
from shelfscope.plans.redeliveries import CurrentObservations
from shelfscope.plans.releases import publish_release
from shelfscope.plans.report import (
    STANDARD_MONTHLY,
    STANDARD_WEEKLY,
    run_item_report,
    run_tag_report,
)
from shelfscope.scaling.joins import look_up
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.workspace import new_work_dir


def report_all_requests(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Build every requested analyst report, each with its own items, channels and periods."""
    destination = destination or new_work_dir(spark, "requested-reports")
    batch_reports.run_requested_reports(open_panel(spark, data), destination)
    return batch_reports.read_requested_reports(spark, destination)


def validate_requests(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Return each request's validation errors, and quarantine non-runnable requests for their authors to review."""
    quarantine_path = f"{destination or new_work_dir(spark, 'requests')}/quarantine"
    validated_requests = batch_reports.quarantine_invalid_requests(
        open_panel(spark, data), quarantine_path
    )
    return validated_requests.select("request_id", "runnable", "problems")


def merge_redeliveries(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Upsert all deliveries in quarterly batches and return the latest version of each record."""
    observation_tables = CurrentObservations(
        spark, destination or new_work_dir(spark, "current-observations")
    )
    observation_tables.backfill(open_panel(spark, data).observations)
    return cast_decimals_to_double(observation_tables.current.read())


def refresh_benchmarks(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Upsert prices recomputed from the panel and return the updated benchmark table."""
    destination = destination or new_work_dir(spark, "benchmarks")
    return cast_decimals_to_double(
        benchmark_refresh.refresh_benchmarks(open_panel(spark, data), destination)
    )


def release_period_totals(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Publish category totals after deduplication, corrections and price imputation, with the value at each stage."""
    return publish_release(
        open_panel(spark, data), destination or new_work_dir(spark, "releases")
    )
