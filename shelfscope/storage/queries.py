"""Jobs that rewrite a panel's storage layout. Each writes to ``destination``, or to a new work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.operators.selection import select_by_keys, select_items
from shelfscope.plans.report import (
    STANDARD_MONTHLY,
    STANDARD_WEEKLY,
    select_items_by_tags,
)
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.storage.buckets import bucket_panel
from shelfscope.storage.clustering import cluster_observations
from shelfscope.workspace import materialize, new_work_dir


def cluster_panel(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Cluster the observations by item into balanced partitions and return per-partition statistics."""
    index = cluster_observations(
        open_panel(spark, data), destination or new_work_dir(spark, "clustered")
    )
    return cast_decimals_to_double(index.drop("piece", "checksum", "reach"))


def reports_from_buckets(
    spark: SparkSession, data: str | Panel, destination: str | None = None
) -> DataFrame:
    """Bucket the panel once, then build the weekly tag report and the monthly item report from the buckets."""
    panel = open_panel(spark, data)
    bucketed = bucket_panel(panel, destination or new_work_dir(spark, "bucketed"))
    tag_selection = materialize(
        select_items_by_tags(panel, standard.TAGS, standard.HIERARCHY_IDS)
    )
    key_selection = materialize(
        select_by_keys(spark, select_items(panel.report_requests))
    )
    weekly, monthly = (
        bucketed.price_report(selection, scope).selectExpr(
            f"'{scope.periodicity}' AS periodicity", "*"
        )
        for selection, scope in [
            (tag_selection, STANDARD_WEEKLY),
            (key_selection, STANDARD_MONTHLY),
        ]
    )
    return weekly.unionByName(monthly)
