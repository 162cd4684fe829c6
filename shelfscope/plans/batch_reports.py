"""Build all requested analyst reports in a single pass over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.calendar import trailing_periods
from shelfscope.operators.enrichment import prepare_lookups
from shelfscope.operators.requests import runnable_requests, validate_requests
from shelfscope.operators.selection import collect_tags, request_selections
from shelfscope.operators.stores import with_store
from shelfscope.plans.report import build_report_rows
from shelfscope.scaling.joins import look_up
from shelfscope.sinks.editions import EditionStore, publish_table
from shelfscope.sinks.filesystem import Folder
from shelfscope.sinks.reports import DATA_LAYOUT, in_data_layout, schema_of
from shelfscope.sources.panel import Panel
from shelfscope.workspace import materialize, release

# Default number of hash buckets for the output; partitioning by request would create a tiny file per small request.
# Every task writes to every bucket, which avoids shuffling the wide rows and spreads large requests across tasks.
NUM_BUCKETS = 16
_NUM_BUCKETS_FILE = "_SHELVES"


def quarantine_invalid_requests(panel: Panel, quarantine_path: str) -> DataFrame:
    """Validate the requests and publish the non-runnable ones to ``quarantine_path`` with their validation errors."""
    validated_requests = validate_requests(panel.report_requests, panel.site.alphabet)
    publish_table(validated_requests.filter("NOT runnable"), quarantine_path)
    return validated_requests


def expand_request_items(
    requests: DataFrame, selections: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return one row per runnable request and item, with its tags, channels and period range."""
    period_ranges = (
        trailing_periods(requests, periods, "channels")
        .groupBy("request_id", "periodicity", "channels")
        .agg(*named_exprs(first_period="min(period_id)", last_period="max(period_id)"))
    )
    return look_up(collect_tags(selections, "request_id"), period_ranges, "request_id")


def requested_periods(requests: DataFrame, periods: DataFrame) -> dict[str, list[int]]:
    """Collect the periods covered by any runnable request, by periodicity. The calendar bounds the result size."""
    return dict(
        trailing_periods(requests, periods)
        .groupBy("periodicity")
        .agg(F.collect_set("period_id"))
        .collect()
    )


def build_requested_reports(
    panel: Panel, requests: DataFrame, request_items: DataFrame
) -> DataFrame:
    """Build the report rows for all runnable requests, each identified by its ``request_id``.

    Only requested periods are read. Requests are joined to observations first, while the rows are still narrow.
    """
    filtered_panel = panel.during_each(
        requested_periods(requests, panel.periods)
    ).for_items(request_items)
    filtered_panel = filtered_panel.for_report_details().pinned()
    requested_records = filtered_panel.observations.join(
        request_items, ["periodicity", "item_id"]
    )
    records_in_range = with_store(
        requested_records.filter("period_id BETWEEN first_period AND last_period"),
        filtered_panel.stores,
    )
    report_rows = build_report_rows(
        records_in_range.filter("array_contains(channels, channel)"),
        filtered_panel.code_texts,
        prepare_lookups(filtered_panel, request_items),
    )
    return in_data_layout(report_rows, "request_id")


def run_requested_reports(
    panel: Panel, destination: str, shelves: int = NUM_BUCKETS
) -> str:
    """Write ``quarantine``, ``selection`` and ``data`` for all requests as a new edition, and return its path.

    ``shelves`` is the number of hash buckets that ``data`` is partitioned into. The previous edition remains current
    until all three tables are complete, so a failed run is safe to retry.
    """
    requests = runnable_requests(panel.report_requests)
    alphabet = panel.site.alphabet
    with EditionStore(panel.spark, destination).new() as edition_dir:
        validate_requests(panel.report_requests, alphabet).filter(
            "NOT runnable"
        ).write.parquet(f"{edition_dir}/quarantine")
        selections = materialize(
            request_selections(requests, panel.hierarchy_nodes, alphabet),
            f"{edition_dir}/selection",
        )
        request_items = materialize(
            expand_request_items(requests, selections, panel.periods)
        )
        (
            build_requested_reports(panel, requests, request_items)
            .withColumn("shelf", F.expr(_bucket_id_sql("request_id", shelves)))
            .sortWithinPartitions("shelf", "request_id")
            .write.partitionBy("shelf")
            .parquet(f"{edition_dir}/data")
        )
        release(request_items)
        Folder(panel.spark, edition_dir).publish_text(_NUM_BUCKETS_FILE, str(shelves))
    return edition_dir


def read_requested_reports(
    spark: SparkSession, destination: str, request_id: int | None = None
) -> DataFrame:
    """Read the stored report data for all requests, or only for ``request_id``.

    Each request is stored in one partition whose files are sorted by request, so partition pruning and predicate
    pushdown skip most other data.
    """
    edition_dir = EditionStore(spark, destination).current().path
    schema = schema_of({"request_id": "bigint", **DATA_LAYOUT, "shelf": "int"})
    report_rows = spark.read.schema(schema).parquet(f"{edition_dir}/data")
    if request_id is not None:
        request_id_literal = f"{int(request_id)}L"
        num_buckets = int(Folder(spark, edition_dir).read_text(_NUM_BUCKETS_FILE))
        report_rows = report_rows.filter(
            f"shelf = {_bucket_id_sql(request_id_literal, num_buckets)} AND request_id = {request_id_literal}"
        )
    return report_rows.drop("shelf")


def _bucket_id_sql(request_id: str, shelves: int) -> str:
    return f"int(pmod(xxhash64({request_id}), {int(shelves)}))"
