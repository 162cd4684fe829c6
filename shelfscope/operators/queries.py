"""Standalone queries that each run one report step over a full panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope import standard
from shelfscope.functions.columns import cast_decimals_to_double
from shelfscope.operators import (
    benchmarks,
    calendar,
    enrichment,
    facts,
    items,
    measures,
    observations,
    selection,
    stores,
)
from shelfscope.sources.panel import Panel, open_panel
from shelfscope.vocabulary import (
    IS_SCAN_OR_AUDIT,
    OBSERVATION_KEY,
    REPORT_ATTRIBUTES,
    STORE_PERIOD_KEY,
)


def decode_tags(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Decode every tag in every request to its 21-digit node id."""
    panel = open_panel(spark, data)
    decoded_tags = selection.decode_tags(panel.report_requests, panel.site.alphabet)
    return decoded_tags.select("request_id", "tag_position", "tag", "node_id")


def resolve_tags(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return every item under each requested tag in each requested hierarchy."""
    panel = open_panel(spark, data)
    return selection.resolve_tags(
        panel.report_requests, panel.hierarchy_nodes, panel.site.alphabet
    )


def select_items(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return the selections for requests that select by item key."""
    return selection.select_items(open_panel(spark, data).report_requests)


def collect_tags(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Aggregate the matching tags for each request and selected item."""
    panel = open_panel(spark, data)
    selections = selection.request_selections(
        panel.report_requests, panel.hierarchy_nodes, panel.site.alphabet
    )
    return selection.collect_tags(selections, "request_id")


def pivot_attributes(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return each reportable item with its category path and five attribute columns."""
    panel = open_panel(spark, data)
    return items.pivot_attributes(panel.products, panel.site.attributes)


def benchmark_ranges(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return each item's benchmark per store group, with its minimum and maximum across all groups."""
    return cast_decimals_to_double(
        benchmarks.benchmark_ranges(
            benchmarks.item_benchmarks(open_panel(spark, data).price_benchmarks)
        )
    )


def list_factors(spark: SparkSession, data: str | Panel) -> DataFrame:
    """List the conversion factors registered for each item."""
    return items.list_factors(open_panel(spark, data).cross_codes)


def extract_observations(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return the scan and audit records for all requested items in the standard channels, with store columns."""
    panel = open_panel(spark, data)
    requested_items = selection.requested_items(
        panel.report_requests, panel.hierarchy_nodes, panel.site.alphabet
    )
    records = observations.extract_observations(
        panel.observations,
        panel.stores,
        panel.periods,
        requested_items,
        standard.CHANNELS,
    )
    slot_cols = ["slot1", "slot2", "slot3", "slot4", "slot5"]
    store_cols = [
        "channel",
        "retailer",
        "shop_type",
        "country",
        "area",
        "store_status",
        "default_weight",
    ]
    return cast_decimals_to_double(
        records.select(*OBSERVATION_KEY, "record_type", *slot_cols, *store_cols)
    )


def attach_descriptions(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return every observation with its retailer description and the suffix valid in its period."""
    panel = open_panel(spark, data)
    enriched_df = observations.attach_descriptions(panel.observations, panel.code_texts)
    return enriched_df.select(
        *OBSERVATION_KEY, "code_group", "signature", "description", "description_suffix"
    )


def derive_measures(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Compute prices, sales, value, stock and purchases for every scan and audit record."""
    measures_df = measures.derive_measures(open_panel(spark, data).observations)
    return cast_decimals_to_double(
        measures_df.select(*OBSERVATION_KEY, "record_type", *measures.MEASURES)
    )


def summarize_markets(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return the market ids and labels for each store and period."""
    panel = open_panel(spark, data)
    return stores.summarize_markets(panel.store_markets, panel.markets)


def summarize_samples(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return the markets, samples and expansion weight for each store and period."""
    panel = open_panel(spark, data)
    market_summary = stores.summarize_markets(panel.store_markets, panel.markets)
    return cast_decimals_to_double(
        stores.summarize_samples(market_summary, panel.store_samples)
    )


def store_market_history(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return the period ranges during which each store belonged to each market."""
    panel = open_panel(spark, data)
    return stores.market_history(panel.store_markets, panel.periods)


def enrich_observations(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Enrich the full panel with period, market, sample, product, factor and benchmark details."""
    panel = open_panel(spark, data)
    records = stores.with_store(
        panel.observations.filter(IS_SCAN_OR_AUDIT), panel.stores
    )
    enriched_df = enrichment.enrich_observations(
        records, enrichment.prepare_lookups(panel)
    )
    store_cols = ["period_label", "store_group", "markets", "samples", "sample_weight"]
    reference_cols = ["factors", "mean_price", "min_mean_price", "max_mean_price"]
    return cast_decimals_to_double(
        enriched_df.select(
            *OBSERVATION_KEY,
            *store_cols,
            *items.ITEM_DETAILS,
            *REPORT_ATTRIBUTES,
            *reference_cols,
        )
    )


def expand_measures(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Project each record's sales and value to the total market using its store's weight."""
    expanded_df = facts.expanded_records(open_panel(spark, data))
    return cast_decimals_to_double(
        expanded_df.select(
            *OBSERVATION_KEY,
            "fact_sales",
            "value",
            "weight",
            "expanded_sales",
            "expanded_value",
        )
    )


def store_item_prices(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Return one price per store, item and period, aggregated over all of the item's codes and pack sizes."""
    prices = facts.store_item_prices(open_panel(spark, data))
    return cast_decimals_to_double(
        prices.select(
            *STORE_PERIOD_KEY, "item_id", "records", "fact_sales", "value", "price"
        )
    )
