"""Enrich observations with period, store and item attributes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfscope.operators.benchmarks import (
    benchmark_ranges,
    item_benchmarks,
    join_benchmarks,
)
from shelfscope.operators.calendar import in_listed_periods
from shelfscope.operators.items import list_factors, pivot_attributes
from shelfscope.operators.selection import filter_selected_items
from shelfscope.operators.stores import summarize_markets, summarize_samples
from shelfscope.scaling.joins import look_up
from shelfscope.session import map_concurrently
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import STORE_PERIOD_KEY
from shelfscope.workspace import materialize


class Lookups(NamedTuple):
    """Lookup tables for a report, one per join key so that observations are joined on each key only once."""

    periods: DataFrame
    store_periods: DataFrame
    items: DataFrame
    benchmarks: DataFrame

    def materialized(self) -> Lookups:
        """Return the lookups materialized, for reuse across many batches of observations."""
        return Lookups(*map_concurrently(self.periods.sparkSession, materialize, self))


def prepare_lookups(panel: Panel, selection: DataFrame | None = None) -> Lookups:
    """Build the lookup tables for a panel. If given, ``selection`` filters the item tables before aggregation."""

    def apply_selection(df: DataFrame) -> DataFrame:
        return df if selection is None else filter_selected_items(df, selection)

    factors = list_factors(apply_selection(panel.cross_codes))
    return Lookups(
        periods=panel.periods,
        store_periods=summarize_samples(
            summarize_markets(panel.store_markets, panel.markets), panel.store_samples
        ),
        items=pivot_attributes(
            apply_selection(panel.products), panel.site.attributes
        ).join(factors, "item_id", "left"),
        benchmarks=benchmark_ranges(
            apply_selection(item_benchmarks(panel.price_benchmarks))
        ),
    )


def enrich_observations(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Join the lookup tables to observations that already have their store columns.

    Rows with an unlisted period or a non-reportable item are dropped. A row is repeated for each
    benchmark of its item and store group; other lookup columns are null where there is no match.
    """
    return (
        look_up(observations, lookups.store_periods, STORE_PERIOD_KEY, "left")
        .transform(look_up, lookups.items, "item_id")
        .transform(join_benchmarks, lookups.benchmarks, "left", by_item=True)
        .transform(in_listed_periods, lookups.periods, "period_label")
    )
