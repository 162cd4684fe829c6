"""Build the price report: store prices and their benchmarks for selected items, channels and periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope import standard
from shelfscope.operators.calendar import get_latest_period_ids
from shelfscope.operators.enrichment import (
    Lookups,
    enrich_observations,
    prepare_lookups,
)
from shelfscope.operators.measures import derive_measures, expand_measures, with_weight
from shelfscope.operators.observations import attach_descriptions, extract_observations
from shelfscope.operators.selection import (
    collect_tags,
    select_by_keys,
    select_by_tags,
    get_tag_node_ids,
)
from shelfscope.sinks.reports import Edition, ReportFolder, in_data_layout
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import MONTHLY, PERIODICITIES, WEEKLY


@dataclass(frozen=True)
class ReportScope:
    """Channel and period filters for a report. Items are selected separately.

    The report covers the latest ``periods_back`` calendar periods up to ``period_to``.
    """

    channels: Sequence[str]
    periodicity: str
    period_to: int
    periods_back: int

    def __post_init__(self) -> None:
        if isinstance(self.channels, str):
            raise ValueError(f"channels must be a list such as [{self.channels!r}]")
        if self.periodicity not in PERIODICITIES:
            raise ValueError(
                f"periodicity must be one of {PERIODICITIES}, not {self.periodicity!r}"
            )
        if self.periods_back < 1:
            raise ValueError(
                f"periods_back must be at least 1, not {self.periods_back}"
            )

    def period_ids(self, panel: Panel) -> list[int]:
        """Return the report's period IDs from the panel's calendar, newest first."""
        calendar = panel.for_periodicity(self.periodicity).periods
        return get_latest_period_ids(
            calendar, self.periodicity, self.period_to, self.periods_back
        )

    def narrow(
        self,
        panel: Panel,
        selection: DataFrame,
        period_ids: Sequence[int] | None = None,
    ) -> Panel:
        """Filter the panel to the data the report needs, for all its periods or only ``period_ids``."""
        period_panel = panel.during(
            self.periodicity,
            self.period_ids(panel) if period_ids is None else period_ids,
        )
        return (
            period_panel.for_channels(self.channels)
            .for_items(selection)
            .for_report_details()
        )


STANDARD_WEEKLY = ReportScope(
    standard.CHANNELS, WEEKLY, standard.LAST_WEEK, standard.WEEKS_BACK
)
STANDARD_MONTHLY = ReportScope(
    standard.CHANNELS, MONTHLY, standard.LAST_MONTH, standard.MONTHS_BACK
)


def select_items_by_tags(
    panel: Panel, tags: Sequence[str], hierarchy_ids: Sequence[int]
) -> DataFrame:
    """Select all items under ``tags``, decoding the tags with the site's alphabet.

    The node filter is pushed down to database sources.
    """
    nodes = panel.for_nodes(
        hierarchy_ids, get_tag_node_ids(panel.spark, tags, panel.site.alphabet)
    ).hierarchy_nodes
    return select_by_tags(nodes, tags, hierarchy_ids, panel.site.alphabet)


def extract_report_observations(
    panel: Panel,
    selection: DataFrame,
    scope: ReportScope,
    period_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the report's input observations, joined with their store columns."""
    snapshot = scope.narrow(panel, selection, period_ids).pinned()
    return extract_observations(
        snapshot.observations,
        snapshot.stores,
        snapshot.periods,
        selection,
        scope.channels,
    )


def build_report_lookups(
    panel: Panel,
    selection: DataFrame,
    scope: ReportScope,
    period_ids: Sequence[int] | None = None,
) -> Lookups:
    """Build the report's lookup tables, adding the ``tags`` that selected each item to the item lookup."""
    lookups = prepare_lookups(scope.narrow(panel, selection, period_ids), selection)
    return lookups._replace(
        items=lookups.items.join(collect_tags(selection), "item_id")
    )


def build_report_rows(
    observations: DataFrame, code_texts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add descriptions, lookup columns and measures to observations that already have store columns."""
    return with_report_measures(
        enrich_observations(attach_descriptions(observations, code_texts), lookups)
    )


def with_report_measures(enriched_df: DataFrame) -> DataFrame:
    """Add prices, base and expanded measures, and an empty ``comments`` column to enriched rows."""
    return expand_measures(with_weight(derive_measures(enriched_df))).withColumn(
        "comments", F.lit("")
    )


def price_report(
    panel: Panel,
    selection: DataFrame,
    scope: ReportScope,
    period_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build the report data in a single scan of the observations.

    ``period_ids`` limits the result to a subset of the scope's periods. Periods are independent, so
    partial results can be unioned into the full report. The input is pinned to a snapshot, so
    deliveries that arrive after this call are excluded entirely.
    """
    period_ids = scope.period_ids(panel) if period_ids is None else period_ids
    snapshot = scope.narrow(panel, selection, period_ids).pinned()
    observations = extract_report_observations(snapshot, selection, scope, period_ids)
    lookups = build_report_lookups(snapshot, selection, scope, period_ids)
    return in_data_layout(build_report_rows(observations, snapshot.code_texts, lookups))


def store_report(
    panel: Panel, selection: DataFrame, scope: ReportScope, destination: ReportFolder
) -> Edition:
    """Write the report's selection and data, replacing any existing report at the destination.

    The data is built from the persisted selection, so the selection is evaluated only once and its
    size is known when Spark plans the joins.
    """
    with destination.new_edition() as edition:
        edition.write("selection", selection)
        edition.write("data", price_report(panel, edition.read("selection"), scope))
    return edition


def run_tag_report(
    panel: Panel,
    scope: ReportScope,
    tags: Sequence[str],
    hierarchy_ids: Sequence[int],
    destination: ReportFolder,
) -> Edition:
    """Build and write the report for all items under ``tags`` in the given hierarchies."""
    return store_report(
        panel, select_items_by_tags(panel, tags, hierarchy_ids), scope, destination
    )


def run_item_report(
    panel: Panel,
    scope: ReportScope,
    item_ids: Sequence[int] | DataFrame,
    destination: ReportFolder,
) -> Edition:
    """Build and write the report for the given items. No hierarchy source is read or required."""
    return store_report(
        panel.for_items(item_ids),
        select_by_keys(panel.spark, item_ids),
        scope,
        destination,
    )
