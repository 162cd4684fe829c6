"""A price report built incrementally as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.operators.enrichment import Lookups
from shelfscope.plans.report import (
    ReportScope,
    build_report_lookups,
    extract_report_observations,
    build_report_rows,
)
from shelfscope.sinks.reports import DATA_LAYOUT, in_data_layout, schema_of
from shelfscope.sources.panel import Panel
from shelfscope.streaming.job import StreamingJob
from shelfscope.workspace import materialize


class IncrementalReport(StreamingJob):
    """Appends the report rows for each observation, no matter how late it arrives.

    Each row depends on a single observation, so the stream is stateless. The selection and lookups are
    materialized once at construction rather than per batch. Lookups that grow with the panel use a
    sort-merge join, because a broadcast would collect them to the driver on every batch.
    """

    def __init__(
        self, panel: Panel, destination: str, selection: DataFrame, scope: ReportScope
    ) -> None:
        super().__init__(panel, destination)
        self._scope = scope
        self._period_ids = scope.period_ids(panel)
        self._selection = materialize(selection)
        periods, *large_lookups = build_report_lookups(
            panel, self._selection, scope, self._period_ids
        ).materialized()
        self._lookups = Lookups(
            periods, *(lookup.hint("merge") for lookup in large_lookups)
        )

    def read(self) -> DataFrame:
        """Return the report rows written so far."""
        return self.panel.spark.read.schema(schema_of(DATA_LAYOUT)).parquet(
            self.table_path
        )

    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        streaming_panel = self.panel.with_sources(observations=deliveries)
        observations = extract_report_observations(
            streaming_panel, self._selection, self._scope, self._period_ids
        )
        report_df = in_data_layout(
            build_report_rows(
                observations, self.panel.code_texts.hint("merge"), self._lookups
            )
        )
        return report_df.writeStream.format("parquet").option("path", self.table_path)
