"""Report storage partitioned by period, supporting resumable runs and incremental refreshes."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import sum_money
from shelfscope.operators.items import pivot_attributes
from shelfscope.operators.selection import SELECTION_COLUMNS, filter_selected_items
from shelfscope.plans.report import (
    ReportScope,
    price_report,
    extract_report_observations,
)
from shelfscope.sinks.versioned import VersionedTable
from shelfscope.sources.panel import Panel


class ParameterMismatch(ValueError):
    """Raised when the report at the destination was started with different parameters."""


class StoredReport:
    """The versioned ``selection`` and ``data`` tables of a report."""

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self._spark = spark
        self._selections = VersionedTable(spark, f"{destination}/selection")
        self.data = VersionedTable(
            spark, f"{destination}/data", partition_by="period_id"
        )

    @property
    def selection(self) -> VersionedTable:
        """The selection version used to build the data. A newer one takes effect only once its data is committed."""
        return VersionedTable(
            self._spark,
            self._selections.path,
            version=self.data.notes.get("selection_version"),
        )

    def resume(
        self,
        panel: Panel,
        selection: DataFrame,
        scope: ReportScope,
        periods_per_batch: int = 8,
        stop_after: int | None = None,
    ) -> DataFrame:
        """Write the pending periods, newest first, and return a progress summary.

        Each batch commits its periods atomically with the checkpoint, so an interruption loses at
        most one batch and uncommitted files are never read as data. ``stop_after`` limits the number
        of periods processed in this run. The result has one row per report period, with the run
        number (``completed_in``), ``data_rows`` and ``expanded_value``.
        """
        panel = panel.for_periodicity(scope.periodicity).pinned()
        period_ids = scope.period_ids(panel)
        period_params = {
            "period_to": scope.period_to,
            "periods_back": scope.periods_back,
            "period_ids": period_ids,
        }
        parameters = {**_content_parameters(panel, selection, scope), **period_params}
        if not self._selections.exists:
            self._selections.write(selection, notes=parameters)
        changed_params = [
            name
            for name, value in parameters.items()
            if self._selections.notes.get(name) != value
        ]
        if changed_params:
            raise ParameterMismatch(
                f"{self.data.path} was started with different {', '.join(changed_params)}"
            )

        checkpoint = _restore_period_keys(self.data.notes.get("completed_in", {}))
        run_number = max(checkpoint.values(), default=0) + 1
        pending_ids = [
            period_id for period_id in period_ids if period_id not in checkpoint
        ]
        for batch in batched(pending_ids[:stop_after], periods_per_batch):
            checkpoint |= dict.fromkeys(batch, run_number)
            df = price_report(panel, self.selection.read(), scope, batch)
            self.data.write(df, notes={"completed_in": checkpoint})

        run_by_period = {
            period_id: checkpoint.get(period_id) for period_id in period_ids
        }
        return self._with_totals(
            self._period_table(run_by_period, "completed_in", pa.int32())
        )

    def roll_forward(
        self, panel: Panel, selection: DataFrame, scope: ReportScope
    ) -> DataFrame:
        """Incrementally refresh the report to ``scope`` in one atomic commit and return a change summary.

        New periods are added, periods outside the window are dropped, and periods with late-arriving
        deliveries are restated. Other partitions are not rewritten. Changing the selection or the
        channels triggers a full refresh; the first call writes the whole report.
        """
        panel = panel.for_periodicity(scope.periodicity).pinned()
        parameters = _content_parameters(panel, selection, scope)
        if self._selections.notes != parameters:
            self._selections.write(selection, notes=parameters)
        selection = self._selections.read()

        stored_watermarks = _restore_period_keys(self.data.notes.get("deliveries", {}))
        watermarks = _get_delivery_watermarks(panel, selection, scope)
        params_match = self.data.notes.get("parameters") == parameters
        actions = dict.fromkeys(stored_watermarks, "dropped")
        for period_id, watermark in watermarks.items():
            unchanged = params_match and stored_watermarks.get(period_id) == watermark
            actions[period_id] = (
                "kept"
                if unchanged
                else "restated" if period_id in stored_watermarks else "added"
            )

        before_df = self._with_totals(
            self._period_table(actions, "action", pa.string())
        )
        stale_ids = [
            period_id for period_id, action in actions.items() if action != "kept"
        ]
        if stale_ids or not params_match:
            df = price_report(
                panel,
                selection,
                scope,
                [period_id for period_id in stale_ids if period_id in watermarks],
            )
            metadata = {
                "parameters": parameters,
                "deliveries": watermarks,
                "selection_version": self._selections.version,
            }
            self.data.write(df, clear=stale_ids, notes=metadata)
        after_df = self._with_totals(
            before_df.selectExpr("period_id", "action", "data_rows AS rows_before")
        )
        return after_df.withColumnRenamed("data_rows", "rows_after")

    def _period_table(
        self, values: Mapping[int, Any], col_name: str, dtype: pa.DataType
    ) -> DataFrame:
        columns = {
            "period_id": pa.array(values.keys(), pa.int32()),
            col_name: pa.array(values.values(), dtype),
        }
        return self._spark.createDataFrame(pa.table(columns))

    def _with_totals(self, periods: DataFrame) -> DataFrame:
        """Add per-period ``data_rows`` and ``expanded_value`` totals from the current table version."""
        if not self.data.exists:
            return periods.selectExpr("*", "0L AS data_rows", "0D AS expanded_value")
        totals = (
            self.data.read()
            .groupBy("period_id")
            .agg(
                *named_exprs(
                    data_rows="count(*)", expanded_value=sum_money("expanded_value")
                )
            )
        )
        return periods.join(totals, "period_id", "left").fillna(
            0, ["data_rows", "expanded_value"]
        )


def _content_parameters(
    panel: Panel, selection: DataFrame, scope: ReportScope
) -> dict[str, Any]:
    """Return the parameters that determine a period's rows, identifying the selection by row count and checksum."""
    checksum_sql = (
        f"string(sum(CAST(xxhash64({', '.join(SELECTION_COLUMNS)}) AS DECIMAL(19, 0))))"
    )
    return {
        "channels": sorted(set(scope.channels)),
        "periodicity": scope.periodicity,
        "attributes": dict(panel.site.attributes),
        "selection": list(selection.selectExpr("count(*)", checksum_sql).first()),
    }


def _get_delivery_watermarks(
    panel: Panel, selection: DataFrame, scope: ReportScope
) -> dict[int, list[int]]:
    """Return the input observation count and latest load timestamp for each report period."""
    period_ids = scope.period_ids(panel)
    reportable_items = pivot_attributes(
        filter_selected_items(panel.products, selection), panel.site.attributes
    )
    watermarks = (
        extract_report_observations(panel, reportable_items, scope, period_ids)
        .groupBy("period_id")
        .agg(*named_exprs(mark="array(count(*), unix_micros(max(loaded_at)))"))
    )
    return {period_id: [] for period_id in period_ids} | dict(watermarks.collect())


def _restore_period_keys(json_mapping: Mapping[str, Any]) -> dict[int, Any]:
    """Convert the string keys of a mapping loaded from JSON back to integer period IDs."""
    return {int(period_id): value for period_id, value in json_mapping.items()}
