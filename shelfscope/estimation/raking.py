"""Rake the weights of reporting stores to compensate for non-reporting stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.operators.facts import with_period_weight
from shelfscope.scaling.joins import look_up
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT, PERIOD_KEY, STORE_PERIOD_KEY
from shelfscope.workspace import materialize

_MARGIN_COLUMNS = ["channel", "area"]
_CELL_KEYS = [*PERIOD_KEY, *_MARGIN_COLUMNS]


def rake_store_weights(panel: Panel, iterations: int = 10) -> DataFrame:
    """Rake each period's weights to the default weight totals by channel and area (iterative proportional fitting).

    All stores in a (channel, area) cell share a scaling factor, so the iterations run on one row per
    cell and the result is joined back to the stores once, at the end.
    """
    sampling_frame = panel.stores.filter(
        f"{all_not_null_sql(*_MARGIN_COLUMNS)} AND default_weight > 0"
    )
    reported_periods = panel.observations.filter(
        f"{IS_SCAN_OR_AUDIT} AND period_id IS NOT NULL"
    ).select(*STORE_PERIOD_KEY)
    store_weights = materialize(
        with_period_weight(
            reported_periods.distinct().join(sampling_frame, "store_id"), panel
        )
        .filter("weight > 0")
        .select(*_CELL_KEYS, "store_id", "weight")
    )

    cells = store_weights.groupBy(*_CELL_KEYS).agg(
        *named_exprs(start="double(sum(weight))", raked="double(sum(weight))")
    )
    for margin in _MARGIN_COLUMNS:
        targets = sampling_frame.groupBy(margin).agg(
            *named_exprs(**{f"{margin}_target": "double(sum(default_weight))"})
        )
        cells = cells.join(targets, margin)
    cells = cells.repartition(*PERIOD_KEY)
    for margin in _MARGIN_COLUMNS * iterations:
        share_expr = (
            f"raked / sum(raked) OVER (PARTITION BY periodicity, period_id, {margin})"
        )
        cells = cells.selectExpr(
            "* EXCEPT (raked)", f"{share_expr} * {margin}_target AS raked"
        )

    return look_up(store_weights, cells, _CELL_KEYS).selectExpr(
        *STORE_PERIOD_KEY,
        "double(weight) AS start_weight",
        "double(weight) / start * raked AS raked_weight",
    )
