"""Panel-wide fact views used as inputs to analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import QUANTITY_TYPE, VALUE_TYPE, unit_price
from shelfscope.operators.calendar import in_listed_periods
from shelfscope.operators.measures import derive_measures, expand_measures, with_weight
from shelfscope.operators.stores import sample_weights, with_store
from shelfscope.scaling.joins import look_up
from shelfscope.scaling.shares import in_shares, estimate_num_tasks
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import STORE_PERIOD_KEY


def measured_records(panel: Panel) -> DataFrame:
    """Return all scan and audit records of known stores, with derived measures and store columns."""
    return with_store(derive_measures(panel.observations), panel.stores)


def with_period_weight(df: DataFrame, panel: Panel) -> DataFrame:
    """Add the store's ``weight`` for each row's period. ``df`` must already have the store columns."""
    weights = sample_weights(panel.store_samples, panel.store_markets, panel.markets)
    return with_weight(look_up(df, weights, STORE_PERIOD_KEY, "left"))


def expanded_records(panel: Panel) -> DataFrame:
    """Return :func:`measured_records` with ``weight``, ``expanded_sales`` and ``expanded_value``."""
    return expand_measures(with_period_weight(measured_records(panel), panel))


def store_item_prices(panel: Panel, dealt: bool = True) -> DataFrame:
    """Return one positive ``price`` per listed period, known store and item, with the store columns.

    The price is total ``value`` divided by total ``fact_sales`` over the item's ``records`` with positive
    sales, regardless of code or pack size. Prices below half a cent are excluded.

    Most prices come from a single record, so records are repartitioned into fixed-size tasks before aggregation.
    Pass ``dealt=False`` to leave partitioning to Spark.
    """
    observations = panel.observations
    num_tasks = estimate_num_tasks(observations) if dealt else None
    sales = derive_measures(observations).filter(
        "fact_sales > 0 AND value > 0 AND item_id IS NOT NULL"
    )
    totals = (
        in_listed_periods(sales, panel.periods)
        .transform(in_shares, [*STORE_PERIOD_KEY, "item_id"], num_tasks)
        .groupBy(*STORE_PERIOD_KEY, "item_id")
        .agg(
            *named_exprs(
                records="count(*)",
                fact_sales=f"CAST(sum(fact_sales) AS {QUANTITY_TYPE})",
                value=f"CAST(sum(value) AS {VALUE_TYPE})",
            )
        )
    )
    prices = totals.filter("value * 200 >= fact_sales").withColumn(
        "price", unit_price("value", "fact_sales")
    )
    return with_store(prices, panel.stores)
