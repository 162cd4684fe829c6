"""Impute sales for periods in which a store delivered no data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.scaling.joins import look_up
from shelfscope.vocabulary import ITEM_PERIOD_KEY, SERIES_KEY, STORE_PERIOD_KEY
from shelfscope.workspace import materialize

_AMOUNT_COLUMNS = ["fact_sales", "value"]
_STORE_KEYS = ["periodicity", "store_id"]
_ITEM_KEYS = ["periodicity", "item_id"]
_PERIOD_PAIR_KEYS = [*ITEM_PERIOD_KEY, "source_period"]


def estimate_missing_deliveries(gaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Impute item sales for each store and period in ``gaps`` from the store's last prior period with sales.

    Each item is scaled by its growth ratio in the *donor* stores, those that sold it in both periods. With no
    donors, its amounts are carried forward unchanged. Ratios are computed once per item and (source, missing)
    period pair, regardless of how many stores need them.
    """
    sales = materialize(prices.select(*SERIES_KEY, "period_id", *_AMOUNT_COLUMNS))
    source_sales = sales.withColumnsRenamed(
        {
            "period_id": "source_period",
            **{name: f"source_{name}" for name in _AMOUNT_COLUMNS},
        }
    )
    store_periods = (
        sales.select(*STORE_PERIOD_KEY)
        .distinct()
        .groupBy(*_STORE_KEYS)
        .agg(*named_exprs(sold_in="collect_set(period_id)"))
    )
    source_periods = gaps.join(store_periods, _STORE_KEYS).selectExpr(
        *STORE_PERIOD_KEY,
        "array_max(filter(sold_in, period -> period < period_id)) AS source_period",
    )
    rows_to_impute = materialize(
        source_periods.join(source_sales, [*_STORE_KEYS, "source_period"])
    )

    ratio_exprs = {
        f"{name}_change": f"double(sum({name})) / double(sum(source_{name}))"
        for name in _AMOUNT_COLUMNS
    }
    period_pairs = rows_to_impute.select(*_PERIOD_PAIR_KEYS).distinct()
    trends = (
        _find_donor_stores(sales, period_pairs)
        .groupBy(*_PERIOD_PAIR_KEYS)
        .agg(*named_exprs(donor_stores="count(*)", **ratio_exprs))
    )
    estimate_exprs = {
        name: f"double(source_{name}) * coalesce({name}_change, 1)"
        for name in _AMOUNT_COLUMNS
    }
    donor_count = F.expr("coalesce(donor_stores, 0) AS donor_stores")
    return look_up(rows_to_impute, trends, _PERIOD_PAIR_KEYS, "left").select(
        *STORE_PERIOD_KEY,
        "item_id",
        "source_period",
        donor_count,
        *named_exprs(**estimate_exprs),
    )


def _find_donor_stores(sales: DataFrame, period_pairs: DataFrame) -> DataFrame:
    """Return one row per item, period pair and store that sold the item in both periods, with both periods' amounts.

    Each store-item history is joined to all of the item's period pairs in a single row, so the exploded pairs are
    never shuffled. The size of both collections is bounded by the number of periods.
    """
    targets_by_item = (
        period_pairs.groupBy(*_ITEM_KEYS, "source_period")
        .agg(*named_exprs(targets="collect_list(period_id)"))
        .groupBy(*_ITEM_KEYS)
        .agg(
            *named_exprs(
                targets="map_from_entries(collect_list(struct(source_period, targets)))"
            )
        )
    )
    histories = (
        sales.filter("store_id IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_exprs(
                history=f"collect_list(struct(period_id, {', '.join(_AMOUNT_COLUMNS)}))"
            )
        )
    )
    amount_exprs = {name: f"later.{name}" for name in _AMOUNT_COLUMNS} | {
        f"source_{name}": f"earlier.{name}" for name in _AMOUNT_COLUMNS
    }
    return (
        look_up(histories, targets_by_item.hint("merge"), _ITEM_KEYS)
        .withColumn("earlier", F.explode("history"))
        .withColumn("period_id", F.expr("explode(targets[earlier.period_id])"))
        .withColumn("later", F.explode("history"))
        .filter("later.period_id = period_id")
        .select(
            *ITEM_PERIOD_KEY,
            *named_exprs(source_period="earlier.period_id", **amount_exprs),
        )
    )
