"""Estimate store price levels, controlling for differences in assortment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscope.functions.columns import named_exprs
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import materialize, materialize_and_release

_ITEM_PERIOD_KEYS = ["period_id", "item_id"]
_STORE_KEYS = ["store_id"]


def estimate_store_price_levels(prices: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each store's ``price_level``, normalized to a geometric mean of 100.

    ``prices`` must have a single periodicity. Log price is modelled as a store fixed effect plus an
    item-period fixed effect, fitted by alternating least squares. Both sets of effects stay in DataFrames,
    so there is no limit on the number of stores or items. All iterations form one query plan, in which
    the rows are shuffled once by store and once by item.
    """
    log_prices = prices.selectExpr(
        *_ITEM_PERIOD_KEYS, *_STORE_KEYS, "ln(price) AS log_price"
    )
    multi_store_items = (
        log_prices.groupBy(*_ITEM_PERIOD_KEYS)
        .agg(*named_exprs(stores="count(*)"))
        .filter("stores > 1")
    )
    comparable_prices = materialize(
        look_up(log_prices, multi_store_items, _ITEM_PERIOD_KEYS, "left_semi")
    )

    store_effects = comparable_prices.groupBy(*_STORE_KEYS).agg(
        *named_exprs(effect="0D", price_count="count(*)")
    )
    for _ in range(iterations):
        item_period_effects = _refit_effects(
            comparable_prices, _ITEM_PERIOD_KEYS, store_effects, _STORE_KEYS
        )
        store_effects = _refit_effects(
            comparable_prices, _STORE_KEYS, item_period_effects, _ITEM_PERIOD_KEYS
        )
    store_effects = materialize_and_release(comparable_prices, store_effects)

    mean_effect = store_effects.selectExpr("avg(effect)").scalar()
    return store_effects.withColumn("centre", mean_effect).selectExpr(
        "store_id", "price_count", "100 * exp(effect - centre) AS price_level"
    )


def _refit_effects(
    log_prices: DataFrame,
    group_keys: Sequence[str],
    other_effects: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Estimate each group's effect as its mean residual after subtracting ``other_effects``."""
    return (
        look_up(log_prices, other_effects, join_keys)
        .groupBy(*group_keys)
        .agg(*named_exprs(effect="avg(log_price - effect)", price_count="count(*)"))
    )
