"""Time series analysis of prices per store and item.

Every window function here runs over one row per period, so partition size is bounded by the
calendar regardless of how many records a store or item has.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, computed_once, named_exprs
from shelfscope.operators.benchmarks import max_benchmarks, join_benchmarks
from shelfscope.operators.calendar import (
    adjacent_period_value,
    with_period_number,
    with_run_id,
)
from shelfscope.operators.measures import derive_measures
from shelfscope.scaling.shares import in_shares
from shelfscope.vocabulary import IS_SCAN, IS_WEEKLY, SERIES_KEY, STORE_PERIOD_KEY

_RUN_BOUNDS = {"first_period": "min(period_id)", "last_period": "max(period_id)"}


def price_jumps(
    prices: DataFrame, periods: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return prices that at least doubled or halved since the previous period.

    ``reverted`` flags a spike: the next price is back within 10% of the previous one. It is null
    if the next period has no price. ``tasks``, if given, sets the parallelism of the window stage.
    """
    adjacent_prices = {
        "previous_price": adjacent_period_value("price", SERIES_KEY, -1),
        "next_price": adjacent_period_value("price", SERIES_KEY, 1),
    }
    return (
        with_period_number(prices, periods)
        .transform(in_shares, SERIES_KEY, tasks)
        .withColumns(adjacent_prices)
        .filter("price >= 2 * previous_price OR previous_price >= 2 * price")
        .selectExpr(
            *STORE_PERIOD_KEY,
            "item_id",
            "previous_price",
            "price",
            "next_price",
            "10 * abs(next_price - previous_price) <= previous_price AS reverted",
        )
    )


def price_spells(
    prices: DataFrame, periods: DataFrame, min_periods: int = 6
) -> DataFrame:
    """Return runs of at least ``min_periods`` consecutive periods with exactly the same price."""
    return (
        with_run_id(with_period_number(prices, periods), [*SERIES_KEY, "price"])
        .groupBy(*SERIES_KEY, "price", "run")
        .agg(
            *named_exprs(
                **_RUN_BOUNDS, period_count="count(*)", fact_sales="sum(fact_sales)"
            )
        )
        .filter(f"period_count >= {min_periods}")
        .select(*SERIES_KEY, *_RUN_BOUNDS, "period_count", "price", "fact_sales")
    )


def promotion_episodes(observations: DataFrame, periods: DataFrame) -> DataFrame:
    """Return runs of consecutive weeks in which a store scanned an item at 10% or more below its regular price.

    ``uplift`` is the ratio of the run's average weekly sales to the baseline: the item's average
    sales in that store during non-promoted weeks.
    """
    scans = derive_measures(
        observations.filter(
            f"{IS_WEEKLY} AND {IS_SCAN} AND {all_not_null_sql(*SERIES_KEY)}"
        )
    )
    weekly_df = (
        computed_once(scans, "raw_price")
        .filter("fact_sales > 0 AND raw_price > 0")
        .groupBy(*SERIES_KEY, "period_id")
        .agg(
            *named_exprs(
                fact_sales="sum(fact_sales)",
                promoted="bool_or(raw_price <= 0.9 * regular_price) <=> true",
            )
        )
    )
    baseline_sales = F.expr("avg(IF(promoted, NULL, double(fact_sales)))").over(
        Window.partitionBy(*SERIES_KEY)
    )
    promoted_df = (
        with_period_number(weekly_df, periods)
        .withColumn("ordinary_sales", baseline_sales)
        .filter("promoted")
    )
    return (
        with_run_id(promoted_df, SERIES_KEY)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            *named_exprs(
                **_RUN_BOUNDS,
                weeks="count(*)",
                fact_sales="sum(fact_sales)",
                uplift="double(sum(fact_sales)) / count(*) / max(ordinary_sales)",
            )
        )
        .drop("periodicity", "run")
    )


def price_grid(
    prices: DataFrame,
    price_benchmarks: DataFrame,
    period_ids: Sequence[int],
    width: int,
) -> DataFrame:
    """Pivot prices to one row per store and item, with a column per period, and join the benchmark.

    ``prices`` must have a single periodicity. Columns ``price_1`` to ``price_<width>`` follow the
    order of ``period_ids``; any remaining columns are null.
    """
    pivot_exprs = {
        f"price_{position}": f"max(IF(period_id = {period_id}, price, NULL))"
        for position, period_id in zip_longest(
            range(1, width + 1), period_ids[:width], fillvalue="NULL"
        )
    }
    pivoted_df = (
        prices.filter(F.col("period_id").isin(list(period_ids[:width])))
        .groupBy("store_id", "item_id", "store_group")
        .agg(*named_exprs(**pivot_exprs))
    )
    return join_benchmarks(pivoted_df, max_benchmarks(price_benchmarks), "left").drop(
        "store_group"
    )
