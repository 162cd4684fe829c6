"""Period-over-period price and value trends by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import VALUE_TYPE
from shelfscope.operators.calendar import (
    adjacent_period_value,
    number_periods,
    with_period_number,
)
from shelfscope.operators.items import with_category
from shelfscope.vocabulary import PERIOD_KEY, SERIES_KEY


def chained_price_index(
    prices: DataFrame, periods: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute a chained price index for each module, with a base of 100.

    A period's ``price_link`` is the geometric mean of the price ratios of matched store-item pairs.
    Changes beyond a factor of three are treated as data errors and excluded.
    """
    lagged_df = with_period_number(
        with_category(prices, products, "module_id"), periods
    ).withColumn("old_price", adjacent_period_value("price", SERIES_KEY, -1))
    is_plausible = "price <= 3 * old_price AND old_price <= 3 * price"
    cumulative_window = Window.partitionBy("periodicity", "module_id").orderBy(
        "period_id"
    )
    return (
        lagged_df.withColumn(
            "change",
            F.expr(f"IF({is_plausible}, ln(double(price) / double(old_price)), NULL)"),
        )
        .groupBy("periodicity", "module_id", "period_id")
        .agg(
            *named_exprs(
                matched_pairs="count(change)", log_link="coalesce(avg(change), 0)"
            )
        )
        .withColumns(
            {
                "price_link": F.exp("log_link"),
                "price_index": 100 * F.exp(F.sum("log_link").over(cumulative_window)),
            }
        )
        .drop("log_link")
    )


def value_change_breakdown(
    prices: DataFrame, periods: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each module's change in value into price, volume, gained listings and lost listings.

    Lost listings are not identified individually: their value is the residual of the previous
    period's value after subtracting continuing listings.
    """
    module_period_key = ["periodicity", "period_number", "module_id"]
    lagged_df = with_period_number(
        with_category(prices, products, "module_id"), periods
    ).withColumns(
        {
            f"old_{name}": adjacent_period_value(name, SERIES_KEY, -1)
            for name in ("price", "value")
        }
    )
    # Scale to millionths so that price times quantity fits in a decimal without rounding.
    agg_exprs = {
        "value": f"CAST(sum(value) AS {VALUE_TYPE})",
        "gained_value": f"CAST(sum(IF(old_price IS NULL, value, NULL)) AS {VALUE_TYPE})",
        "continued_value": f"CAST(sum(old_value) AS {VALUE_TYPE})",
        "price_millionths": "sum((price - old_price) * 1000000 * fact_sales)",
    }
    totals = lagged_df.groupBy(*module_period_key).agg(*named_exprs(**agg_exprs))
    current_and_previous = totals.selectExpr(
        "*", "explode(array(0, 1)) AS ahead"
    ).withColumn("period_number", F.expr("period_number + ahead"))
    comparison_df = current_and_previous.groupBy(*module_period_key).agg(
        *named_exprs(
            previous_value="coalesce(max(value) FILTER (WHERE ahead = 1), 0)",
            **{
                name: f"coalesce(max({name}) FILTER (WHERE ahead = 0), 0)"
                for name in agg_exprs
            },
        )
    )
    comparable_periods = (
        number_periods(periods)
        .filter("period_number > 1")
        .select(*PERIOD_KEY, "period_number")
    )
    return comparison_df.join(
        F.broadcast(comparable_periods), ["periodicity", "period_number"]
    ).selectExpr(
        *PERIOD_KEY,
        "module_id",
        "previous_value",
        "value",
        "double(price_millionths) / 1e6 AS price_effect",
        "double((value - gained_value - continued_value) * 1000000 - price_millionths) / 1e6 AS volume_effect",
        "gained_value",
        "previous_value - continued_value AS lost_value",
    )
