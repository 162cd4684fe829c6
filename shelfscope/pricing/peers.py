"""Compare prices across stores and retailers for the same item and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import computed_once, named_exprs
from shelfscope.functions.money import QUANTITY_TYPE, VALUE_TYPE
from shelfscope.scaling.joins import look_up
from shelfscope.scaling.medians import histogram, with_median
from shelfscope.scaling.shares import in_shares
from shelfscope.vocabulary import ITEM_PERIOD_KEY, PERIOD_KEY, STORE_PERIOD_KEY


def peer_price_outliers(
    prices: DataFrame,
    min_stores: int = 5,
    mad_threshold: int = 5,
    tasks: int | None = None,
) -> DataFrame:
    """Return outlier store prices for items priced by at least ``min_stores`` stores in a period.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) and more than 20% from the median.

    ``tasks``, if given, sets the parallelism of the median stage. An item has one price per store and period,
    and pre-aggregating equal prices would add a second shuffle, so the histogram is built after repartitioning.
    """
    price_counts = histogram(
        in_shares(prices, ITEM_PERIOD_KEY, tasks), ITEM_PERIOD_KEY, "price"
    )
    window = Window.partitionBy(*ITEM_PERIOD_KEY)
    abs_deviations = (
        with_median(price_counts, ITEM_PERIOD_KEY, "price", "median_price")
        .withColumn("gap", F.expr("abs(price - median_price)"))
        .withColumns(
            {
                "store_count": F.sum("frequency").over(window),
                "widest_gap": F.max("gap").over(window),
            }
        )
        .filter(f"store_count >= {min_stores} AND widest_gap > 0.2 * median_price")
    )
    outliers = with_median(
        abs_deviations, ITEM_PERIOD_KEY, "gap", "median_deviation"
    ).filter(f"gap > greatest({mad_threshold} * median_deviation, 0.2 * median_price)")
    return (
        computed_once(prices, "price")
        .transform(look_up, outliers, [*ITEM_PERIOD_KEY, "price"])
        .select(
            *STORE_PERIOD_KEY,
            "item_id",
            "price",
            "median_price",
            "median_deviation",
            "store_count",
        )
    )


def retailer_price_index(prices: DataFrame) -> DataFrame:
    """Compute each retailer's price index per period, where 100 is the same basket at competitor prices."""
    sums = {
        "value": f"CAST(sum(value) AS {VALUE_TYPE})",
        "fact_sales": f"CAST(sum(fact_sales) AS {QUANTITY_TYPE})",
    }
    retailer_totals = (
        prices.filter("retailer IS NOT NULL")
        .groupBy(*ITEM_PERIOD_KEY, "retailer")
        .agg(*named_exprs(**sums))
    )
    item_totals = (
        retailer_totals.groupBy(*ITEM_PERIOD_KEY)
        .agg(
            *named_exprs(
                retailers="count(*)",
                trade_value=sums["value"],
                trade_sales=sums["fact_sales"],
            )
        )
        .filter("retailers > 1")
    )
    competitor_price_sql = (
        "double(trade_value - value) / double(trade_sales - fact_sales)"
    )
    return (
        look_up(retailer_totals, item_totals, ITEM_PERIOD_KEY)
        .groupBy(*PERIOD_KEY, "retailer")
        .agg(
            *named_exprs(
                item_count="count(*)",
                value="sum(value)",
                price_index=f"100 * double(sum(value)) / sum(double(fact_sales) * {competitor_price_sql})",
            )
        )
    )
