"""Price elasticity and store-level sales forecasts from weekly data.

Both models use a fixed effect per store-item pair. This reduces least squares to sums within each
series, which has at most one row per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import materialize

_LISTING_KEY = ["store_id", "item_id"]

# Log ratio of price to median price, or zero outside the plausible shelf-price range. Ratios near or
# beyond half or double indicate a changed pack size or conversion factor, not a promotion.
_LOG_PRICE_RATIO = "IF(double(price) * 100 / usual_cents BETWEEN 0.55 AND 1.8, ln(double(price) * 100 / usual_cents), 0)"

# Shrinkage strength: the price variation at which an item's own slope and its module's prior have equal weight.
_PRIOR_VARIATION = 1.0


def price_elasticity(weekly_prices: DataFrame, min_prices: int = 20) -> DataFrame:
    """Estimate each item's least-squares slope of log sales on log price, with store fixed effects.

    Prices below half or above twice the store's median for the item are excluded as data errors.
    """
    slope_sql = "try_divide(sum(covariation) FILTER (WHERE varies), sum(variation) FILTER (WHERE varies))"
    return (
        _with_median_price(weekly_prices)
        .filter("double(price * 100) BETWEEN usual_cents / 2 AND usual_cents * 2")
        .groupBy(*_LISTING_KEY)
        .agg(
            *named_exprs(prices="count(*)", varies="min(price) < max(price)"),
            *_regression_moments("ln(fact_sales)", "ln(price)"),
        )
        .groupBy("item_id")
        .agg(
            *named_exprs(
                price_count="sum(prices)", store_count="count(*)", slope=slope_sql
            )
        )
        .filter(f"price_count >= {min_prices} AND slope IS NOT NULL")
        .selectExpr(
            "item_id",
            "price_count",
            "store_count",
            "IF(abs(slope) < 1e-9, 0D, slope) AS elasticity",
        )
    )


def forecast_store_sales(
    weekly_prices: DataFrame, products: DataFrame, cutoff_period: int
) -> DataFrame:
    """Forecast sales for the weeks after ``cutoff_period``, using only their prices and history up to the cutoff.

    The model predicts spend and divides by price, because spend does not depend on the store's
    reporting unit. Predicted spend is the listing's baseline adjusted for promotions by the item's
    price response, which is shrunk towards its module's response when data is sparse.
    """
    history = _with_median_price(
        weekly_prices.filter(f"period_id <= {int(cutoff_period)}")
    )
    listing_stats = materialize(
        history.selectExpr("*", f"{_LOG_PRICE_RATIO} AS offer")
        .groupBy(*_LISTING_KEY, "usual_cents")
        .agg(
            *named_exprs(
                mean_spend="avg(ln(value))",
                mean_offer="avg(offer)",
                last_sales="max_by(fact_sales, period_id)",
            ),
            *_regression_moments("ln(value)", "offer"),
        )
    )
    return (
        weekly_prices.filter(f"period_id > {int(cutoff_period)}")
        .join(
            look_up(
                listing_stats,
                _fit_price_response_slopes(listing_stats, products),
                "item_id",
            ),
            _LISTING_KEY,
        )
        .selectExpr(
            "period_id",
            *_LISTING_KEY,
            "price",
            "fact_sales",
            "last_sales",
            f"exp(mean_spend + response * ({_LOG_PRICE_RATIO} - mean_offer)) / double(price) AS predicted_sales",
        )
    )


def _fit_price_response_slopes(
    listing_stats: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit each item's slope of log spend on the log price ratio, shrunk towards its module's slope."""
    item_moments = (
        listing_stats.groupBy("item_id")
        .agg(*named_exprs(covariation="sum(covariation)", variation="sum(variation)"))
        .join(products.select("item_id", "module_id"), "item_id", "left")
    )
    module_priors = item_moments.groupBy("module_id").agg(
        *named_exprs(prior=f"sum(covariation) / (sum(variation) + {_PRIOR_VARIATION})")
    )
    response_sql = f"(covariation + {_PRIOR_VARIATION} * coalesce(prior, 0)) / (variation + {_PRIOR_VARIATION})"
    return look_up(item_moments, module_priors, "module_id", "left").selectExpr(
        "item_id", f"{response_sql} AS response"
    )


def _with_median_price(weekly_prices: DataFrame) -> DataFrame:
    """Add ``usual_cents``, the listing's median price. Using cents keeps it exact as a double."""
    return weekly_prices.withColumn(
        "usual_cents",
        F.expr("median(double(price * 100))").over(Window.partitionBy(*_LISTING_KEY)),
    )


def _regression_moments(y_sql: str, x_sql: str) -> list[Column]:
    """Return the centred sums Sxy and Sxx, whose ratio is the least-squares slope of ``y_sql`` on ``x_sql``."""
    return named_exprs(
        covariation=f"regr_sxy({y_sql}, {x_sql})",
        variation=f"regr_sxx({y_sql}, {x_sql})",
    )
