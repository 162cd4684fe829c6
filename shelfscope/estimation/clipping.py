"""Outlier-robust benchmark prices, computed by iterative three-sigma clipping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfscope.functions.columns import named_exprs
from shelfscope.scaling.medians import histogram
from shelfscope.workspace import materialize

_ITEM_KEYS = ["periodicity", "item_id"]
_ITEM_WINDOW = "OVER (PARTITION BY periodicity, item_id)"

# Each price is expressed as an offset x from the item's minimum. Given n offsets with sum S and sum of squares Q,
# x is within three standard deviations if (nx - S)^2 <= 9(nQ - S^2). The check uses doubles where rounding cannot
# affect the result, and exact integer arithmetic near the boundary. The job fails if the exact check overflows.
_THREE_SIGMA_MARGIN = (
    "9 * (n * rough_squares - pow(total, 2)) - pow(n * double(x) - double(total), 2)"
)
_EXACT_BOUNDS_CHECK = """
    try_multiply(n * x - total, n * x - total)
    <= try_multiply(9, try_multiply(n, squares) - try_multiply(total, total))"""
_IS_WITHIN_BOUNDS = f"""
    IF(abs({_THREE_SIGMA_MARGIN}) > 1e-6 * n * rough_squares,
       {_THREE_SIGMA_MARGIN} > 0,
       coalesce(IF(rough_squares < 1e37, {_EXACT_BOUNDS_CHECK}, NULL),
                raise_error('prices of item ' || item_id || ' lie too far apart to be compared exactly')))"""


def compute_clipped_benchmarks(prices: DataFrame, passes_per_job: int = 7) -> DataFrame:
    """Return each item's mean price and price range after sigma clipping has converged.

    Clipping runs on each item's histogram, which has one row per price point regardless of the number
    of stores and periods. Several passes share one shuffle, and converged items are excluded from later
    jobs. ``rounds`` is the number of passes that removed at least one price.
    """
    active = histogram(prices, _ITEM_KEYS, "price").selectExpr(
        *_ITEM_KEYS,
        "CAST(price * 100 AS DECIMAL(26, 0)) AS cents",
        "frequency",
        "bigint(NULL) AS price_count",
        "bigint(NULL) AS kept_count",
        "0 AS rounds",
    )
    converged_dfs = []
    while not converged_dfs or not active.isEmpty():
        for _ in range(passes_per_job):
            active = _clip_outliers(active)
        state = materialize(active)
        converged_dfs.append(state.filter("settled"))
        active = state.filter("NOT settled")
    return (
        reduce(DataFrame.unionByName, converged_dfs)
        .groupBy(*_ITEM_KEYS, "price_count", "kept_count", "rounds")
        .agg(
            *named_exprs(
                mean_price="double(sum(cents * frequency)) / (100 * sum(frequency))",
                low_price="min(cents) * 0.01",
                high_price="max(cents) * 0.01",
            )
        )
    )


def _clip_outliers(price_histogram: DataFrame) -> DataFrame:
    """Run one clipping pass. An item has converged (``settled``) if the previous pass removed no prices."""
    return (
        price_histogram.selectExpr("*", f"cents - min(cents) {_ITEM_WINDOW} AS x")
        .selectExpr(
            "*",
            f"sum(frequency) {_ITEM_WINDOW} AS n",
            f"sum(x * frequency) {_ITEM_WINDOW} AS total",
            f"try_sum(try_multiply(x, x * frequency)) {_ITEM_WINDOW} AS squares",
            f"sum(pow(x, 2) * frequency) {_ITEM_WINDOW} AS rough_squares",
        )
        .filter(_IS_WITHIN_BOUNDS)
        .selectExpr(
            *_ITEM_KEYS,
            "cents",
            "frequency",
            "coalesce(price_count, n) AS price_count",
            "n AS kept_count",
            "rounds + IF(n < kept_count, 1, 0) AS rounds",
            "n <=> kept_count AS settled",
        )
    )
