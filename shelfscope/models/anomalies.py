"""Unsupervised anomaly detection, with a generated comment for each flagged record.

The features are the deviations of a record's price, sales and conversion factor from their baselines. The
model estimates their covariance on inliers, so a low price with high sales is accepted as a promotion,
while the same price with normal sales is flagged.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.benchmarks import mean_log_benchmarks
from shelfscope.operators.calendar import in_listed_periods
from shelfscope.operators.facts import measured_records
from shelfscope.operators.items import registered_factors
from shelfscope.scaling.joins import look_up
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import IS_SCAN, OBSERVATION_KEY, SERIES_KEY
from shelfscope.workspace import materialize

# Maps each feature to its log-ratio SQL and a template for comments such as "price is 10.00 times the expected".
_GAP_FEATURES = {
    "history_gap": (
        "log_price - usual_price",
        "price is %.2f times this store''s usual",
    ),
    "peer_gap": ("log_price - peer_price", "price is %.2f times other stores''"),
    "benchmark_gap": (
        "log_price - coalesce(log_benchmark, peer_price)",
        "price is %.2f times the expected",
    ),
    "sales_gap": (
        "log_sales - usual_sales",
        "sales are %.2f times this store''s usual",
    ),
    "factor_gap": (
        "log_factor - usual_factor",
        "conversion factor is %.2f times this store''s usual",
    ),
}

# A store may sell an item under several codes, each with its own pack size and sales volume.
_HISTORY_KEY = [*SERIES_KEY, "pack"]

# Added to every feature's variance so that near-constant features tolerate deviations of a few percent.
_VARIANCE_FLOOR = 0.05**2


def price_anomaly_scores(panel: Panel, threshold: float = 6.0) -> DataFrame:
    """Compute an ``anomaly_score`` for every record with an item ID, a known store and a listed period.

    The score is the Mahalanobis distance of the record's gap features from the inlier distribution, in
    standard deviations. Records that score above ``threshold`` or lack a positive price are flagged as
    ``suspect``, with the reasons in ``comments``.
    """
    features_df = materialize(_with_gap_features(panel))
    # Fit twice: first excluding extreme outliers, then excluding the records flagged by the first fit.
    is_inlier = " AND ".join(f"abs({feature}) < ln(3)" for feature in _GAP_FEATURES)
    for _ in range(2):
        score_sql = _mahalanobis_distance_sql(features_df.filter(is_inlier))
        is_inlier = f"{score_sql} <= {float(threshold)}"

    reason_exprs = [
        "IF(fact_price > 0, NULL, 'no usable price')",
        *(
            f"IF(abs({feature}) > ln(1.5), format_string('{template}', exp({feature})), NULL)"
            for feature, (_, template) in _GAP_FEATURES.items()
        ),
        "IF(unregistered_factor, 'conversion factor is not registered for the item', NULL)",
    ]
    comments_sql = f"coalesce(nullif(concat_ws('; ', {', '.join(reason_exprs)}), ''), 'unusual mix of price and sales')"
    return (
        features_df.selectExpr("*", f"{score_sql} AS anomaly_score")
        .selectExpr(
            "*",
            f"anomaly_score > {float(threshold)} OR (fact_price > 0) IS NOT TRUE AS suspect",
        )
        .selectExpr(
            *OBSERVATION_KEY,
            "fact_price",
            "fact_sales",
            "conv_factor",
            "anomaly_score",
            "suspect",
            f"IF(suspect, {comments_sql}, '') AS comments",
        )
    )


def _with_gap_features(panel: Panel) -> DataFrame:
    """Return records with their gap features. Baselines are approximate medians from a bounded-size sketch."""
    log_values = (
        in_listed_periods(measured_records(panel), panel.periods)
        .filter("item_id IS NOT NULL")
        .selectExpr(
            *OBSERVATION_KEY,
            "conv_factor",
            "coalesce(code, '') AS pack",
            "double(fact_price) AS fact_price",
            "double(fact_sales) AS fact_sales",
            f"IF({IS_SCAN} AND conv_factor > 0, conv_factor, 1.0) AS applied_factor",
        )
        .select(
            "*",
            *named_exprs(
                log_price="ln(fact_price)",
                log_sales="ln(fact_sales)",
                log_factor="ln(applied_factor)",
            ),
        )
    )
    median_exprs = {
        f"usual_{name}": f"percentile_approx(log_{name}, 0.5, 100)"
        for name in ("price", "sales", "factor")
    }
    series_baselines = materialize(
        log_values.groupBy(*_HISTORY_KEY).agg(*named_exprs(**median_exprs))
    )
    item_baselines = (
        series_baselines.groupBy("item_id")
        .agg(*named_exprs(peer_price="percentile_approx(usual_price, 0.5, 100)"))
        .join(mean_log_benchmarks(panel.price_benchmarks), "item_id", "left")
        .join(registered_factors(panel.cross_codes), "item_id", "left")
    )
    return look_up(
        log_values, look_up(series_baselines, item_baselines, "item_id"), _HISTORY_KEY
    ).selectExpr(
        *OBSERVATION_KEY,
        "fact_price",
        "fact_sales",
        "double(conv_factor) AS conv_factor",
        "applied_factor <> 1 AND array_contains(registered, applied_factor) IS NOT TRUE AS unregistered_factor",
        *(
            f"coalesce({formula}, 0) AS {feature}"
            for feature, (formula, _) in _GAP_FEATURES.items()
        ),
    )


def _mahalanobis_distance_sql(inliers_df: DataFrame) -> str:
    """Build SQL for the Mahalanobis distance, using the feature means and covariance of ``inliers_df``."""
    means, second_moments = inliers_df.selectExpr(
        f"array({', '.join(f'coalesce(avg({feature}), 0)' for feature in _GAP_FEATURES)})",
        f"array({', '.join(f'coalesce(avg({x} * {y}), 0)' for x, y in product(_GAP_FEATURES, repeat=2))})",
    ).first()
    num_features = len(_GAP_FEATURES)
    covariance = (
        np.reshape(second_moments, (num_features, num_features))
        - np.outer(means, means)
        + _VARIANCE_FLOOR * np.eye(num_features)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    components = (
        " + ".join(
            f"{weight:.9e} * ({feature} - {mean:.9e})"
            for weight, feature, mean in zip(row, _GAP_FEATURES, means, strict=True)
        )
        for row in whitening
    )
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
