"""Estimate prices from category, brand and pack attributes for items that lack a benchmark."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.models.features import build_feature_hasher, drop_empty_buckets
from shelfscope.operators.benchmarks import usable_benchmarks
from shelfscope.operators.items import pivot_attributes
from shelfscope.scaling.medians import group_medians
from shelfscope.session import map_concurrently
from shelfscope.vocabulary import REPORT_ATTRIBUTES


def _log_attribute_sql(attribute: str) -> str:
    """Build SQL for the log of an attribute like ``250`` or ``12,5``; null if it is not a positive number."""
    return f"ln(try_cast(replace({attribute}, ',', '.') AS DECIMAL(18, 6)))"


# String features are categorical, with a coefficient per value; numeric features get a slope. Nulls are ignored.
_FEATURES = {
    "supergroup": "string(supergroup_id)",
    "module": "string(module_id)",
    "brand": "upper(trim(brand))",
    "packaging": "upper(trim(packaging))",
    "item_type": "item_type",
    "units": _log_attribute_sql("pnu"),
    "content": _log_attribute_sql("wtu"),
    "unknown_units": f"IF({_log_attribute_sql('pnu')} IS NULL, coalesce(item_type, ''), NULL)",
    "unknown_content": f"IF({_log_attribute_sql('wtu')} IS NULL, 'yes', NULL)",
}


def estimate_benchmarks(
    products: DataFrame,
    price_benchmarks: DataFrame,
    attributes: Mapping[str, int] = REPORT_ATTRIBUTES,
    num_folds: int = 5,
) -> DataFrame:
    """Return each reportable item's ``known_price``, if any, and an out-of-fold ``estimated_price``.

    The model is a ridge regression on log price. Items are hashed by ID into ``num_folds`` folds, and
    each fold is scored by a model trained on the others.
    """
    known_prices = group_medians(
        usable_benchmarks(price_benchmarks), ["item_id"], "mean_price", "known_price"
    )
    fold_sql = f"pmod(xxhash64(item_id), {int(num_folds)})"
    features_df = pivot_attributes(products, attributes).select(
        "item_id", *named_exprs(fold=fold_sql, **_FEATURES)
    )
    hashed_df = (
        build_feature_hasher(features_df, list(_FEATURES))
        .transform(features_df)
        .select("item_id", "fold", "features")
    )
    items = drop_empty_buckets(
        hashed_df.join(known_prices, "item_id", "left").withColumn(
            "label", F.log("known_price")
        )
    )
    fold_predictions = map_concurrently(
        items.sparkSession, partial(_predict_fold, items), range(num_folds)
    )
    predictions = reduce(DataFrame.unionByName, fold_predictions)
    return predictions.selectExpr(
        "item_id", "known_price", "exp(prediction) AS estimated_price"
    )


def _predict_fold(items: DataFrame, fold: int) -> DataFrame:
    holdout_df = items.filter(f"fold = {fold}")
    train_df = items.filter(f"fold <> {fold} AND label IS NOT NULL")
    if train_df.isEmpty():
        return _leave_one_out_mean(holdout_df)
    regression = LinearRegression(regParam=0.01, maxIter=40, solver="l-bfgs")
    return regression.fit(train_df).transform(holdout_df)


def _leave_one_out_mean(holdout_df: DataFrame) -> DataFrame:
    """Predict the mean log price of the other items, as a fallback when all benchmarks fall in one fold."""
    label_sum, label_count = holdout_df.selectExpr(
        "coalesce(sum(label), 0)", "count(label)"
    ).first()
    prediction = F.try_divide(
        label_sum - F.expr("coalesce(label, 0)"),
        label_count - F.expr("nvl2(label, 1, 0)"),
    )
    return holdout_df.withColumn("prediction", prediction)
