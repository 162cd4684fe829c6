"""Predict which new records are likely to need a manual edit, based on past edits."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.models.features import build_feature_hasher, drop_empty_buckets
from shelfscope.operators.benchmarks import mean_log_benchmarks
from shelfscope.operators.measures import derive_measures
from shelfscope.scaling.joins import look_up
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import OBSERVATION_KEY
from shelfscope.workspace import materialize, release

# All features are categorical. The gap to the benchmark is binned in steps of half a log unit.
_FEATURES = {
    "price_gap": """
        CASE WHEN (fact_price > 0) IS NOT TRUE THEN 'unpriced'
             WHEN log_benchmark IS NULL THEN 'no benchmark'
             ELSE string(int(greatest(-5, least(5, rint(2 * (ln(fact_price) - log_benchmark)))))) END""",
    "source": "record_type",
    "chain": "retailer",
    "outlet": "store_id",
    "factor_kind": "CASE conv_factor WHEN 0 THEN 'zero' WHEN 1 THEN 'one' ELSE nvl2(conv_factor, 'pack', 'none') END",
}


def predict_edited_rows(panel: Panel, cutoff: datetime) -> DataFrame:
    """Return the edit probability, as ``score``, for each record loaded at or after ``cutoff``.

    A logistic regression is trained on the earlier records only. They are first aggregated by feature
    combination, so training iterates over weighted examples instead of the whole panel.
    """
    records = (
        derive_measures(panel.observations)
        .join(panel.stores, "store_id", "left")
        .transform(
            look_up, mean_log_benchmarks(panel.price_benchmarks), "item_id", "left"
        )
        .select(
            *OBSERVATION_KEY,
            "loaded_at",
            *named_exprs(edited="modified_flag <> 0", **_FEATURES),
        )
    )
    is_new = F.col("loaded_at") >= F.lit(cutoff)
    train_df = materialize(
        records.filter(~is_new)
        .filter("edited IS NOT NULL")
        .groupBy(*_FEATURES, *named_exprs(label="double(edited)"))
        .count()
    )
    new_records = records.filter(is_new)

    train_count, edit_count = train_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(label * count), 0)"
    ).first()
    if 0 < edit_count < train_count:
        scored = _scored(materialize(new_records), train_df, train_count)
    else:
        scored = new_records.withColumn(
            "score", F.lit((edit_count + 1) / (train_count + 2))
        )
    release(train_df)
    return scored.select(*OBSERVATION_KEY, "loaded_at", "edited", "score")


def _scored(records: DataFrame, train_df: DataFrame, train_count: int) -> DataFrame:
    """Fit a model on ``train_df``, which aggregates ``train_count`` rows, and add a ``score`` to each record."""
    unlabeled = records.select(*_FEATURES).distinct()
    hasher = build_feature_hasher(train_df, list(_FEATURES))
    hashed = drop_empty_buckets(
        hasher.transform(train_df.unionByName(unlabeled, allowMissingColumns=True))
    )
    # This L2 penalty is a prior of about half a logit on each coefficient, regardless of the number of records.
    regression = LogisticRegression(
        weightCol="count", regParam=4 / train_count, standardization=False, maxIter=30
    )
    predictions = regression.fit(hashed.filter("label IS NOT NULL")).transform(
        hashed.filter("label IS NULL")
    )
    join_key = F.struct(*_FEATURES).alias("combination")
    scores = predictions.select(
        join_key, vector_to_array("probability")[1].alias("score")
    )
    # Avoid a broadcast join: both sides grow with the number of stores and are far larger than their files suggest.
    return records.select("*", join_key).join(scores.hint("merge"), "combination")
