"""Tests that the price model's feature vectors have no unused dimensions."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfscope.models import benchmarks, queries
from tests.builders import benchmark, make_panel, product


def test_feature_vectors_have_no_unused_dimensions(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        benchmarks,
        "_predict_fold",
        lambda df, _: captured_dfs.append(df) or df.withColumn("prediction", F.lit(0)),
    )
    products = [product(i, [(1318, f"BRAND{i}"), (1015, "12,5")]) for i in range(20)]
    queries.estimate_benchmarks(
        spark, make_panel(spark, products=products, price_benchmarks=[benchmark(1)])
    )
    vectors = [row.features for row in captured_dfs[0].collect()]
    assert len(vectors) == len(products)
    assert {index for vector in vectors for index in vector.indices} == set(
        range(vectors[0].size)
    )
