"""Cluster stores by sales mix into peer groups for price comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.operators.items import with_category
from shelfscope.scaling.joins import look_up
from shelfscope.workspace import materialize


def store_segments(
    prices: DataFrame, products: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster stores by k-means on each supergroup's share of their sales value.

    ``distance`` is the Euclidean distance from a store's shares to the centroid of its ``segment``.
    """
    profiles = materialize(_build_store_profiles(prices, products))
    if profiles.isEmpty():
        return profiles.selectExpr(
            "store_id", "value", "int(NULL) AS segment", "double(NULL) AS distance"
        )

    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-4)
        .fit(profiles)
        .transform(profiles)
    )
    centroids = clustered.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_distance = "aggregate(zip_with(shares, centre, (a, b) -> pow(a - b, 2)), 0D, (total, x) -> total + x)"
    return look_up(clustered, centroids, "prediction").selectExpr(
        "store_id",
        "value",
        "prediction + 1 AS segment",
        f"sqrt({squared_distance}) AS distance",
    )


def _build_store_profiles(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each store's total ``value`` and its ``shares`` by supergroup, the top level of the catalogue."""
    supergroup_ids = products.selectExpr(
        "sort_array(collect_set(supergroup_id))"
    ).scalar()
    return (
        with_category(prices, products, "supergroup_id")
        .groupBy("store_id", "supergroup_id")
        .agg(*named_exprs(value="sum(value)"))
        .groupBy("store_id")
        .agg(
            *named_exprs(
                value="sum(value)",
                sold="map_from_entries(collect_list(struct(supergroup_id, double(value))))",
            )
        )
        .withColumn("axes", supergroup_ids)
        .selectExpr(
            "store_id",
            "value",
            "transform(axes, axis -> coalesce(sold[axis], 0) / double(value)) AS shares",
        )
        .withColumn("features", array_to_vector("shares"))
    )
