"""Connected components of a graph represented as an edge DataFrame.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long paths shrink geometrically, the number of edges
never grows, and a node's neighbours are only aggregated or joined, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.scaling.joins import look_up
from shelfscope.workspace import materialize, materialize_and_release


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes get no row of their own.
    """
    canonical_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize_and_release(
            canonical_edges, _small_star(_large_star(canonical_edges))
        )
    return canonical_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return look_up(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    return (
        look_up(edges, _min_neighbours(edges), "high")
        .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
