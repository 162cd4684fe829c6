"""Tests for cover trees and product quantization against a brute-force nearest-centroid reference."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfscope.llm import queries
from shelfscope.llm.cover_tree import EXPANSION_BASE, CoverTree
from shelfscope.llm.vector_codes import QuantizationConfig, compress_vectors
from tests.llm.corpora import collect_multiset

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
# Small values produce many ties; large values exceed the range of exact floating-point arithmetic.
COMPONENTS = (
    st.integers(-3, 3) | st.integers(2**12, 2**12 + 3) | st.integers(2**29, 2**29 + 3)
)
POINTS = arrays(
    np.int32,
    st.tuples(st.integers(1, 60), st.just(3)),
    elements=COMPONENTS,
    fill=st.nothing(),
)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None].astype(np.int64) - centroids) ** 2).sum(axis=2)


def reference_codes(
    rows: list[tuple], config: QuantizationConfig = QuantizationConfig()
) -> tuple[list[tuple], np.ndarray]:
    """Return (key, label, code, error) for each valid row, along with the codebooks."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    dim = -(-max(len(row[1]) for row in valid_rows) // config.parts) * config.parts
    scaled = np.array(
        [
            [math.floor(config.scale * x) for x in row[1]] + [0] * (dim - len(row[1]))
            for row in valid_rows
        ]
    )
    codebooks, indexes, errors = [], [], 0
    for subvectors in np.hsplit(scaled, config.parts):
        codebook = subvectors[: config.entries].copy()
        for _ in range(config.rounds):
            nearest = squared_distances(subvectors, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    subvectors[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        distances = squared_distances(subvectors, codebook)
        codebooks.append(codebook)
        indexes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
    encoded = zip(
        valid_rows, map(bytes, zip(*indexes, strict=True)), errors.tolist(), strict=True
    )
    return [
        (key, label, code, error) for (key, _, label), code, error in encoded
    ], np.array(codebooks)


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def make_edge_case_vectors() -> list[tuple]:
    """Build rows with tied, duplicate, invalid and ragged vectors, and with null, duplicate and unsorted keys."""
    rng = np.random.default_rng(3)
    vectors = [*(rng.integers(-6, 6, (400, 7)) / 2048).tolist(), *[[0.5] * 7] * 200]
    rows = [
        (int(key), vectors[key], int(key) % 3 or None) for key in rng.permutation(600)
    ]
    invalid = [None, [None, 1.0], [math.nan] * 7, [0.0, -math.inf]]
    return [
        *rows,
        *((-1, vector, 1) for vector in [*invalid, [], [0.25], [0.5] * 7, [0.5] * 7]),
        (None, [-9.0], 2),
    ]


@settings(deadline=None)
@given(POINTS)
def test_tree_satisfies_covering_and_separation_invariants(points):
    tree = CoverTree.from_bytes(CoverTree.build(points).to_bytes())
    assert (tree.points[tree.row_nodes] == points).all() and len(tree.points) == len(
        np.unique(points, axis=0)
    )
    distances = np.sqrt(squared_distances(tree.points, tree.points))
    for node, size in enumerate(tree.sizes):
        children = np.flatnonzero(tree.parents[1:] == node) + 1
        assert size == 1 + tree.sizes[children].sum() and all(
            node < child < node + size for child in children
        )
        assert tree.radii[node] == pytest.approx(
            distances[node, node : node + size].max()
        )
        assert all(
            distances[pair] > tree.radii[node] / EXPANSION_BASE
            for pair in combinations(children, 2)
        )


@settings(deadline=None, max_examples=200)
@given(POINTS, POINTS)
def test_subtree_assignment_matches_brute_force(points, centroids):
    tree = CoverTree.build(points)
    distances = squared_distances(points, centroids)
    indexes, errors = tree.nearest(centroids)
    assert (indexes == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    clusters = [points[indexes == entry] for entry in range(len(centroids))]
    assert tree.totals(centroids).tolist() == [
        [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
    ]


def test_well_separated_clusters_are_assigned_with_few_comparisons():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (20, 16))
    points = np.repeat(centroids, 200, axis=0) + rng.integers(-30, 30, (4000, 16))
    assert len(CoverTree.build(rng.permutation(points)).assign(centroids).centres) < 100


@pytest.mark.parametrize(("partitions", "block_components"), [(1, 1 << 18), (5, 300)])
def test_codes_match_reference_regardless_of_partitioning(
    spark, partitions, block_components
):
    rows = make_edge_case_vectors()
    config = QuantizationConfig(parts=2, entries=9, rounds=3)
    conflicting_cols = [
        "7 AS vector",
        "8 AS carried_0",
        "9 AS `a.b`",
        "'mine' AS CODE",
        "'mine' AS error",
    ]
    df = (
        spark.createDataFrame(to_arrow_table(rows))
        .repartition(partitions)
        .selectExpr("*", *conflicting_cols)
    )
    compression = compress_vectors(
        df, settings=config, block_components=block_components
    )
    expected, codebooks = reference_codes(rows, config)
    assert collect_multiset(compression.rows) == Counter(
        (key, label, 7, 8, 9, *encoded) for key, label, *encoded in expected
    )
    assert compression.codebooks.tolist() == codebooks.tolist()


@pytest.mark.parametrize("kind", ["sample", "odd", "few"])
def test_query_matches_reference(spark, sample_folder, tmp_path, kind):
    sample = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder}/embeddings.parquet").to_pylist()
    ]
    rows = {"sample": sample, "odd": make_edge_case_vectors(), "few": sample[:3]}[kind]
    pq.write_table(to_arrow_table(rows), tmp_path / "embeddings.parquet")
    expected, codebooks = reference_codes(rows)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    assert collect_multiset(queries.vector_codes(spark, str(tmp_path))) == Counter(
        (
            key,
            code.hex(),
            error,
            sum(other[3] for other in expected if other[1] == label),
            digest,
        )
        for key, label, code, error in expected
    )


def test_high_dimensional_vectors_round_trip(spark):
    vectors = np.random.default_rng(2).uniform(-1, 1, (5, 20_000))
    df = spark.createDataFrame(
        to_arrow_table(
            [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]
        )
    )
    compression = compress_vectors(
        df.coalesce(1), settings=QuantizationConfig(rounds=1), block_components=100
    )
    decoded = (
        compression.decode(compression.rows)
        .toArrow()
        .sort_by("vec_id")["decoded"]
        .to_pylist()
    )
    assert np.abs(decoded - vectors).max() < 1 / 2000
    assert (
        compression.codebook_table().filter("part = 3 AND entry = 4").first().components
        == decoded[4][15_000:]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    pq.write_table(to_arrow_table(rows), tmp_path / "embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []


def test_rejects_components_that_would_overflow_quantization_error(spark):
    with pytest.raises(ValueError, match="too large for a scale of 1024"):
        compress_vectors(spark.createDataFrame(to_arrow_table([(1, [-1e30] * 4, 1)])))
