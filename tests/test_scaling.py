"""Tests comparing the generic DataFrame algorithms with brute-force reference implementations."""

from __future__ import annotations

import statistics
from decimal import Decimal
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from shelfscope.scaling.components import find_component_roots
from shelfscope.scaling.medians import group_medians
from shelfscope.scaling.ranking import (
    assign_member_positions,
    rank_descending,
    top_n_per_group,
)
from tests.builders import to_multiset, rows_of


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, map(list, zip(*rows, strict=True)), strict=True)))
    )


def test_group_medians_are_exact(spark):
    rng = Random(3)
    groups = {
        size: [Decimal(rng.randint(-5, 30)) / 100 for _ in range(size)]
        for size in [*range(1, 12), 3000]
    }
    df = make_df(
        spark,
        [(size, value) for size, values in groups.items() for value in values],
        "size",
        "value",
    )
    medians_df = group_medians(df, ["size"], "value", "median")
    assert dict(medians_df.collect()) == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("IF(id < 99, 'many', NULL) AS kind", "id")
    top_df = top_n_per_group(df, ["kind"], ["id"], 2, "place")
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert rows_of(top_df) == to_multiset(("many", 0, 1), ("many", 1, 2), (None, 99, 1))


def test_rank_descending_ranks_across_shards_and_gives_ties_equal_rank(spark):
    rng = Random(4)
    rows = [(rng.choice("ab"), rng.randint(1, 300) / 7) for _ in range(1000)]
    expected = [
        (*row, 1 + sum(kind == row[0] and amount > row[1] for kind, amount in rows))
        for row in rows
    ]
    assert rows_of(
        rank_descending(make_df(spark, rows, "kind", "amount"), ["kind"], "amount", "n")
    ) == to_multiset(*expected)


def test_member_positions_are_contiguous_and_independent_of_partitioning(spark):
    members_df = spark.range(703).selectExpr(
        "int(id < 700) AS team", "string(id) AS name"
    )
    positions_df = assign_member_positions(members_df, ["team"], "name")
    expected = [
        (team, position, size)
        for team, size in [(1, 700), (0, 3)]
        for position in range(size)
    ]
    assert rows_of(positions_df, "team", "position", "member_count") == to_multiset(
        *expected
    )
    assert rows_of(positions_df) == rows_of(
        assign_member_positions(members_df.repartition(3), ["team"], "name")
    )


def reference_connected_components(edges):
    roots = {vertex: vertex for edge in edges for vertex in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return {vertex: root for vertex, root in roots.items() if vertex != root}


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(list(pairwise(range(-50, 200))), id="ascending chain"),
        pytest.param(
            list(pairwise(Random(1).sample(range(10_000), 150))), id="shuffled chain"
        ),
        pytest.param([(500, leaf) for leaf in range(1000)], id="hub"),
        pytest.param(
            [divmod(number, 300) for number in Random(2).choices(range(300**2), k=200)],
            id="random",
        ),
        pytest.param([(1, 1), (2, 2)], id="loops only"),
    ],
)
def test_connected_components_match_brute_force(spark, edges):
    roots_df = find_component_roots(
        make_df(spark, edges, "one", "other"), "one", "other"
    )
    assert rows_of(roots_df) == to_multiset(
        *reference_connected_components(edges).items()
    )


def test_long_chain_forms_single_component(spark):
    roots_df = find_component_roots(
        spark.range(20_000).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert rows_of(roots_df, "root") == {(0,): 20_000}
