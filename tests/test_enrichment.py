"""Tests that items and their benchmarks are joined in a single shuffle."""

from __future__ import annotations

from shelfscope.operators.queries import enrich_observations
from tests.builders import to_multiset, benchmark, make_panel, rows_of, scan, store
from tests.plans import get_query_plan


def test_benchmark_join_does_not_shuffle_by_store_group(large):
    panel = make_panel(
        large,
        stores=[store("a"), store("b", country=None), store("c", country="XB")],
        observations=[scan(store_id=store_id) for store_id in "abc"],
        price_benchmarks=[benchmark(1), benchmark(2), benchmark(3, store_group=None)],
    )
    enriched_df = enrich_observations(large, panel)
    assert not any(
        "Exchange" in line and "store_group" in line
        for line in get_query_plan(enriched_df).splitlines()
    )
    assert rows_of(enriched_df, "store_id", "mean_price") == to_multiset(
        ("a", 1), ("a", 2), ("b", 3), ("c", None)
    )
