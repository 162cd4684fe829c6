"""Imputation of missing deliveries pairs donor periods within each store's history."""

from __future__ import annotations

import re

from shelfscope.estimation.gaps import estimate_missing_deliveries
from tests.builders import to_multiset, rows_of
from tests.plans import get_query_plan


def test_donor_period_pairs_are_not_shuffled(large):
    sales = [
        ("A", 1, 10),
        ("B", 1, 2),
        ("B", 2, 4),
        ("B", 3, 1),
        ("C", 1, 2),
        ("C", 2, 8),
        (None, 1, 1),
        (None, 2, 9),
    ]
    key_schema = "periodicity string, store_id string, period_id int"
    prices = large.createDataFrame(
        [("weekly", *row) for row in sales], f"{key_schema}, value int"
    )
    gaps = large.createDataFrame(
        [("weekly", "A", period) for period in (2, 3, 4)], key_schema
    )
    estimates = estimate_missing_deliveries(
        gaps, prices.selectExpr("*", "1L AS item_id", "value AS fact_sales")
    )
    assert not re.search(
        r"hashpartitioning\([^)]*store_id[^)]*period_id", get_query_plan(estimates)
    )
    assert rows_of(estimates, "period_id", "donor_stores", "value") == to_multiset(
        (2, 2, 30), (3, 1, 5), (4, 0, 10)
    )
