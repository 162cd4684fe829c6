"""Test market measures against hand-computed results."""

from __future__ import annotations

import pytest

from shelfscope.market import queries
from tests.builders import (
    GROUP_NODE,
    PRODUCT_NODE,
    audit,
    to_multiset,
    market,
    membership,
    node,
    make_panel,
    product,
    rows_of,
    scan,
    store,
)

STORES = [store("S1", default_weight=1), store("S2", default_weight=3)]


def test_market_totals_count_each_store_once_despite_duplicates(spark):
    panel = make_panel(
        spark,
        observations=[scan(1, 0.1), scan(1, 0.2)],
        markets=[
            market("M1"),
            market("M1", "Overlapping"),
            market("M2"),
            market("M3", valid_to=None),
        ],
        store_markets=[
            membership("M1"),
            membership("M1"),
            membership("M2"),
            membership("M3"),
        ],
    )
    totals = queries.market_totals(spark, panel)
    assert rows_of(totals, "market_id", "store_count", "expanded_value") == to_multiset(
        ("M1", 1, 0.3), ("M2", 1, 0.3)
    )


def test_category_rollup_sums_values_and_counts_distinct_stores(spark):
    panel = make_panel(
        spark,
        observations=[scan(item_id=1), scan(item_id=2), scan(item_id=2, store_id="S2")],
        stores=STORES,
        products=[product(1, module_id=10), product(2, module_id=11)],
    )
    rollup = queries.category_rollup(spark, panel)
    assert rows_of(
        rollup, "grain", "module_id", "store_count", "item_count", "expanded_value"
    ) == to_multiset(
        ("module", 10, 1, 1, 1),
        ("module", 11, 2, 1, 4),
        ("supergroup", None, 2, 2, 5),
        ("total", None, 2, 2, 5),
    )


def test_tag_totals_count_each_item_once_per_tagged_node(spark):
    panel = make_panel(
        spark,
        observations=[scan(1, 5, periodicity="monthly"), scan()],
        hierarchy_nodes=[
            node(1, GROUP_NODE + 36),
            node(1, GROUP_NODE + 36),
            node(1, PRODUCT_NODE),
            node(1, 7),
        ],
    )
    assert rows_of(
        queries.tag_totals(spark, panel), "tag", "expanded_value"
    ) == to_multiset(("L10", 5), ("P0", 5))


def test_brands_with_equal_value_share_a_rank(spark):
    panel = make_panel(
        spark,
        observations=[
            scan(1, 0.1),
            scan(1, 0.2),
            scan(1, 0.3, item_id=2),
            scan(1, 0.15, item_id=3),
        ],
        products=[
            product(1, [(1318, "A")]),
            product(2, [(1318, None)]),
            product(3, [(1318, "a")]),
        ],
    )
    shares = queries.brand_shares(spark, panel).selectExpr(
        "brand", "round(value_share, 9) AS share", "value_rank"
    )
    assert rows_of(shares) == to_multiset(("A", 0.4, 1), (None, 0.4, 1), ("a", 0.2, 3))


def test_item_distribution_uses_store_weights_and_turnover(spark):
    rows = [scan(1, 10), scan(1, 20, item_id=2), scan(1, 10, store_id="S2")]
    distribution = queries.item_distribution(
        spark, make_panel(spark, observations=rows, stores=STORES)
    )
    assert rows_of(distribution.drop("periodicity", "period_id")) == to_multiset(
        (1, 2, 1, 1), (2, 1, 0.25, 0.5)
    )


def test_out_of_stock_rates_sum_stock_across_codes_first(spark):
    rows = [
        audit(0),
        audit(8, code="002"),
        audit(0, units=2, store_id="S2"),
        audit(1, units=None, item_id=2, code="9"),
    ]
    rates = queries.out_of_stock_rates(
        spark, make_panel(spark, observations=rows, stores=STORES)
    )
    assert rows_of(rates.drop("periodicity", "period_id")) == to_multiset(
        (1, 2, 0.75, 8, 1), (2, 1, 0, 1, None)
    )


def test_price_index_ignores_new_stores_and_outlier_price_changes(spark):
    rows = [
        scan(1, price, period_id=202401 + week)
        for week, price in enumerate([1, 3, 9.01, 9.01])
    ]
    rows += [scan(1, 50, store_id="S2", period_id=202404)]
    index = queries.chained_price_index(
        spark, make_panel(spark, observations=rows, stores=STORES)
    )
    assert [
        row.price_index for row in index.orderBy("period_id").collect()
    ] == pytest.approx([100, 300, 300, 300])


def test_value_change_decomposes_into_four_components(spark):
    before = [scan(10, 20), scan(1, 7, item_id=2)]
    after = [scan(12, 30, period_id=202402), scan(1, 4, item_id=3, period_id=202402)]
    panel = make_panel(
        spark, observations=before + after, products=map(product, (1, 2, 3))
    )
    breakdown = queries.value_change_breakdown(spark, panel)
    assert rows_of(breakdown.drop("periodicity", "module_id")) == to_multiset(
        (202402, 27, 34, 6, 4, 4, 7), (202403, 34, 0, 0, 0, 0, 34)
    )
