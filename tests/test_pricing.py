"""Tests for the price checks using hand-computed cases, mostly at threshold boundaries."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfscope.pricing import peers, queries
from tests.builders import (
    audit,
    to_multiset,
    benchmark,
    make_panel,
    rows_of,
    scan,
    store,
    weeks,
)
from tests.plans import get_query_plan


def make_prices_df(spark, rows):
    """Build a DataFrame of weekly prices from (period_id, store_id, item_id, price) tuples."""
    typed_rows = [
        ("weekly", *key, None if price is None else Decimal(price))
        for *key, price in rows
    ]
    schema = "periodicity string, period_id int, store_id string, item_id bigint, price decimal(26, 2)"
    return spark.createDataFrame(typed_rows, schema)


def make_weekly_series_panel(spark, prices, **overrides):
    rows = [
        scan(1, price, period_id=week, **overrides)
        for week, price in enumerate(prices)
        if price is not None
    ]
    return make_panel(spark, observations=rows, periods=weeks(*range(len(prices))))


def test_benchmark_deviations_flags_only_differences_above_50_percent(spark):
    panel = make_panel(
        spark,
        observations=[scan(1, price) for price in (0, 0.99, 1, 3, 3.01)],
        price_benchmarks=[benchmark(2), benchmark(4, store_group="XA:MINI")],
    )
    deviations_df = queries.benchmark_deviations(spark, panel)
    assert rows_of(
        deviations_df, "fact_price", "price_ratio", "outside_range"
    ) == to_multiset((0.99, 0.495, True), (3.01, 1.505, False))


def test_suggests_nearest_conversion_factor_within_tolerance_preferring_smallest(spark):
    panel = make_panel(
        spark,
        observations=[scan(1, 48), scan(1, 500)],
        price_benchmarks=[benchmark(10)],
        cross_codes=[
            {"item_id": 1, "code_key": 0, "conv_factor": factor}
            for factor in (0, 4, 6, 24)
        ],
    )
    suggestions_df = queries.suggest_conversion_factors(spark, panel)
    assert rows_of(
        suggestions_df, "fact_price", "suggested_factor", "suggested_price"
    ) == to_multiset((48, 4, 12))


def test_detects_decimal_point_errors_of_any_magnitude(spark):
    rows = [
        scan(1, price) for price in (0.02, 24, 24.1, 1600, 20000, 190000, 24 * 10**12)
    ] + [audit(price=0.0002)]
    errors_df = queries.slipped_decimal_points(
        spark, make_panel(spark, observations=rows, price_benchmarks=[benchmark(2)])
    )
    assert rows_of(errors_df, "places", "corrected_price") == to_multiset(
        (-4, 2), (-2, 2), (1, 2.4), (3, 1.6), (4, 2), (5, 1.9), (13, 2.4)
    )


def test_benchmark_is_stale_when_most_stores_deviate_in_same_direction(spark):
    month = {"periodicity": "monthly", "period_id": 1}
    prices_by_item = {
        1: [13, 13, 13, 13, 10],
        2: [13, 13, 7, 7, 7],
        3: [13, 13],
        4: [12, 12, 12],
    }
    panel = make_panel(
        spark,
        observations=[
            scan(1, price, item_id=item_id, store_id=str(i), **month)
            for item_id, prices in prices_by_item.items()
            for i, price in enumerate(prices)
        ],
        stores=map(store, "01234"),
        periods=[{**weeks(1)[0], **month}],
        price_benchmarks=[benchmark(10, str(item_id)) for item_id in prices_by_item],
    )
    assert rows_of(queries.stale_benchmarks(spark, panel)) == to_multiset(
        (1, "XA:SUPER", 10, 5, 5, 4, 0)
    )


def test_review_queue_keeps_top_ten_by_value_at_stake_including_returns(spark):
    store_ids = [f"S{i:02}" for i in range(12)]
    panel = make_panel(
        spark,
        observations=[
            *(scan(1, 5, store_id=store_id) for store_id in store_ids),
            scan(-2, -10, store_id="S11"),
        ],
        stores=[store(store_id, default_weight=2) for store_id in store_ids],
        price_benchmarks=[benchmark(1)],
    )
    expected = [
        (1, "S11", 24),
        *(
            (priority, store_id, 8)
            for priority, store_id in enumerate(store_ids[:9], start=2)
        ),
    ]
    assert rows_of(
        queries.review_queue(spark, panel), "priority", "store_id", "value_at_stake"
    ) == to_multiset(*expected)


def test_peer_outliers_must_exceed_both_thresholds_and_require_five_stores(spark):
    prices_by_item = {
        1: [10, 10, 10, 10, 12, 12.01],
        2: [1, 1, 1, 50],
        3: [1, 2, 3, 4, 8],
        4: [1, 2, 3, 4, 8.01],
    }
    rows = [
        scan(1, price, item_id=item_id, store_id=str(i))
        for item_id, prices in prices_by_item.items()
        for i, price in enumerate(prices)
    ]
    outliers_df = queries.peer_price_outliers(
        spark, make_panel(spark, observations=rows, stores=map(store, "012345"))
    )
    assert rows_of(
        outliers_df, "price", "median_price", "median_deviation"
    ) == to_multiset((12.01, 10, 0), (8.01, 3, 1))


def test_peer_medians_use_single_shuffle(large):
    plan = get_query_plan(
        peers.peer_price_outliers(make_prices_df(large, [(1, "S1", 1, 2)]), tasks=3)
    )
    aggregate_plan = plan[plan.index("Aggregate") :]
    assert (
        aggregate_plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in aggregate_plan
    )


@pytest.mark.parametrize("tasks", [None, 3])
def test_peer_outliers_keep_duplicates_and_skip_null_keys_and_prices(spark, tasks):
    prices = [
        *((str(i), 10) for i in range(7)),
        ("twice", 50),
        ("twice", 50),
        (None, 50),
        ("blank", None),
    ]
    group_keys = [(1, 1), (None, 1), (1, None)]
    rows = [
        (period_id, store_id, item_id, price)
        for period_id, item_id in group_keys
        for store_id, price in prices
    ]
    outliers_df = peers.peer_price_outliers(make_prices_df(spark, rows), tasks=tasks)
    assert rows_of(outliers_df.drop("periodicity")) == to_multiset(
        *((1, store_id, 1, 50, 10, 0, 11) for store_id in ("twice", "twice", None))
    )
    assert (
        peers.peer_price_outliers(make_prices_df(spark, []), tasks=tasks).count() == 0
    )


def test_retailer_price_index_uses_only_shared_items(spark):
    panel = make_panel(
        spark,
        observations=[
            scan(2, 6, store_id="a"),
            scan(5, 10, store_id="b"),
            scan(1, 99, store_id="a", item_id=2),
        ],
        stores=[store("a", retailer="A"), store("b", retailer="B")],
    )
    index_df = queries.retailer_price_index(spark, panel)
    rounded_df = index_df.selectExpr(
        "retailer", "item_count", "round(price_index, 2) AS price_index"
    )
    assert rows_of(rounded_df) == to_multiset(("A", 1, 150), ("B", 1, 66.67))


def test_price_jumps_distinguish_spikes_from_step_changes_and_do_not_span_gaps(spark):
    jumps_df = queries.price_jumps(
        spark, make_weekly_series_panel(spark, [1, 2, 1.1, 5, 5, None, 50, 25])
    )
    assert rows_of(jumps_df, "period_id", "reverted") == to_multiset(
        (1, True), (3, False), (7, None)
    )


def test_price_spell_requires_six_consecutive_periods(spark):
    spells_df = queries.price_spells(
        spark, make_weekly_series_panel(spark, [*[1] * 6, 2, *[1] * 5, None, 1])
    )
    assert rows_of(
        spells_df, "first_period", "last_period", "fact_sales"
    ) == to_multiset((0, 5, 6))


def test_promotion_uplift_uses_non_promotional_weeks_as_baseline(spark):
    weekly_sales = [(10, 100), (30, 270), (50, 400), (10, 91)]
    rows = [
        scan(*sales, slot5=10, period_id=202401 + i)
        for i, sales in enumerate(weekly_sales)
    ]
    episodes_df = queries.promotion_episodes(
        spark, make_panel(spark, observations=rows)
    )
    assert rows_of(episodes_df) == to_multiset(("S1", 1, 202402, 202403, 2, 80, 4))


def test_price_grid_keeps_six_period_columns_with_short_calendar(spark):
    panel = make_panel(
        spark,
        periods=[
            {**period, "periodicity": "monthly"}
            for period in weeks(202412, 202501, 202503)
        ],
        observations=[scan(1, 7, periodicity="monthly", period_id=202412)],
        price_benchmarks=[benchmark(2), benchmark(3)],
    )
    assert rows_of(queries.price_grid(spark, panel)) == to_multiset(
        ("S1", 1, None, 7, None, None, None, None, 3)
    )


def test_null_audit_prices_are_imputed_from_history_then_peers(spark):
    rows = [
        audit(price=9, period_id=1),
        audit(price=2, period_id=2),
        audit(price=3, period_id=2),
        audit(price=None, period_id=5),
        audit(price=None, period_id=2, store_id="new"),
        audit(price=None, period_id=5, store_id="new"),
    ]
    imputed_df = queries.impute_audit_prices(
        spark, make_panel(spark, observations=rows)
    )
    assert rows_of(
        imputed_df, "store_id", "period_id", "price", "filled_from"
    ) == to_multiset(
        ("S1", 5, 3, "history"), ("new", 2, 2.5, "peers"), ("new", 5, None, "none")
    )
