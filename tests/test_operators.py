"""Test the report's transformations against hand-computed results."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfscope import select_by_keys, select_by_tags
from shelfscope.operators import queries
from shelfscope.operators.items import pivot_attributes
from shelfscope.operators.measures import MEASURES, derive_measures
from shelfscope.operators.selection import collect_tags
from shelfscope.operators.versions import current_versions
from tests.builders import (
    GROUP_NODE,
    audit,
    to_multiset,
    benchmark,
    day,
    description,
    market,
    membership,
    node,
    observation,
    make_panel,
    product,
    rows_of,
    sample,
    scan,
    store,
    suffix,
    table,
    weeks,
)


def test_measures_are_derived_by_record_type(spark):
    # Expected measures, in order: raw, fact and regular price; sales and fact sales; value; stock; purchases.
    cases = [
        (
            scan(4, 10, slot5=2.755, conv_factor=2),
            (2.5, 1.25, 2.76, 4, 8, 10, None, None),
        ),
        (scan(4, 10, conv_factor=0), (2.5, 2.5, None, 4, 0, 10, None, None)),
        (scan(4, 10), (2.5, 2.5, None, 4, 4, 10, None, None)),
        (scan(2, 2.01), (1.01, 1.01, None, 2, 2, 2.01, None, None)),
        (scan(-2, 2.01), (-1.01, -1.01, None, -2, -2, 2.01, None, None)),
        (scan(0, 10), (None, None, None, 0, 0, 10, None, None)),
        (
            audit(30, 12, 1.255, 3, slot5=9, conv_factor=6),
            (1.255, 1.255, None, 3, 3, 3.77, 30, 12),
        ),
        (audit(30, 12, None, 3), (0, 0, None, 3, 3, None, 30, 12)),
        (audit(30, 12, 1.5, None), (1.5, 1.5, None, None, None, 0, 30, 12)),
    ]
    df = table(
        spark,
        "observations",
        [*(row for row, _ in cases), observation(record_type="DISPLAY")],
    )
    assert rows_of(derive_measures(df), *MEASURES) == to_multiset(
        *(measures for _, measures in cases)
    )


def test_select_by_tags_matches_once_per_hierarchy_and_ignores_unknown_tag_types(spark):
    nodes = table(
        spark,
        "hierarchy_nodes",
        [
            *(node(1, GROUP_NODE + 10, hierarchy_id) for hierarchy_id in (1, 2, 3)),
            node(2, 7),
        ],
    )
    selection = select_by_tags(nodes, ["LA", "X7", "bad tag"], [1, 2, 2])
    assert rows_of(selection) == to_multiset(
        *((hierarchy_id, "100000000000000000010", 1, "LA") for hierarchy_id in (1, 2))
    )
    assert rows_of(collect_tags(selection)) == to_multiset((1, "LA, LA"))


def test_select_by_keys_deduplicates_and_fills_placeholders(spark):
    assert rows_of(select_by_keys(spark, [5, 5, None, 7])) == to_multiset(
        (-1, "-1", 5, "-1"), (-1, "-1", 7, "-1")
    )


def test_suffix_ranges_are_inclusive_and_overlaps_fan_out_rows(spark):
    panel = make_panel(
        spark,
        observations=[
            *(scan(period_id=period_id) for period_id in (2, 3, 5, 8)),
            scan(period_id=3, code=None),
        ],
        code_texts=[
            description("D"),
            suffix("a", 3, 5),
            suffix("b", 5, 7),
            suffix("open", 1, None),
        ],
    )
    assert rows_of(
        queries.attach_descriptions(spark, panel),
        "period_id",
        "description",
        "description_suffix",
    ) == to_multiset(
        (2, "D", None),
        (3, "D", "a"),
        (5, "D", "a"),
        (5, "D", "b"),
        (8, "D", None),
        (3, None, None),
    )


def test_markets_sort_lexicographically_and_samples_numerically(spark):
    panel = make_panel(
        spark,
        markets=[
            market("M2", None),
            market("M10", "North"),
            market("M3", valid_to=202352),
        ],
        store_markets=[membership("M2"), membership("M10"), membership("M3")],
        store_samples=[
            sample(10, 1.125),
            sample(2, 1),
            sample(2, 0.5),
            sample(None, None),
        ],
    )
    summary = queries.summarize_samples(spark, panel)
    assert rows_of(summary, "markets", "samples", "sample_weight") == to_multiset(
        ("M10: North, M2: ", "2, 2, 10", 1.13)
    )


def test_sample_weight_requires_market_and_may_be_zero(spark):
    weights_by_store = {"sampled": 0.5, "zero": 0, "no market": 9, "no weight": None}
    panel = make_panel(
        spark,
        observations=[scan(1, 0.25, store_id=name) for name in weights_by_store],
        stores=[
            store(name, default_weight=None if name == "no weight" else 3)
            for name in weights_by_store
        ],
        markets=[market()],
        store_markets=[membership(store_id="sampled"), membership(store_id="zero")],
        store_samples=[
            sample(1, weight, store_id=name)
            for name, weight in weights_by_store.items()
        ],
    )
    assert rows_of(
        queries.expand_measures(spark, panel), "store_id", "weight", "expanded_value"
    ) == to_multiset(
        ("sampled", 0.5, 0.12),
        ("zero", 0, 0),
        ("no market", 3, 0.75),
        ("no weight", None, None),
    )


def test_pivot_attributes_takes_lexicographic_max_and_drops_unreportable_items(spark):
    products = [
        product(1, [(1015, "9"), (1015, "10"), (1015, None)]),
        product(2, [(1318, None)]),
        product(3, [(9999, "other")]),
        product(4, module_id=None),
        product(5, item_attributes=None),
    ]
    df = table(spark, "products", products)
    assert rows_of(pivot_attributes(df), "item_id", "wtu", "brand") == to_multiset(
        (1, "9", None), (2, None, None)
    )
    assert rows_of(
        pivot_attributes(df, {"note": 9999}), "item_id", "note"
    ) == to_multiset((3, "other"))


def test_factors_are_deduplicated_and_sorted_numerically(spark):
    codes = [
        (1, 0, 12),
        (1, -1, 2),
        (1, -2, 2),
        (1, 0, 0.5),
        (1, 0, None),
        (1, 1, 99),
        (2, 0, None),
        (3, None, 1),
    ]
    cross_codes = [
        {"item_id": item, "code_key": key, "conv_factor": factor}
        for item, key, factor in codes
    ]
    factors = queries.list_factors(spark, make_panel(spark, cross_codes=cross_codes))
    assert rows_of(factors) == to_multiset((1, "0.5, 2, 12"), (2, None))


def test_benchmark_range_is_null_when_store_group_has_no_benchmark(spark):
    panel = make_panel(
        spark,
        observations=[scan(store_id=name) for name in ("super", "kiosk", "no group")],
        stores=[
            store("super"),
            store("kiosk", shop_type="KIOSK"),
            store("no group", country=None),
        ],
        price_benchmarks=[
            benchmark(1.005),
            benchmark(3, store_group="XA:MINI"),
            benchmark(9, "001", None),
        ],
    )
    enriched = queries.enrich_observations(spark, panel)
    assert rows_of(
        enriched, "store_id", "mean_price", "min_mean_price", "max_mean_price"
    ) == to_multiset(
        ("super", 1.01, 1.01, 3), ("kiosk", None, None, None), ("no group", 9, 9, 9)
    )


def test_store_item_prices_aggregate_pack_sizes_and_drop_prices_below_one_cent(spark):
    rows = [
        scan(1, 2.5),
        scan(1, 6, conv_factor=3, code="pack"),
        scan(-1, -2.5),
        scan(200, 1, item_id=2),
        scan(201, 1, item_id=3),
    ]
    prices = queries.store_item_prices(spark, make_panel(spark, observations=rows))
    assert rows_of(prices, "item_id", "records", "price") == to_multiset(
        (1, 2, 2.13), (2, 1, 0.01)
    )


def test_market_history_spans_year_boundaries_and_splits_at_gaps(spark):
    panel = make_panel(
        spark,
        periods=weeks(202452, 202501, 202502, 202503),
        store_markets=[
            membership(period_id=period_id)
            for period_id in (202452, 202501, 202501, 202503)
        ],
    )
    history = queries.store_market_history(spark, panel)
    assert rows_of(history, "valid_from", "valid_to", "period_count") == to_multiset(
        (202452, 202501, 2), (202503, 202503, 1)
    )


def test_current_versions_keeps_latest_row_without_merging_columns(spark):
    rows = [
        scan(9, 9, loaded_at=day(1), modified_flag=2),
        scan(8, 8, loaded_at=day(2), modified_flag=None),
        scan(None, 1, loaded_at=day(2)),
        scan(7, 7, code=None),
    ]
    shuffled_df = table(spark, "observations", rows).orderBy(F.rand(1))
    assert rows_of(current_versions(shuffled_df), "slot1", "slot2") == to_multiset(
        (None, 1)
    )
