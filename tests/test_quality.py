"""Tests for the data quality checks using hand-computed cases."""

from __future__ import annotations

from datetime import date

from shelfscope.quality import queries
from shelfscope.sinks.editions import read_published
from tests.builders import (
    audit,
    to_multiset,
    benchmark,
    day,
    description,
    market,
    membership,
    node,
    make_panel,
    product,
    rows_of,
    sample,
    scan,
    store,
    suffix,
    weeks,
)


def test_excluded_rows_are_quarantined_with_first_matching_reason(spark, tmp_path):
    overrides_by_reason = {
        "other_record_type": {"record_type": None, "period_id": None},
        "unknown_period": {"period_id": None, "store_id": None},
        "unknown_store": {"store_id": "S1 "},
        "other_channel": {"store_id": "pharmacy", "item_id": None},
        "uncoded": {"item_id": None},
        "unknown_item": {"item_id": 99},
        "no_category": {"item_id": 2},
        "no_attributes": {"item_id": 3},
    }
    panel = make_panel(
        spark,
        observations=[
            scan(),
            scan(),
            *(
                scan(code=reason, **overrides)
                for reason, overrides in overrides_by_reason.items()
            ),
        ],
        stores=[store(), store("pharmacy", channel=None)],
        products=[product(1), product(2, [], supergroup_id=None), product(3, [])],
    )
    funnel_df = queries.report_row_funnel(spark, panel, str(tmp_path))
    assert rows_of(funnel_df, "outcome", "row_count") == to_multiset(
        ("reportable", 2), *((reason, 1) for reason in overrides_by_reason)
    )
    quarantine_df = read_published(spark, str(tmp_path / "quarantine"))
    assert rows_of(quarantine_df, "code", "outcome") == to_multiset(
        *((reason, reason) for reason in overrides_by_reason)
    )


def test_zero_benchmark_is_treated_as_missing(spark):
    panel = make_panel(
        spark,
        observations=[scan(item_id=item_id) for item_id in (1, 2, 3)],
        price_benchmarks=[
            benchmark(1, "1"),
            benchmark(0, "2"),
            benchmark(1, "3", None),
        ],
    )
    gaps_df = queries.benchmark_gaps(spark, panel)
    assert rows_of(gaps_df, "item_id", "benchmarked_elsewhere") == to_multiset(
        (2, False), (3, True)
    )


def test_weight_fallbacks_report_reason_and_treat_zero_weight_as_valid(spark):
    store_ids = ["no_market", "no_sample", "null_weight", "zero"]
    panel = make_panel(
        spark,
        observations=[scan(1, None, store_id=store_id) for store_id in store_ids],
        stores=map(store, store_ids),
        markets=[market()],
        store_markets=[membership(store_id=store_id) for store_id in store_ids[1:]],
        store_samples=[
            sample(1, 1, store_id="no_market"),
            sample(1, None, store_id="null_weight"),
            sample(1, 0, store_id="zero"),
        ],
    )
    fallbacks_df = queries.weight_fallbacks(spark, panel)
    assert rows_of(fallbacks_df, "store_id", "reason", "value") == to_multiset(
        *((store_id, store_id, 0) for store_id in store_ids[:3])
    )


def test_scorecard_counts_each_record_once_per_metric(spark):
    panel = make_panel(
        spark,
        observations=[
            scan(modified_flag=None),
            scan(1, 9, modified_flag=2),
            scan(0, 1, item_id=None),
            scan(),
        ],
        price_benchmarks=[benchmark(1), benchmark(1.2)],
    )
    assert rows_of(queries.store_quality_scorecard(spark, panel)) == to_multiset(
        ("weekly", "S1", "R1", 4, 1, 1, 1, 1, 0.5)
    )


def test_missing_deliveries_compares_row_counts_with_store_median(spark):
    row_counts = [0, 1, 2, 4, 4, 9, 9]
    panel = make_panel(
        spark,
        observations=[
            scan(period_id=week)
            for week, row_count in enumerate(row_counts)
            for _ in range(row_count)
        ],
        store_samples=[
            sample(sample_id, period_id=week)
            for week in range(7)
            for sample_id in (1, 2)
        ],
    )
    findings_df = queries.missing_deliveries(spark, panel)
    assert rows_of(findings_df, "period_id", "usual_rows", "finding") == to_multiset(
        (0, 4, "missing"), (1, 4, "short")
    )


def test_double_counted_value_includes_duplicates_and_superseded_versions(spark):
    rows = [
        scan(1, 90),
        scan(1, 90),
        scan(1, 9, loaded_at=day(20)),
        scan(1, 5, code="002"),
        scan(period_id=202402),
    ]
    rows += [scan(1, 7, code=None), scan(1, 7, code=None), scan(1, 3, code=None)]
    rows += [
        scan(store_id="unknown"),
        scan(item_id=None, code="003"),
        scan(period_id=1),
        scan(item_id=9),
    ] * 2
    double_counted_df = queries.double_counted_value(
        spark, make_panel(spark, observations=rows)
    )
    assert rows_of(double_counted_df) == to_multiset(
        ("weekly", 202401, "S1", 7, 211, 4, 24, 187)
    )


def test_period_revisions_track_corrected_then_recoded_record(spark):
    rows = [
        *[scan(1, 10, loaded_at=day(9.99))] * 2,
        scan(1, 8, loaded_at=day(10)),
        scan(1, 8, item_id=2, loaded_at=day(30)),
        scan(1, 5, code="002", loaded_at=day(20)),
        scan(1, None, code="003", item_id=None, loaded_at=day(99)),
    ]
    panel = make_panel(
        spark, observations=rows, products=[product(1), product(2, module_id=20)]
    )
    assert rows_of(
        queries.period_revisions(spark, panel).drop("periodicity", "period_id")
    ) == to_multiset(
        *[
            (10, 3, 1, 1, 10, 5, 15),
            (10, 7, 1, 1, 8, 5, 13),
            (10, 14, 2, 1, 13, 5, 8),
            (10, 28, 1, 1, 5, 5, 0),
        ],
        *[(20, lag_days, 0, 1, 0, 8, 8) for lag_days in (3, 7, 14)],
        (20, 28, 1, 1, 8, 8, 0),
        *[(None, lag_days, 0, 1, 0, 0, 0) for lag_days in (3, 7, 14, 28)],
    )


def test_sample_weight_is_outlier_beyond_factor_of_three_from_usual_weight(spark):
    weights = [3, 3, 3, 9, 1, 9.01, 0, None]
    panel = make_panel(
        spark,
        markets=[market()],
        store_markets=[membership(period_id=week) for week in range(len(weights))],
        store_samples=[
            sample(1, weight, period_id=week) for week, weight in enumerate(weights)
        ],
    )
    outliers_df = queries.sample_weight_outliers(spark, panel)
    assert rows_of(outliers_df, "sample_weight", "usual_weight") == to_multiset(
        (9.01, 3), (0, 3)
    )


def test_stock_balance_uses_latest_versions_of_consecutive_periods(spark):
    rows = [
        audit(99, period_id=202401),
        audit(10, period_id=202401, loaded_at=day(20)),
        audit(11, purchases=5, units=3, period_id=202402),
        audit(500, period_id=202404),
    ]
    imbalances_df = queries.audit_stock_balance(
        spark, make_panel(spark, observations=rows)
    )
    assert rows_of(
        imbalances_df, "period_id", "opening_stock", "imbalance"
    ) == to_multiset((202402, 10, 1))


def test_reconciliation_assigns_weeks_to_months_by_end_date(spark):
    month = {"periodicity": "monthly", "period_id": 202401}
    rows = [
        *(
            scan(1, 50, item_id=int(code), code=code, period_id=202401 + week)
            for code in "123"
            for week in range(3)
        ),
        scan(1, 99, item_id=1, code="1", **month),
        scan(1, 98.99, item_id=2, code="2", **month),
    ]
    periods = [
        *weeks(202401, 202402, 202403),
        {**month, "start_date": date(2024, 1, 1), "end_date": date(2024, 1, 20)},
    ]
    mismatches_df = queries.weekly_monthly_reconciliation(
        spark, make_panel(spark, observations=rows, periods=periods)
    )
    assert rows_of(mismatches_df.drop("period_id", "store_id")) == to_multiset(
        (2, 2, 1, 100, 98.99), (3, 2, 0, 100, 0)
    )


def test_duplicate_lookup_keys_are_reported_with_observation_counts(spark):
    panel = make_panel(
        spark,
        observations=[scan(), scan()],
        stores=[store(country=None)],
        code_texts=[
            description("a"),
            description("unused", code="9"),
            description("unused", code="9"),
        ],
        price_benchmarks=[benchmark(1, "1", None), benchmark(2, "01", None)],
    )
    assert rows_of(queries.repeated_lookup_keys(spark, panel)) == to_multiset(
        ("description", 10, "9", 2, 0), ("benchmark", 1, None, 2, 2)
    )


def test_suffix_range_overlaps_are_counted_with_thousands_of_duplicates(spark):
    code_texts = [
        *(
            suffix("", *bounds, code="mixed")
            for bounds in [(3, 5), (5, 7), (6, 7), (9, 8), (None, 1)]
        ),
        *(suffix("", *bounds, code="clean") for bounds in [(3, 5), (6, 6)]),
        *[suffix("", 1, 1, code="copies")] * 5000,
    ]
    conflicts_df = queries.suffix_range_conflicts(
        spark, make_panel(spark, code_texts=code_texts)
    )
    assert rows_of(conflicts_df.drop("signature", "code_group")) == to_multiset(
        ("mixed", 5, 2, 2), ("copies", 5000, 0, 12_497_500)
    )


def test_hierarchy_differences_compare_only_items_in_both_hierarchies(spark):
    nodes = [
        node(1, 5, 1),
        node(1, 5, 2),
        node(1, 6, 1),
        node(1, 6, 1),
        node(1, 7, 2),
        node(2, 8, 1),
        node(2, 9, 3),
    ]
    differences_df = queries.hierarchy_differences(
        spark, make_panel(spark, hierarchy_nodes=nodes)
    )
    assert rows_of(differences_df) == to_multiset((1, "6", 1), (1, "7", 2))


def test_code_is_reassigned_when_most_frequent_item_changes(spark):
    items_by_period = {1: [5, 5, 2], 2: [5, 6], 9: [6, 6, 5]}
    rows = [
        scan(period_id=period_id, item_id=item)
        for period_id, items in items_by_period.items()
        for item in items
    ]
    reassignments_df = queries.code_reassignments(
        spark, make_panel(spark, observations=rows)
    )
    assert rows_of(reassignments_df) == to_multiset(
        ("weekly", "BAR", "001", 9, 6, 2, 5)
    )


def test_descriptions_are_compared_without_truncation(spark):
    panel = make_panel(
        spark,
        observations=[scan(), scan()],
        products=[product(item_name="FIZZ COLA")],
        code_texts=map(
            description, ["x" * 4000 + " fizz-cola", "SOAP", "SOAP", "é!", None]
        ),
    )
    mismatches_df = queries.description_mismatches(spark, panel)
    assert rows_of(
        mismatches_df, "description", "overlap", "observation_rows"
    ) == to_multiset(("SOAP", 0, 2))


def test_items_are_grouped_transitively_by_shared_codes(spark):
    item_code_pairs = [
        (4, "a"),
        (3, "a"),
        (3, "b"),
        (9, "b"),
        (9, "c"),
        (1, "c"),
        (7, "d"),
        (7, None),
        (1, None),
    ]
    panel = make_panel(
        spark,
        observations=[
            scan(item_id=item_id, code=code) for item_id, code in item_code_pairs
        ],
    )
    groups_df = queries.linked_item_groups(spark, panel)
    assert rows_of(groups_df) == to_multiset(
        (1, 1, 4), (3, 1, 4), (4, 1, 4), (9, 1, 4), (7, 7, 1)
    )
