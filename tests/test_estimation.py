"""Tests that estimates match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from shelfscope import Panel
from shelfscope.estimation import clipping, queries, sampling, sketches
from shelfscope.operators.facts import expanded_records, store_item_prices
from tests.builders import (
    to_multiset,
    make_panel,
    product,
    rows_of,
    sample,
    scan,
    store,
    table,
    weeks,
)
from tests.comparison import run_reference_query_as_pandas

on_both_panels = pytest.mark.parametrize(
    "folder", ["sample_folder", "awkward_folder"], indirect=True
)
MONTH = {"periodicity": "monthly", "period_id": 1}
MONTHS = [{**weeks(1)[0], **MONTH}]


def make_store_price_panel(spark, prices_by_item):
    rows = [
        scan(1, price, item_id=item_id, store_id=str(store_index), **MONTH)
        for item_id, prices in prices_by_item.items()
        for store_index, price in enumerate(prices)
        if price is not None
    ]
    stores = [store(store_id) for store_id in {row["store_id"] for row in rows}]
    return make_panel(spark, observations=rows, stores=stores, periods=MONTHS)


def reference_sigma_clip(prices):
    retained, iterations = [Fraction(str(price)) for price in prices], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((price - mean) ** 2 for price in retained) / len(retained)
        inliers = [price for price in retained if (price - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            return (
                len(prices),
                len(retained),
                iterations,
                float(min(retained)),
                float(max(retained)),
            )
        retained, iterations = inliers, iterations + 1


def test_clipping_is_exact_at_three_sigma_and_iterates_to_convergence(spark):
    prices = {
        1: [0.1] * 9 + [0.7],
        2: [0.1] * 10 + [0.7],
        3: [1] * 20 + [10**power for power in range(1, 14)],
        4: [99999999.98] * 9 + [99999999.99],
        5: [99999999.98] * 10 + [99999999.99],
        6: [3.33],
        7: ["99999999999999.98"] * 200 + ["99999999999999.99"],
        8: ["0.01"] + ["99999999999999.99"] * 9,
    }
    clipped_df = clipping.compute_clipped_benchmarks(
        store_item_prices(make_store_price_panel(spark, prices))
    )
    assert rows_of(clipped_df.drop("periodicity", "mean_price")) == to_multiset(
        *(
            (item_id, *reference_sigma_clip(values))
            for item_id, values in prices.items()
        )
    )


def test_raked_weights_compensate_for_non_reporting_store(spark):
    stores = [
        store("a", default_weight=1),
        store("b", default_weight=3),
        store("silent", default_weight=4),
    ]
    panel = make_panel(
        spark,
        stores=stores,
        observations=[scan(store_id="a"), scan(store_id="b"), scan(store_id="b")],
    )
    raked_df = queries.rake_store_weights(spark, panel)
    assert rows_of(raked_df, "store_id", "start_weight", "raked_weight") == to_multiset(
        ("a", 1, 2), ("b", 3, 6)
    )


def test_price_levels_control_for_assortment_differences(spark):
    panel = make_store_price_panel(
        spark, {1: [1, 2, 4], 2: [100, 200, None], 3: [None, None, 5000]}
    )
    levels = {
        row.store_id: row.price_level
        for row in queries.store_price_levels(spark, panel).collect()
    }
    assert levels == pytest.approx({"0": 50, "1": 100, "2": 200})


@on_both_panels
def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, folder
):
    prices = (
        run_reference_query_as_pandas(folder, "derive_measures")
        .query("fact_price > 0")
        .groupby(["periodicity", "item_id"])
    )
    quantile_rows = queries.approx_price_quantiles(spark, folder).collect()
    assert len(quantile_rows) == prices.ngroups
    for row in quantile_rows:
        sorted_prices = np.sort(
            prices.fact_price.get_group((row.periodicity, row.item_id))
        )
        assert row.price_count == len(sorted_prices)
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            min_rank = max(math.floor((quantile - 0.01) * len(sorted_prices)), 1)
            assert (
                estimate
                in sorted_prices[
                    min_rank - 1 : math.ceil((quantile + 0.01) * len(sorted_prices))
                ]
            )


@on_both_panels
def test_coverage_is_exact_within_sketch_capacity(spark, folder):
    panel = Panel(spark, folder)
    expected_df = spark.sql(
        """SELECT periodicity, module_id, period_id,
                  count(*), count(DISTINCT store_id), count(DISTINCT store_id, item_id)
           FROM {observations} JOIN {products} USING (item_id)
           WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
             AND period_id IS NOT NULL AND store_id IS NOT NULL AND module_id IS NOT NULL
           GROUP BY periodicity, module_id, ROLLUP (period_id)""",
        observations=panel.observations,
        products=panel.products,
    )
    assert rows_of(queries.approx_panel_coverage(spark, folder)) == rows_of(expected_df)


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    observations_df = spark.range(200_000).selectExpr(
        "'weekly' AS periodicity",
        "int(id < 50000) AS period_id",
        "string(id) AS store_id",
        "1L AS item_id",
        "'VOLUMETRIC' AS record_type",
    )
    products_df = table(spark, "products", [product()])
    sketches_df = sketches.build_coverage_sketches(observations_df, products_df)
    assert max(len(row.listings) for row in sketches_df.collect()) < 70_000
    estimates_df = sketches.estimate_coverage(sketches_df)
    for row in estimates_df.collect():
        assert (row.store_count, row.listing_count) == pytest.approx(
            (row.row_count, row.row_count), rel=0.05
        )
    duplicated_df = sketches.build_coverage_sketches(
        observations_df.union(observations_df).repartition(1), products_df
    )
    assert rows_of(
        sketches.estimate_coverage(duplicated_df).drop("row_count")
    ) == rows_of(estimates_df.drop("row_count"))


@on_both_panels
def test_frequent_items_meet_half_percent_support_threshold(spark, folder):
    item_rows = run_reference_query_as_pandas(folder, "derive_measures").dropna(
        subset="item_id"
    )
    totals = Counter(item_rows.periodicity)
    counts = Counter(zip(item_rows.periodicity, item_rows.item_id, strict=True))
    expected = [
        (*key, count, totals[key[0]])
        for key, count in counts.items()
        if 200 * count >= totals[key[0]]
    ]
    assert rows_of(queries.approx_frequent_items(spark, folder)) == to_multiset(
        *expected
    )


@on_both_panels
def test_bootstrap_standard_errors_match_analytical_values(spark, folder):
    products = (
        Panel(spark, folder).products.select("item_id", "module_id").dropna().toPandas()
    )
    rows = (
        run_reference_query_as_pandas(folder, "expand_measures")
        .query("periodicity == 'monthly'")
        .dropna(subset="expanded_value")
    )
    periods = rows.merge(products).groupby("period_id")
    totals = {
        key: group.pivot_table("expanded_value", "store_id", "module_id", "sum", 0)
        for key, group in periods
    }

    intervals = queries.expanded_value_intervals(spark, folder).collect()
    assert len(intervals) == sum(pivot.shape[1] for pivot in totals.values())
    within_tolerance = []
    for row in intervals:
        store_totals = totals[row.period_id][row.module_id].to_numpy(float)
        assert (row.panel_stores, row.expanded_value) == (
            len(store_totals),
            pytest.approx(store_totals.sum()),
        )
        assert row.low_value <= row.expanded_value <= row.high_value
        within_tolerance.append(
            row.standard_error
            == pytest.approx(
                math.sqrt(len(store_totals) * store_totals.var()), rel=0.25, abs=0.01
            )
        )
    assert np.mean(within_tolerance) >= 0.99


@on_both_panels
def test_review_sample_draws_twenty_rows_per_stratum_without_bias(spark, folder):
    stratum_cols = ["periodicity", "period_id", "channel"]
    channels = Panel(spark, folder).stores.select("store_id", "channel").toPandas()
    prices = (
        run_reference_query_as_pandas(folder, "store_item_prices")
        .merge(channels)
        .sort_values(["store_id", "item_id"])
    )
    strata = prices.groupby(stratum_cols, dropna=False)
    prices = prices.assign(
        stratum_rows=strata.price.transform("size"), place=strata.cumcount()
    )
    prices = prices.assign(
        chance=np.minimum(20 / prices.stratum_rows, 1),
        cheap=prices.price < strata.price.transform("median"),
        early=2 * prices.place < prices.stratum_rows,
    )

    review_sample = queries.review_sample(spark, folder).toPandas()
    sampled_prices = prices.merge(
        review_sample.drop_duplicates().drop(columns="channel")
    )
    assert len(sampled_prices) == len(review_sample) == round(prices.chance.sum())
    assert sampled_prices.groupby(stratum_cols, dropna=False).size().max() <= 20
    for flag_col in ("cheap", "early"):
        probs = prices.chance[prices[flag_col]]
        assert abs(sampled_prices[flag_col].sum() - probs.sum()) <= 3 * math.sqrt(
            (probs * (1 - probs)).sum()
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward_folder):
    panel = Panel(spark, awkward_folder)
    repartitioned_panel = panel.with_sources(
        observations=panel.observations.repartition(5)
    )

    def run_sampling(source, seed):
        monthly_df = expanded_records(source).where("periodicity = 'monthly'")
        return (
            rows_of(
                sampling.draw_review_sample(
                    store_item_prices(source), size=2, seed=seed
                )
            ),
            rows_of(
                sampling.bootstrap_expanded_value_intervals(
                    monthly_df, source.products, seed=seed
                )
            ),
        )

    baseline = run_sampling(panel, 1)
    assert run_sampling(repartitioned_panel, 1) == baseline
    assert all(
        reseeded != original
        for reseeded, original in zip(run_sampling(panel, 2), baseline, strict=True)
    )


def test_missing_delivery_is_imputed_from_stores_with_sales_in_both_periods(spark):
    rows = [
        scan(10, 20),
        scan(4, 4, item_id=2),
        scan(record_type="OTHER", period_id=202402),
    ]
    rows += [scan(2, 8, store_id="S2"), scan(3, 4, store_id="S2", period_id=202403)]
    rows += [scan(100, 100, store_id="S3", period_id=202403)]
    expected_deliveries = [
        sample(period_id=202402),
        sample(period_id=202403),
        sample(store_id="S3", period_id=202401),
    ]
    panel = make_panel(
        spark,
        observations=rows,
        stores=map(store, ["S1", "S2", "S3"]),
        store_samples=expected_deliveries,
    )
    assert rows_of(
        queries.estimate_missing_deliveries(spark, panel).drop("periodicity")
    ) == to_multiset(
        (202403, "S1", 1, 202401, 1, 15, 10), (202403, "S1", 2, 202401, 0, 4, 4)
    )
