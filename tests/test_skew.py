"""Tests that joins split skewed item, store and code keys across tasks when broadcast joins are disabled."""

from __future__ import annotations

import pytest

from shelfscope import ReportScope, price_report, select_by_keys
from shelfscope.operators.queries import expand_measures
from shelfscope.pricing.queries import suggest_conversion_factors
from tests.builders import (
    benchmark,
    description,
    market,
    membership,
    make_panel,
    sample,
    scan,
    suffix,
)

HOT_ROWS = 50_000

# Cluster-scale size thresholds, scaled down to match the test data.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def hot_panel(spark):
    panel = make_panel(
        spark,
        observations=[scan(1, 6)],
        code_texts=[description("COLA"), suffix("NEW", 0, 999999)],
        markets=[market()],
        store_markets=[membership()],
        store_samples=[sample()],
        price_benchmarks=[benchmark(1)],
        cross_codes=[{"item_id": 1, "code_key": 0, "conv_factor": 6}],
    )
    skewed_df = panel.observations.selectExpr(
        "*", f"explode(sequence(1, {HOT_ROWS})) AS copy"
    ).repartition(8, "copy")
    for key, value in SKEW_JOIN_CONF.items():
        spark.conf.set(key, value)
    yield panel.with_sources(observations=skewed_df.checkpoint())
    for key in SKEW_JOIN_CONF:
        spark.conf.unset(key)


def count_skew_joins(df, capsys) -> int:
    """Execute ``df`` and count the joins in which Spark split a skewed partition."""
    assert df.toArrow().num_rows == HOT_ROWS
    df.explain()
    return capsys.readouterr().out.count("Join(skew=true)")


def test_price_report_handles_skew_in_all_seven_observation_joins(
    spark, hot_panel, capsys
):
    report_df = price_report(
        hot_panel,
        select_by_keys(spark, [1]),
        ReportScope(["GROC"], "weekly", 202401, 1),
    )
    assert count_skew_joins(report_df, capsys) == 7


def test_expand_measures_handles_skew_in_store_and_weight_joins(
    spark, hot_panel, capsys
):
    assert count_skew_joins(expand_measures(spark, hot_panel), capsys) == 2


def test_suggest_conversion_factors_handles_skew_in_store_benchmark_and_factor_joins(
    spark, hot_panel, capsys
):
    assert count_skew_joins(suggest_conversion_factors(spark, hot_panel), capsys) == 3
