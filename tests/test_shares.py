"""Tests that sort and aggregation stages scale their partition count with panel size, beyond the session default."""

from __future__ import annotations

import re

import pytest

from shelfscope.analyses import ANALYSES
from tests.builders import (
    to_multiset,
    market,
    membership,
    make_panel,
    rows_of,
    sample,
    scan,
    weeks,
)
from tests.plans import get_query_plan

# (observation count, expected partition count). Panels this large are only counted and planned, not fully processed.
SIZES = [(90_000_000, 300), (180_000_001, 601)]


def make_repeated_record_panel(spark, num_rows: int, periodicity: str = "weekly"):
    """Build a panel with ``num_rows`` copies of one record of value 3, from a store with weight 2."""
    panel = make_panel(
        spark,
        observations=[scan(1, 3, periodicity=periodicity)],
        periods=[{**week, "periodicity": periodicity} for week in weeks(202401)],
        markets=[market()],
        store_markets=[membership()],
        store_samples=[sample(weight=2)],
    )
    return panel.with_sources(
        observations=spark.range(num_rows)
        .crossJoin(panel.observations.hint("broadcast"))
        .drop("id")
    )


def get_shuffle_partition_counts(plan: str, *key_columns: str) -> list[int]:
    """Return the partition count of each shuffle keyed on exactly ``key_columns``."""
    key_pattern = ", ".join(rf"{column}#[^,]+" for column in key_columns)
    return [
        int(count)
        for count in re.findall(
            rf"Exchange \w+partitioning\({key_pattern}, (\d+)\)", plan
        )
    ]


@pytest.mark.parametrize(("rows", "tasks"), SIZES)
def test_rollup_store_aggregation_partitions_scale_with_row_count(spark, rows, tasks):
    plan = get_query_plan(
        ANALYSES["category_rollup"](spark, make_repeated_record_panel(spark, rows))
    )
    assert tasks in get_shuffle_partition_counts(
        plan, "periodicity", "period_id", "store_id"
    )


def test_rollup_joins_weights_once(spark):
    rollup_df = ANALYSES["category_rollup"](
        spark, make_repeated_record_panel(spark, 1000)
    )
    assert get_query_plan(rollup_df).count("LeftOuter") == 1
    assert rows_of(
        rollup_df, "grain", "store_count", "item_count", "expanded_value"
    ) == to_multiset(
        ("module", 1, 1, 6000), ("supergroup", 1, 1, 6000), ("total", 1, 1, 6000)
    )


@pytest.mark.parametrize(("rows", "tasks"), SIZES)
def test_version_sort_uses_single_shuffle_scaled_to_row_count(spark, rows, tasks):
    plan = get_query_plan(
        ANALYSES["double_counted_value"](spark, make_repeated_record_panel(spark, rows))
    )
    assert get_shuffle_partition_counts(
        plan,
        "periodicity",
        "period_id",
        "store_id",
        "record_type",
        "code_group",
        "code",
    ) == [tasks]
    assert "Aggregate" not in plan.partition("Exchange rangepartitioning")[2]


@pytest.mark.parametrize(("rows", "tasks"), SIZES)
@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("store_item_prices", ["periodicity", "period_id", "store_id", "item_id"]),
        ("peer_price_outliers", ["periodicity", "period_id", "item_id"]),
        ("price_jumps", ["periodicity", "store_id", "item_id"]),
    ],
)
def test_price_aggregation_and_check_partitions_scale_with_row_count(
    spark, name, key, rows, tasks
):
    assert tasks in get_shuffle_partition_counts(
        get_query_plan(ANALYSES[name](spark, make_repeated_record_panel(spark, rows))),
        *key,
    )


def test_price_check_accuracy_aggregates_after_shuffle_and_repartitions_both_windows(
    spark, written_plans
):
    plan = get_query_plan(
        ANALYSES["price_check_accuracy"](spark, make_repeated_record_panel(spark, 1000))
    )
    (prices_plan,) = written_plans
    assert (
        "Aggregate" in prices_plan
        and "Aggregate"
        not in prices_plan.rpartition("Exchange hashpartitioning(periodicity")[2]
    )
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_store_segments_does_not_repartition_prices(spark, written_plans):
    ANALYSES["store_segments"](
        spark, make_repeated_record_panel(spark, 1000, periodicity="monthly")
    )
    (profiles_plan,) = written_plans
    assert "Aggregate" in profiles_plan and "REPARTITION_BY_NUM" not in profiles_plan
