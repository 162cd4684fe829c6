"""Benchmark prices: the expected price of each item in each store group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.text import parse_integer
from shelfscope.scaling.joins import look_up
from shelfscope.vocabulary import ITEM_KEY_TYPE

BENCHMARK_KEY = ["item_id", "store_group"]


def item_benchmarks(price_benchmarks: DataFrame) -> DataFrame:
    """Return item-level benchmarks, with a parsed ``item_id`` and ``mean_price`` rounded to two decimals."""
    return (
        price_benchmarks.filter(f"key_type = '{ITEM_KEY_TYPE}'")
        .select(
            "item_key",
            "store_group",
            *named_exprs(
                item_id=parse_integer("item_key"), mean_price="round(mean_price, 2)"
            ),
        )
        .filter("item_id IS NOT NULL")
    )


def usable_benchmarks(price_benchmarks: DataFrame) -> DataFrame:
    """Return the item benchmarks with a positive price, the only ones usable for price checks."""
    return item_benchmarks(price_benchmarks).filter("mean_price > 0")


def benchmark_ranges(benchmarks: DataFrame) -> DataFrame:
    """Add the minimum and maximum price across all store groups to each row of :func:`item_benchmarks`.

    Ranges are grouped by the raw key string, so keys ``007`` and ``7`` have separate ranges.
    They are aggregated and joined back, because a window would send all rows of a skewed key to one task.
    """
    ranges = benchmarks.groupBy("item_key").agg(
        *named_exprs(min_mean_price="min(mean_price)", max_mean_price="max(mean_price)")
    )
    with_ranges = look_up(benchmarks, ranges, "item_key")
    return with_ranges.select(
        *BENCHMARK_KEY, "mean_price", "min_mean_price", "max_mean_price"
    )


def max_benchmarks(price_benchmarks: DataFrame) -> DataFrame:
    """Return the maximum ``mean_price`` per item and store group."""
    return (
        item_benchmarks(price_benchmarks)
        .groupBy(*BENCHMARK_KEY)
        .agg(*named_exprs(mean_price="max(mean_price)"))
    )


def mean_log_benchmarks(price_benchmarks: DataFrame) -> DataFrame:
    """Return each item's ``log_benchmark``: the mean log of its usable benchmarks across all store groups."""
    return (
        usable_benchmarks(price_benchmarks)
        .groupBy("item_id")
        .agg(*named_exprs(log_benchmark="avg(ln(mean_price))"))
    )


def join_benchmarks(
    rows: DataFrame, benchmarks: DataFrame, how: str, by_item: bool = False
) -> DataFrame:
    """Join benchmarks on item and store group. The join is null-safe on the store group.

    ``by_item`` keeps the group out of the join key, so rows already partitioned by item are not shuffled again.
    """
    renamed = benchmarks.withColumnsRenamed(
        {"item_id": "benchmark_item", "store_group": "benchmark_group"}
    )
    non_equi_group_match = "(store_group = benchmark_group OR coalesce(store_group, benchmark_group) IS NULL)"
    join_condition = F.expr(
        f"item_id = benchmark_item AND {non_equi_group_match if by_item else 'store_group <=> benchmark_group'}"
    )
    return rows.join(renamed, join_condition, how).drop(
        "benchmark_item", "benchmark_group"
    )
