"""Detect, diagnose and prioritize prices that deviate from their benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import computed_once, named_exprs
from shelfscope.functions.money import PRICE_TYPE, unit_price_sql
from shelfscope.operators.benchmarks import (
    BENCHMARK_KEY,
    benchmark_ranges,
    item_benchmarks,
    join_benchmarks,
    usable_benchmarks,
)
from shelfscope.operators.items import registered_factors, with_category
from shelfscope.scaling.joins import look_up
from shelfscope.scaling.ranking import top_n_per_group
from shelfscope.vocabulary import IS_SCAN, PERIOD_KEY


def _deviation_condition(benchmark_col: str) -> str:
    """Return a SQL predicate matching positive prices that differ from the benchmark by more than 50%."""
    return (
        f"(fact_price > 0 AND 2 * abs(fact_price - {benchmark_col}) > {benchmark_col})"
    )


def benchmark_deviations(records: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Return one row per measured record and benchmark that its price deviates from.

    Adds the benchmark prices, ``price_ratio`` and ``outside_range``, which is true when the price
    is also outside the item's benchmark range across all store groups.
    """
    benchmarks = benchmark_ranges(item_benchmarks(price_benchmarks)).filter(
        "mean_price > 0"
    )
    return (
        join_benchmarks(computed_once(records, "fact_price"), benchmarks, "inner")
        .filter(_deviation_condition("mean_price"))
        .selectExpr(
            "*",
            "double(fact_price) / double(mean_price) AS price_ratio",
            "fact_price < min_mean_price OR fact_price > max_mean_price AS outside_range",
        )
    )


def flag_deviations(records: DataFrame, price_benchmarks: DataFrame) -> DataFrame:
    """Add a ``deviates`` flag that is true for records returned by :func:`benchmark_deviations`.

    A price that deviates from any benchmark also deviates from the lowest or the highest one, so
    benchmarks are aggregated to their min and max per key first to avoid join fan-out.
    """
    benchmark_bounds = (
        usable_benchmarks(price_benchmarks)
        .groupBy(*BENCHMARK_KEY)
        .agg(
            *named_exprs(
                lowest_benchmark="min(mean_price)", highest_benchmark="max(mean_price)"
            )
        )
    )
    flag_sql = f"({_deviation_condition('lowest_benchmark')} OR {_deviation_condition('highest_benchmark')}) <=> true"
    return (
        join_benchmarks(computed_once(records, "fact_price"), benchmark_bounds, "left")
        .withColumn("deviates", F.expr(flag_sql))
        .drop("lowest_benchmark", "highest_benchmark")
    )


def suggest_conversion_factors(
    deviations: DataFrame, cross_codes: DataFrame
) -> DataFrame:
    """Return scan deviations explained by a registered conversion factor, with that factor and its price.

    The best factor gives the price closest to the benchmark; ties go to the smallest factor. It
    explains the deviation if the resulting price is within 20% of the benchmark.
    """
    factors = registered_factors(cross_codes.filter("conv_factor > 0"))
    prices_sql = f"transform(registered, f -> struct(f AS factor, {unit_price_sql('slot2', 'slot1 * f')} AS price))"
    best_sql = f"array_min(transform({prices_sql}, c -> struct(abs(c.price - mean_price) AS gap, c AS candidate)))"
    scored_df = look_up(deviations.filter(IS_SCAN), factors, "item_id").withColumn(
        "best", F.expr(best_sql)
    )
    return (
        computed_once(scored_df, "best")
        .filter("5 * best.gap <= mean_price")
        .selectExpr(
            "*",
            "best.candidate.factor AS suggested_factor",
            "best.candidate.price AS suggested_price",
        )
        .drop("registered", "best")
    )


def review_queue(
    expanded_deviations: DataFrame, products: DataFrame, length: int = 10
) -> DataFrame:
    """Return the top ``length`` store-item pairs per period and module, ranked by impact on expanded value."""
    impact_sql = (
        f"abs((fact_price - mean_price) * CAST(expanded_sales AS {PRICE_TYPE}))"
    )
    impact_df = (
        expanded_deviations.filter("period_id IS NOT NULL")
        .groupBy(*PERIOD_KEY, "store_id", "item_id")
        .agg(*named_exprs(records="count(*)", value_at_stake=f"sum({impact_sql})"))
        .filter("value_at_stake > 0")
    )
    order_by = [F.desc("value_at_stake"), "store_id", "item_id"]
    ranked_df = top_n_per_group(
        with_category(impact_df, products, "module_id"),
        [*PERIOD_KEY, "module_id"],
        order_by,
        length,
        "priority",
    )
    return ranked_df.select(
        *PERIOD_KEY,
        "module_id",
        "priority",
        "store_id",
        "item_id",
        "records",
        "value_at_stake",
    )


def slipped_decimal_points(deviations: DataFrame) -> DataFrame:
    """Return deviations where shifting the decimal point brings the price within 20% of the benchmark.

    ``places`` is the number of positions the point is misplaced to the right (negative for left),
    and is not capped.
    """
    # Scientific notation shifts the decimal point exactly; a power of ten might not fit the decimal type.
    corrected_price_sql = "CAST(concat(fact_price, 'E', -places) AS DECIMAL(38, 20))"
    return (
        deviations.selectExpr("*", "int(rint(log10(price_ratio))) AS places")
        .selectExpr("*", f"{corrected_price_sql} AS corrected_price")
        .filter("corrected_price BETWEEN 0.8 * mean_price AND 1.2 * mean_price")
    )


def stale_benchmarks(
    prices: DataFrame, price_benchmarks: DataFrame, min_stores: int = 3
) -> DataFrame:
    """Return benchmarks from which at least 80% of store prices differ by over 20% in the same direction.

    This indicates an outdated benchmark rather than errors at the stores it flags.
    """
    benchmarks = (
        usable_benchmarks(price_benchmarks)
        .select(*BENCHMARK_KEY, "mean_price")
        .distinct()
    )
    return (
        join_benchmarks(prices, benchmarks, "inner")
        .groupBy(*BENCHMARK_KEY, "mean_price")
        .agg(
            *named_exprs(
                store_count="count(DISTINCT store_id)",
                price_count="count(*)",
                dearer="count_if(price > 1.2 * mean_price)",
                cheaper="count_if(price < 0.8 * mean_price)",
            )
        )
        .filter(
            f"store_count >= {int(min_stores)} AND 5 * greatest(dearer, cheaper) >= 4 * price_count"
        )
    )
