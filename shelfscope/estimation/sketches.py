"""Full-history statistics from mergeable sketches, so that no group has to be held in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.functions.columns import all_not_null_sql, computed_once, named_exprs
from shelfscope.operators.items import with_category
from shelfscope.operators.measures import derive_measures
from shelfscope.scaling.joins import look_up
from shelfscope.vocabulary import IS_SCAN_OR_AUDIT

# A theta sketch retains the 2^13 smallest hashes: at most 64 KB, exact up to 8,192 distinct values and
# about 1% error above that. The retained hashes are independent of row order and duplicates.
_SKETCH_LG_K = 13


def estimate_price_bands(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each item's 5th, 50th and 95th price percentiles, with a rank error of at most 1/``accuracy``."""
    return (
        computed_once(
            derive_measures(observations.filter("item_id IS NOT NULL")), "fact_price"
        )
        .filter("fact_price > 0")
        .groupBy("periodicity", "item_id")
        .agg(
            *named_exprs(
                price_count="count(*)",
                band=f"percentile_approx(double(fact_price), array(0.05, 0.5, 0.95), {int(accuracy)})",
            )
        )
        .selectExpr(
            "periodicity",
            "item_id",
            "price_count",
            "band[0] AS p05",
            "band[1] AS p50",
            "band[2] AS p95",
        )
    )


def build_coverage_sketches(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Return the row count and theta sketches of stores and store-item listings per module and period."""
    records = observations.filter(
        f"{IS_SCAN_OR_AUDIT} AND {all_not_null_sql('period_id', 'store_id')}"
    )
    return (
        with_category(records, products, "module_id")
        .groupBy("periodicity", "module_id", "period_id")
        .agg(
            *named_exprs(
                row_count="count(*)",
                stores=f"theta_sketch_agg(xxhash64(store_id), {_SKETCH_LG_K})",
                listings=f"theta_sketch_agg(xxhash64(store_id, item_id), {_SKETCH_LG_K})",
            )
        )
    )


def estimate_coverage(coverage_sketches: DataFrame) -> DataFrame:
    """Estimate distinct stores and listings per module and period, and across all periods (null ``period_id``)."""
    module_keys = ["periodicity", "module_id"]
    return coverage_sketches.groupingSets(
        [[*module_keys, "period_id"], module_keys], *module_keys, "period_id"
    ).agg(
        *named_exprs(
            row_count="sum(row_count)",
            store_count=f"theta_sketch_estimate(theta_union_agg(stores, {_SKETCH_LG_K}))",
            listing_count=f"theta_sketch_estimate(theta_union_agg(listings, {_SKETCH_LG_K}))",
        )
    )


def find_frequent_items(
    observations: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return the items that account for at least 1/``inverse_support`` of a periodicity's records with an item id.

    Per-item counts are mergeable like a sketch and need the same single scan, so they are used instead
    and ``estimated_rows`` is exact.
    """
    counts = (
        observations.filter(f"{IS_SCAN_OR_AUDIT} AND item_id IS NOT NULL")
        .groupBy("periodicity", "item_id")
        .agg(*named_exprs(estimated_rows="count(*)"))
    )
    totals = counts.groupBy("periodicity").agg(
        *named_exprs(total_rows="sum(estimated_rows)")
    )
    return look_up(counts, totals, "periodicity").filter(
        f"{int(inverse_support)} * estimated_rows >= total_rows"
    )
