"""Checks for lookup table issues that duplicate or alter report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.operators.benchmarks import BENCHMARK_KEY, item_benchmarks
from shelfscope.operators.observations import (
    DESCRIPTION_KEY,
    get_descriptions,
    get_suffixes,
)
from shelfscope.scaling.joins import look_up
from shelfscope.vocabulary import STORE_PERIOD_KEY

_SUFFIX_KEY = ["signature", "code_group", "code"]


def repeated_lookup_keys(
    records: DataFrame, code_texts: DataFrame, price_benchmarks: DataFrame
) -> DataFrame:
    """Find duplicate description and benchmark keys, and count the measured records that match each."""
    descriptions = get_descriptions(code_texts).filter(
        all_not_null_sql(*DESCRIPTION_KEY)
    )
    return _find_duplicate_keys(
        "description", descriptions, records, *DESCRIPTION_KEY
    ).unionByName(
        _find_duplicate_keys(
            "benchmark", item_benchmarks(price_benchmarks), records, *BENCHMARK_KEY
        )
    )


def _find_duplicate_keys(
    lookup_name: str, lookup: DataFrame, records: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    duplicate_keys = (
        lookup.groupBy(*named_exprs(key_id=id_col, key_text=text_col))
        .agg(*named_exprs(lookup_rows="count(*)"))
        .filter("lookup_rows > 1")
    )
    record_counts = records.groupBy(id_col, text_col).agg(*named_exprs(uses="count(*)"))
    return duplicate_keys.join(
        record_counts, F.expr(f"key_id = {id_col} AND key_text <=> {text_col}"), "left"
    ).selectExpr(
        f"'{lookup_name}' AS lookup",
        "key_id",
        "key_text",
        "lookup_rows",
        "coalesce(uses, 0) AS observation_rows",
    )


def suffix_range_conflicts(code_texts: DataFrame) -> DataFrame:
    """Find suffix keys with validity ranges that overlap or can never match.

    Overlaps are counted without a self-join. Two ranges are disjoint if and only if one ends before the
    other starts, so a single sweep over the distinct bounds counts the disjoint pairs; all other pairs overlap.
    """
    bounds_sql = """
        IF(valid_from <= valid_to,
           array(struct(valid_from AS bound, 'start' AS kind), struct(valid_to AS bound, 'end' AS kind)),
           array(struct(int(NULL) AS bound, 'unusable' AS kind)))"""
    preceding_window = (
        Window.partitionBy(*_SUFFIX_KEY)
        .orderBy("bound")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_suffixes(code_texts)
        .filter(all_not_null_sql(*_SUFFIX_KEY))
        .selectExpr(*_SUFFIX_KEY, f"inline({bounds_sql})")
        .groupBy(*_SUFFIX_KEY, "bound")
        .agg(
            *named_exprs(
                starts="count_if(kind = 'start')",
                ends="count_if(kind = 'end')",
                entries="count(*)",
            )
        )
        .withColumn("ended_before", F.sum("ends").over(preceding_window))
        .groupBy(*_SUFFIX_KEY)
        .agg(
            *named_exprs(
                usable="sum(starts)",
                unusable_ranges="sum(entries - starts - ends)",
                apart="coalesce(sum(starts * ended_before), 0)",
            )
        )
        .selectExpr(
            *_SUFFIX_KEY,
            "usable + unusable_ranges AS range_count",
            "unusable_ranges",
            "usable * (usable - 1) div 2 - apart AS overlapping_pairs",
        )
        .filter("unusable_ranges > 0 OR overlapping_pairs > 0")
    )


def sample_weight_outliers(weights: DataFrame, factor: int = 3) -> DataFrame:
    """Find periods in which a store's weight is above its ``median * factor`` or below ``median / factor``.

    ``weights`` has one ``sample_weight`` per period and store.
    """
    median_cents = F.expr("median(double(sample_weight * 100))").over(
        Window.partitionBy("periodicity", "store_id")
    )
    return (
        weights.withColumn("usual_cents", median_cents)
        .filter(
            f"sample_weight * 100 > {factor} * usual_cents OR sample_weight * 100 * {factor} < usual_cents"
        )
        .selectExpr(
            *STORE_PERIOD_KEY, "sample_weight", "usual_cents / 100 AS usual_weight"
        )
    )


def hierarchy_differences(
    hierarchy_nodes: DataFrame, left_id: int, right_id: int
) -> DataFrame:
    """For items present in both hierarchies, return the ancestor nodes they have in only one of them."""
    item_nodes = (
        hierarchy_nodes.filter(
            f"hierarchy_id IN ({int(left_id)}, {int(right_id)}) AND {all_not_null_sql('item_id', 'node_id')}"
        )
        .groupBy("item_id", "node_id")
        .agg(*named_exprs(lowest="min(hierarchy_id)", highest="max(hierarchy_id)"))
    )
    common_items = (
        item_nodes.groupBy("item_id")
        .agg(*named_exprs(in_both="min(lowest) < max(highest)"))
        .filter("in_both")
    )
    return (
        item_nodes.filter("lowest = highest")
        .transform(look_up, common_items, "item_id", "left_semi")
        .selectExpr("item_id", "string(node_id) AS node_id", "lowest AS only_in")
    )
