"""Evaluate price checks against labels derived from analyst reviews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import all_not_null_sql, named_exprs
from shelfscope.operators.items import with_category
from shelfscope.vocabulary import HAS_PRICE_CORRECTION, STORE_PERIOD_KEY

_CASE_KEY = [*STORE_PERIOD_KEY, "item_id"]


def get_review_labels(reviews: DataFrame) -> DataFrame:
    """Label each reviewed period, store and item ``faulty`` if any of its records' latest reviews is a correction."""
    return (
        reviews.groupBy(*_CASE_KEY, "record_type", "code_group", "code")
        .agg(
            *named_exprs(
                latest=f"max(struct(reviewed_at, review_id, {HAS_PRICE_CORRECTION} AS corrects))"
            )
        )
        .groupBy(*_CASE_KEY)
        .agg(*named_exprs(faulty="bool_or(latest.corrects)"))
    )


def evaluate_check_accuracy(
    findings: Mapping[str, DataFrame], reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute true/false positives, false negatives, precision and recall per periodicity, module and check.

    ``findings`` maps each check name to the rows it flagged; the additional check ``any`` is their union.
    Findings and labels are combined in a single aggregation, using a bitmask with one bit per check.
    """
    check_masks = {name: 1 << index for index, name in enumerate(findings)}
    combined = get_review_labels(reviews).withColumn("checks", F.lit(0))
    for name, flagged_df in findings.items():
        combined = combined.unionByName(
            flagged_df.select(*_CASE_KEY, F.lit(check_masks[name]).alias("checks")),
            allowMissingColumns=True,
        )
    cases = (
        combined.filter(all_not_null_sql(*_CASE_KEY))
        .groupBy(*_CASE_KEY)
        .agg(*named_exprs(checks="bit_or(checks)", faulty="bool_or(faulty)"))
    )
    check_flags = F.array(
        *(
            F.struct(
                F.lit(name).alias("check_name"),
                F.expr(f"checks & {mask} <> 0 AS is_flagged"),
            )
            for name, mask in {**check_masks, "any": sum(check_masks.values())}.items()
        )
    )
    return (
        with_category(cases, products, "module_id")
        .select("periodicity", "module_id", "faulty", F.inline(check_flags))
        .groupBy("periodicity", "module_id", "check_name")
        .agg(
            *named_exprs(
                flagged="count_if(is_flagged)",
                hits="count_if(is_flagged AND faulty)",
                false_alarms="count_if(is_flagged AND NOT faulty)",
                misses="count_if(NOT is_flagged AND faulty)",
            )
        )
        .withColumn("precision", F.expr("try_divide(hits, hits + false_alarms)"))
        .withColumn("recall", F.expr("try_divide(hits, hits + misses)"))
    )
