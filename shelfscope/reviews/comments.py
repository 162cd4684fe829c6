"""Carry analyst comments forward to the next report, so that rows are not investigated twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.plans.report import ReportScope, price_report
from shelfscope.scaling.joins import look_up
from shelfscope.sinks.reports import Edition, ReportFolder
from shelfscope.sources.panel import Panel

# Columns appended to the standard report schema when comments are carried forward.
CARRY_FORWARD_SCHEMA = {"review_id": "bigint", "price_changed": "boolean"}

# Wrapping the join key in a struct makes the comparison null-safe.
_REVIEWED_ROW_KEY = (
    "struct(period_id, store_id, record_type, code_group, code, item_id)"
)


def carry_comments(report: DataFrame, reviews: DataFrame) -> DataFrame:
    """Populate a report's ``comments`` with the latest comment on each row, from reviews of the same periodicity.

    A blank comment never overwrites an earlier one. ``review_id`` identifies the source review, and
    ``price_changed`` flags comments written about a different price. No rows are added or dropped.
    """
    latest_comments = (
        reviews.filter("trim(comments) <> ''")
        .groupBy(*named_exprs(reviewed_row=_REVIEWED_ROW_KEY))
        .agg(
            *named_exprs(
                review="max(struct(reviewed_at, review_id, comments, double(fact_price) AS price))"
            )
        )
    )
    comment_cols = {
        "comments": F.expr("coalesce(review.comments, '')"),
        "review_id": F.col("review.review_id"),
        "price_changed": F.expr(
            "IF(review IS NULL, NULL, fact_price IS DISTINCT FROM review.price)"
        ),
    }
    joined = look_up(
        report.withColumn("reviewed_row", F.expr(_REVIEWED_ROW_KEY)),
        latest_comments,
        "reviewed_row",
        "left",
    )
    return joined.withColumns(comment_cols).select(
        *report.columns, *CARRY_FORWARD_SCHEMA
    )


def store_commented_report(
    panel: Panel, selection: DataFrame, scope: ReportScope, destination: ReportFolder
) -> Edition:
    """Write a report with comments carried forward from the panel's reviews. The reviews are not modified."""
    period_ids = scope.period_ids(panel)
    reviews = panel.during(scope.periodicity, period_ids).report_reviews
    with destination.new_edition() as edition:
        edition.write("selection", selection)
        report = price_report(panel, edition.read("selection"), scope, period_ids)
        edition.write("data", carry_comments(report, reviews), **CARRY_FORWARD_SCHEMA)
    return edition
