"""Revisions to a period's figures caused by data that arrives after the period ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.dates import utc_date
from shelfscope.operators.calendar import in_listed_periods
from shelfscope.operators.measures import derive_measures
from shelfscope.operators.versions import HAS_RECORD_KEY, RECORD_KEY, VERSION_COLUMNS
from shelfscope.vocabulary import PERIOD_KEY

# A record contributes to the same module in the early and final snapshots, unless it arrived after the cutoff
# or a correction moved it to another module.
_CONTRIBUTIONS = """
    CASE WHEN early IS NULL OR early.module_id <=> last.module_id
         THEN array(struct(last.module_id AS module_id, early.value AS early, last.value AS last))
         ELSE array(struct(last.module_id AS module_id, NULL AS early, last.value AS last),
                    struct(early.module_id AS module_id, early.value AS early, NULL AS last)) END"""


def period_revisions(
    observations: DataFrame,
    periods: DataFrame,
    products: DataFrame,
    wait_days: Sequence[int] = (3, 7, 14, 28),
) -> DataFrame:
    """Compare record counts and values as of ``wait_days`` after period end with the final ones, per period and module.

    ``gross_revision`` sums the absolute change of each record, so that changes cannot cancel out. All snapshots
    are computed in a single scan and a single aggregation by record key.
    """
    version_sql = f"struct({', '.join(VERSION_COLUMNS)}, struct(module_id, coalesce(value, 0) AS value) AS effect)"
    snapshots_sql = ", ".join(
        f"struct({int(days)} AS wait_days, max(IF(delay <= {int(days)}, version, NULL)).effect AS early)"
        for days in wait_days
    )
    return (
        in_listed_periods(
            derive_measures(observations.filter(HAS_RECORD_KEY)), periods, "end_date"
        )
        .join(products.select("item_id", "module_id"), "item_id", "left")
        .select(
            *RECORD_KEY,
            *named_exprs(
                version=version_sql, delay=F.datediff(utc_date("loaded_at"), "end_date")
            ),
        )
        .groupBy(*RECORD_KEY)
        .agg(*named_exprs(last="max(version).effect", views=f"array({snapshots_sql})"))
        .selectExpr(*PERIOD_KEY, "last", "inline(views)")
        .selectExpr(*PERIOD_KEY, "wait_days", f"inline({_CONTRIBUTIONS})")
        .groupBy(*PERIOD_KEY, "module_id", "wait_days")
        .agg(
            *named_exprs(
                early_records="count(early)",
                final_records="count(last)",
                early_value="coalesce(sum(early), 0)",
                final_value="coalesce(sum(last), 0)",
                gross_revision="sum(abs(coalesce(last, 0) - coalesce(early, 0)))",
            )
        )
    )
