"""Build released category totals from raw deliveries, tracking the effect of each cleaning step.

<path>/edition-<number>/{records,totals,incomplete_keys,unapplied_corrections}
"""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import sum_money, apply_weight
from shelfscope.operators.calendar import in_listed_periods
from shelfscope.operators.facts import with_period_weight
from shelfscope.operators.measures import MEASURE_FORMULAS
from shelfscope.operators.stores import with_store
from shelfscope.operators.versions import HAS_RECORD_KEY, MARKED_COLUMN, RECORD_KEY
from shelfscope.pricing.imputation import impute_audit_prices
from shelfscope.reviews.corrections import (
    mark_correctable_records,
    build_corrected_records,
    validate_corrections,
    unapplied_corrections,
)
from shelfscope.session import map_concurrently
from shelfscope.sinks.editions import EditionStore
from shelfscope.sources.panel import Panel
from shelfscope.vocabulary import (
    IS_AUDIT,
    IS_SCAN_OR_AUDIT,
    PERIOD_KEY,
    STORE_PERIOD_KEY,
)
from shelfscope.workspace import materialize, release, materialize_and_release

_VALUE = MEASURE_FORMULAS["value"]
_AMOUNT_COLUMNS = [
    "delivered_value",
    "merged_value",
    "corrected_value",
    "released_value",
    "released_sales",
]
_MAY_CHANGE = f"{MARKED_COLUMN} OR ({IS_AUDIT} AND slot3 IS NULL)"


def build_corrected_state(
    records: DataFrame, validated_corrections: DataFrame
) -> DataFrame:
    """Apply accepted corrections to ``records``. ``may_change`` flags those with a correction or a missing price."""
    uncorrected = records.select(
        "*", *named_exprs(may_change=_MAY_CHANGE, merged_value=_VALUE)
    )
    return build_corrected_records(
        uncorrected, validated_corrections, mark="corrected"
    ).withColumn("corrected_value", F.expr(_VALUE))


def build_released_records(merged: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the current records with corrections applied and missing audit prices imputed from ``corrected``.

    ``corrected`` is the output of :func:`build_corrected_state` for the marked records and all audit records. It is
    read several times, so it should be materialized; ``merged`` is read once, for the unchanged records.

    The ``corrected`` and ``filled_from`` (null if not imputed) columns indicate what changed. ``merged_value`` and
    ``corrected_value`` hold a record's value before correction and before imputation, respectively.
    """
    imputed_prices = (
        impute_audit_prices(corrected, RECORD_KEY)
        .filter("price IS NOT NULL")
        .selectExpr(
            *RECORD_KEY, "CAST(price AS DECIMAL(18, 4)) AS filled_price", "filled_from"
        )
    )
    changed = (
        corrected.filter("may_change")
        .join(imputed_prices, RECORD_KEY, "left")
        .withColumn("slot3", F.coalesce("slot3", "filled_price"))
        .drop("may_change", "filled_price")
    )
    unchanged = (
        merged.filter(f"NOT ({_MAY_CHANGE})")
        .select(
            "*",
            *named_exprs(
                merged_value=_VALUE, corrected="false", corrected_value=_VALUE
            ),
        )
        .drop(MARKED_COLUMN)
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)


def release_totals(
    panel: Panel, delivered: DataFrame, released: DataFrame
) -> DataFrame:
    """Aggregate the released record count and each stage's amounts per listed period and module.

    Amounts are projected to the total market. Both inputs are unioned as narrow rows, so weights and categories are
    joined in a single pass.
    """
    key_cols = [*STORE_PERIOD_KEY, "item_id"]
    released_cols = named_exprs(
        released_value=_VALUE,
        released_sales=MEASURE_FORMULAS["fact_sales"],
        is_record="true",
    )
    amounts = released.select(
        *key_cols, "merged_value", "corrected_value", *released_cols
    ).unionByName(
        delivered.select(*key_cols, *named_exprs(delivered_value=_VALUE)),
        allowMissingColumns=True,
    )
    return (
        with_period_weight(
            with_store(in_listed_periods(amounts, panel.periods), panel.stores), panel
        )
        .withColumns(
            {col_name: apply_weight(col_name, "weight") for col_name in _AMOUNT_COLUMNS}
        )
        .join(panel.products.select("item_id", "module_id"), "item_id", "left")
        .groupBy(*PERIOD_KEY, "module_id")
        .agg(
            *named_exprs(
                records="count(is_record)",
                **{col_name: sum_money(col_name) for col_name in _AMOUNT_COLUMNS},
            )
        )
    )


def publish_release(panel: Panel, destination: str) -> DataFrame:
    """Write the released records, their totals and both quarantine tables as a new edition, and return the totals.

    The release becomes visible through :class:`EditionStore` once all four tables are complete. Concurrent runs create
    separate releases, and releases are never deleted.
    """
    panel = panel.pinned()
    delivered = panel.observations.filter(IS_SCAN_OR_AUDIT)
    reviews = panel.report_reviews
    with EditionStore(panel.spark, destination, keep=True).new() as edition_dir:
        merged = mark_correctable_records(delivered, reviews)
        # Correction and imputation read their input several times and only need marked records and audit records.
        candidate_records = materialize(merged.filter(f"{MARKED_COLUMN} OR {IS_AUDIT}"))
        validated_corrections = materialize(
            validate_corrections(candidate_records, reviews)
        )
        corrected = materialize_and_release(
            candidate_records,
            build_corrected_state(candidate_records, validated_corrections),
        )
        tables = {
            "records": build_released_records(merged, corrected),
            "incomplete_keys": delivered.filter(f"NOT ({HAS_RECORD_KEY})"),
            "unapplied_corrections": unapplied_corrections(
                validated_corrections, reviews
            ),
        }
        write_tasks = [
            partial(materialize, df, f"{edition_dir}/{name}")
            for name, df in tables.items()
        ]
        released, *_ = map_concurrently(panel.spark, operator.call, write_tasks)
        release(merged, validated_corrections, corrected)
        return materialize(
            release_totals(panel, delivered, released), f"{edition_dir}/totals"
        )
