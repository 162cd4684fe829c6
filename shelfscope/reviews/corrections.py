"""Apply analysts' price and conversion factor corrections to the panel's records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import VALUE_TYPE
from shelfscope.operators.measures import MEASURE_FORMULAS, derive_measures
from shelfscope.operators.versions import (
    HAS_RECORD_KEY,
    MARKED_COLUMN,
    RECORD_KEY,
    current_versions,
)
from shelfscope.scaling.joins import left_join_where, look_up
from shelfscope.sinks.editions import EditionStore
from shelfscope.vocabulary import IS_SCAN, IS_SCAN_OR_AUDIT
from shelfscope.workspace import materialize, release

_HAS_CORRECTION = "corrected_price IS NOT NULL"

_OUTCOME = f"""
    CASE WHEN review.corrected_price <= 0 THEN 'bad_price'
         WHEN has_record IS NULL THEN 'no_record'
         WHEN review.review_id <> last_review THEN 'overruled'
         WHEN NOT (review.item_id <=> item_id AND review.fact_price <=> old_price) THEN 'outdated'
         WHEN {IS_SCAN} AND coalesce(slot1, 0) = 0 THEN 'no_units'
         ELSE 'applied' END"""

# Price, units and factor have a combined scale of 14, more than decimal multiplication would preserve.
# Scaling them to integers first avoids precision loss before rounding to cents.
_SCALED_PRODUCT = """
    CAST(review.corrected_price * 10000 AS DECIMAL(18, 0)) * CAST(slot1 * 10000 AS DECIMAL(18, 0))
    * CAST(IF(conv_factor <> 0, conv_factor, 1) * 1000000 AS DECIMAL(12, 0))"""
_REPRICED_VALUE = (
    f"CAST(round({_SCALED_PRODUCT}, -12) * 0.00000000000001 AS {VALUE_TYPE})"
)

# SQL expressions that update a record's columns when a correction is applied.
_IS_APPLIED = "outcome = 'applied'"
_HAS_CORRECTED_FACTOR = "(review.corrected_factor > 0) IS TRUE"
_COLUMN_UPDATES = {
    "modified_flag": f"IF({_IS_APPLIED} AND coalesce(modified_flag, 0) = 0, 1, modified_flag)",
    "conv_factor": f"IF({_IS_APPLIED} AND {IS_SCAN} AND {_HAS_CORRECTED_FACTOR}, review.corrected_factor, conv_factor)",
    "slot2": f"IF({_IS_APPLIED} AND {IS_SCAN} AND NOT {_HAS_CORRECTED_FACTOR}, {_REPRICED_VALUE}, slot2)",
    "slot3": f"IF({_IS_APPLIED} AND NOT {IS_SCAN}, review.corrected_price, slot3)",
}


def mark_correctable_records(observations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Materialize the current scan and audit records, flagging those that have a review with a corrected price.

    :func:`validate_corrections` and :func:`build_corrected_records` then shuffle only the flagged records.
    """
    return materialize(
        current_versions(
            observations.filter(IS_SCAN_OR_AUDIT), reviews.filter(_HAS_CORRECTION)
        )
    )


def validate_corrections(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each review that has a corrected price, with its ``outcome`` and, if ``applied``, the resulting changes.

    Only a record's latest review applies, and only if the record still has the item and price that the analyst
    reviewed. For an audit record, the price is replaced. For a scan record, the corrected factor is used if present;
    otherwise the value is recomputed from the corrected price. ``changes`` holds the updated column values.
    """
    latest_reviews = (
        reviews.filter(HAS_RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(*named_exprs(last_review="max(struct(reviewed_at, review_id)).review_id"))
    )
    original_records = derive_measures(
        records.filter(_may_change_condition(records))
    ).selectExpr(
        *records.columns,
        "true AS has_record",
        "value AS old_value",
        "fact_price AS old_price",
    )
    corrected = (
        reviews.filter(_HAS_CORRECTION)
        .select(*RECORD_KEY, F.struct(*reviews.columns).alias("review"))
        .transform(look_up, latest_reviews, RECORD_KEY, "left")
        .transform(look_up, original_records, RECORD_KEY, "left")
        .withColumn("outcome", F.expr(_OUTCOME))
        .withColumns({name: F.expr(sql) for name, sql in _COLUMN_UPDATES.items()})
    )
    result_exprs = {
        "old_value": "old_value",
        "new_value": MEASURE_FORMULAS["value"],
        "new_price": MEASURE_FORMULAS["fact_price"],
        "changes": f"struct({', '.join(_COLUMN_UPDATES)})",
    }
    result_cols = named_exprs(
        **{
            name: f"IF({_IS_APPLIED}, {sql}, NULL)"
            for name, sql in result_exprs.items()
        }
    )
    return corrected.select("review.*", "outcome", *result_cols)


def build_corrected_records(
    records: DataFrame, validated: DataFrame, mark: str | None = None
) -> DataFrame:
    """Return all records, updated with the applied corrections. Each record has at most one applied correction.

    If given, ``mark`` names an additional boolean column that indicates whether the record was corrected.
    """
    changes = validated.filter(_IS_APPLIED).select(*RECORD_KEY, "changes")
    updated_cols = {
        name: F.expr(f"IF(changes IS NULL, {name}, changes.{name})")
        for name in _COLUMN_UPDATES
    }
    if mark:
        updated_cols[mark] = F.expr("changes IS NOT NULL")
    with_changes = left_join_where(
        records, _may_change_condition(records), changes, RECORD_KEY
    )
    return with_changes.withColumns(updated_cols).drop("changes", MARKED_COLUMN)


def _may_change_condition(records: DataFrame) -> str:
    return MARKED_COLUMN if MARKED_COLUMN in records.columns else "true"


def unapplied_corrections(validated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviews whose correction was not applied, with their ``outcome``."""
    return validated.filter(f"NOT {_IS_APPLIED}").select(*reviews.columns, "outcome")


def apply_corrections(
    observations: DataFrame, reviews: DataFrame, destination: str
) -> DataFrame:
    """Publish the current scan and audit ``records`` with corrections applied, and return the validation results.

    The edition also stores those results as ``corrections``, and the unapplied corrections as ``quarantine``.
    """
    records = mark_correctable_records(observations, reviews)
    with EditionStore(records.sparkSession, destination).new() as edition_dir:
        validated = materialize(
            validate_corrections(records, reviews), f"{edition_dir}/corrections"
        )
        build_corrected_records(records, validated).write.parquet(
            f"{edition_dir}/records"
        )
        unapplied_corrections(validated, reviews).write.parquet(
            f"{edition_dir}/quarantine"
        )
    release(records)
    return validated
