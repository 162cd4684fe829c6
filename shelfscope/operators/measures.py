"""Derive prices, sales, value and stock from the five raw slot columns of a record.

A scan record holds units in slot 1, value in slot 2 and the regular price in slot 5. Its conversion
factor converts reported units to standard ("fact") units. A zero factor yields zero standard units,
but the price then remains per reported unit.

An audit record holds closing stock, purchases, price and units sold, already in standard units. A
missing price is reported as zero, but leaves the value null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.money import unit_price_sql, apply_weight
from shelfscope.vocabulary import IS_SCAN, IS_SCAN_OR_AUDIT


def _by_record_type_sql(scan: str, audit: str) -> str:
    return f"IF({IS_SCAN}, {scan}, {audit})"


def _unit_price_sql(scanned_units: str) -> str:
    """Build SQL for the unit price: value per unit for scan records, the reported price for audit records.

    The division is kept outside any conditional branch so that Spark can apply subexpression elimination.
    """
    scan_price = unit_price_sql(
        "slot2", _by_record_type_sql(scan=scanned_units, audit="NULL")
    )
    return f"coalesce({scan_price}, {_by_record_type_sql(scan='NULL', audit='coalesce(slot3, 0.0)')})"


MEASURE_FORMULAS = {
    "raw_price": _unit_price_sql("slot1"),
    "fact_price": _unit_price_sql("slot1 * IF(conv_factor <> 0, conv_factor, 1.0)"),
    "regular_price": _by_record_type_sql(scan="round(slot5, 2)", audit="NULL"),
    "sales": _by_record_type_sql(scan="slot1", audit="slot4"),
    "fact_sales": _by_record_type_sql(
        scan="slot1 * coalesce(conv_factor, 1.0)", audit="slot4"
    ),
    "value": _by_record_type_sql(
        scan="slot2", audit="round(slot3 * coalesce(slot4, 0.0), 2)"
    ),
    "stock": _by_record_type_sql(scan="NULL", audit="slot1"),
    "purchases": _by_record_type_sql(scan="NULL", audit="slot2"),
}

MEASURES = list(MEASURE_FORMULAS)

# Exact total value of a group of observations, which may contain any record type; 0 if none has a value.
TOTAL_VALUE = (
    f"coalesce(sum(IF({IS_SCAN_OR_AUDIT}, {MEASURE_FORMULAS['value']}, NULL)), 0)"
)


def derive_measures(observations: DataFrame) -> DataFrame:
    """Filter to scan and audit records and add the ``MEASURES`` columns as exact decimals."""
    return observations.filter(IS_SCAN_OR_AUDIT).select(
        "*", *named_exprs(**MEASURE_FORMULAS)
    )


def with_weight(df: DataFrame) -> DataFrame:
    """Add ``weight``: the store's ``sample_weight``, even if zero, or its ``default_weight`` if that is null."""
    return df.withColumn("weight", F.expr("coalesce(sample_weight, default_weight)"))


def expand_measures(df: DataFrame) -> DataFrame:
    """Add ``expanded_sales`` and ``expanded_value``, projected to the total market using each row's ``weight``."""
    return df.withColumns(
        {
            "expanded_sales": apply_weight("fact_sales", "weight"),
            "expanded_value": apply_weight("value", "weight"),
        }
    )
