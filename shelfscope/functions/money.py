"""Rounding and aggregation helpers for monetary amounts.

Prices are decimals and use half-up rounding (ties away from zero). Weighted measures are doubles
and use half-even rounding. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each type has 24 integer digits, leaving headroom to subtract or compare without losing scale.
PRICE_TYPE = "DECIMAL(26, 2)"
VALUE_TYPE = "DECIMAL(28, 4)"
QUANTITY_TYPE = "DECIMAL(34, 10)"


def unit_price(value: str, quantity: str) -> Column:
    """Return ``value / quantity`` rounded exactly to two decimals, or null if quantity is zero."""
    return F.expr(unit_price_sql(value, quantity))


def unit_price_sql(value: str, quantity: str) -> str:
    """Return the SQL for :func:`unit_price`, for use inside a larger expression.

    Rounding a decimal quotient would cause double rounding, because the division itself keeps as
    few as six decimal places. A fast path uses doubles for quotients that are not close to a half
    cent. The rest are truncated exactly to thousandths and then rounded.
    """
    cents = f"(try_divide(double({value}), double({quantity})) * 100)"
    scaled = f"CAST(({value}) * 1000 AS DECIMAL(37, 10))"
    thousandths = f"try_divide({scaled} - try_mod({scaled}, {quantity}), {quantity})"
    return f"""
        IF(abs({cents}) < 1e11 AND abs({cents} - rint({cents})) < 0.499,
           bigint(rint({cents})) * 0.01,
           CAST({thousandths} * 0.001 AS {PRICE_TYPE}))"""


def apply_weight(measure: str, weight: str) -> Column:
    """Return ``measure * weight`` as a double, rounded half-even to two decimal places."""
    return F.expr(f"rint(double({measure}) * double({weight}) * 100) / 100")


def sum_money(amount: str) -> Column:
    """Sum doubles with two decimal places, returning 0 if there are no values.

    Amounts are summed as whole cents in a decimal, so the total does not depend on row order.
    """
    cents = f"rint({amount} * 100)"
    # Both branches return the same value, but casting via a long is much faster.
    exact_cents = (
        f"IF(abs({cents}) < 1e15, bigint({cents}), CAST({cents} AS DECIMAL(38, 0)))"
    )
    return F.expr(f"double(coalesce(sum({exact_cents}), 0)) / 100")
