"""Helpers for building column expressions and SQL predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_exprs(**exprs: str | Column) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs into aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def all_not_null_sql(*columns: str) -> str:
    """Build a predicate that all columns are non-null, in a form that can be pushed down to file scans."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def in_list_sql(name: str, values: Iterable[int]) -> str:
    """Build an ``IN`` predicate over integer values, in SQL that external databases also accept."""
    in_list = ", ".join(str(int(value)) for value in values)
    return f"{name} IN ({in_list})" if in_list else "1 = 0"


def computed_once(rows: DataFrame, name: str) -> DataFrame:
    """Put a column behind an optimizer barrier so that its expression is evaluated only once.

    This stops Catalyst from inlining an expensive expression into every downstream filter on the column.
    Predicates on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.expr(f"explode(array({name}))"))


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Jobs compute in decimals and cast once, at the end."""
    return rows.selectExpr(
        *(
            (
                f"double(`{name}`) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in rows.dtypes
        )
    )
