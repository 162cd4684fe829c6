"""Exact medians for groups of any size.

Rows are first counted per distinct value using map-side aggregation. Each group's task then receives
only a histogram: for prices, one row per price point regardless of the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its ``frequency``."""
    return df.groupBy(*group_cols, value_col).agg(F.expr("count(*) AS frequency"))


def with_median(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's median of ``value_col`` to each histogram row as ``output_col``.

    For an even count this is the mean of the two middle values. Decimal input gives an exact decimal result.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram_df.withColumns(
        {
            "_up_to": F.sum("frequency").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_all": F.sum("frequency").over(full_window),
        }
    )
    lower = F.expr(f"min(IF(2 * _up_to >= _all, {value_col}, NULL))").over(full_window)
    upper = F.expr(f"min(IF(2 * _up_to > _all, {value_col}, NULL))").over(full_window)
    return cumulative.withColumn(output_col, (lower + upper) * F.expr("0.5")).drop(
        "_up_to", "_all"
    )


def group_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with the median of ``value_col``, which must not contain nulls."""
    return (
        with_median(
            histogram(df, group_cols, value_col), group_cols, value_col, output_col
        )
        .select(*group_cols, output_col)
        .distinct()
    )
