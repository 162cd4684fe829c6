"""Operations on the calendar of weekly and monthly periods.

Period ids jump at the end of a year and may have gaps, so this module never does arithmetic on them:
adjacent periods and windows are derived from the periods listed in the calendar.

The calendar has one row per week or month, about 65 a year regardless of panel size. It is
the only table that jobs explicitly broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.vocabulary import PERIOD_KEY


def get_latest_period_ids(
    periods: DataFrame, periodicity: str, period_to: int, periods_back: int
) -> list[int]:
    """Return the ids of the latest ``periods_back`` periods up to ``period_to``, newest first.

    The ids are collected to the driver so that scans can use them to prune partitions and row groups.
    """
    eligible_periods = periods.filter(
        (F.col("periodicity") == periodicity) & (F.col("period_id") <= period_to)
    )
    return sorted(
        (row.period_id for row in eligible_periods.select("period_id").collect()),
        reverse=True,
    )[:periods_back]


def trailing_periods(
    requests: DataFrame, periods: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the latest periods for each runnable request, ranked by ``recency`` starting at 1.

    ``extra_cols`` names additional request columns to include in the output.
    """
    calendars = periods.groupBy("periodicity").agg(
        F.expr(
            "sort_array(collect_list(struct(period_id, period_label)), false) AS newest_first"
        )
    )
    trailing_window = (
        "slice(filter(newest_first, p -> p.period_id <= period_to), 1, periods_back)"
    )
    return (
        requests.join(F.broadcast(calendars), "periodicity")
        .selectExpr(
            "request_id",
            "periodicity",
            *extra_cols,
            f"posexplode({trailing_window}) AS (age, p)",
        )
        .selectExpr(
            "request_id",
            "p.period_id",
            "periodicity",
            "p.period_label",
            "age + 1 AS recency",
            *extra_cols,
        )
    )


def in_listed_periods(rows: DataFrame, periods: DataFrame, *details: str) -> DataFrame:
    """Filter to rows whose period is in the calendar, adding the calendar columns named in ``details``."""
    return rows.join(
        F.broadcast(periods.select(*PERIOD_KEY, *details)),
        PERIOD_KEY,
        "inner" if details else "left_semi",
    )


def number_periods(periods: DataFrame) -> DataFrame:
    """Add ``period_number``, a consecutive sequence number within each periodicity."""
    window = Window.partitionBy("periodicity").orderBy("period_id")
    return periods.withColumn("period_number", F.row_number().over(window))


def with_period_number(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter to rows whose period is in the calendar, adding its ``period_number``."""
    return in_listed_periods(rows, number_periods(periods), "period_number")


def adjacent_period_value(
    column: str, series_key: Sequence[str], offset: int
) -> Column:
    """Return a series' ``column`` value in the previous (offset -1) or next (offset 1) period, or null at a gap.

    Rows need a ``period_number`` and must be unique per series and period, which bounds a
    window partition by the length of the calendar.
    """
    window = Window.partitionBy(*series_key).orderBy("period_number")
    is_adjacent = F.lead("period_number", offset).over(window) == F.expr(
        f"period_number + {offset}"
    )
    return F.when(is_adjacent, F.lead(column, offset).over(window))


def with_run_id(rows: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Add ``run``, an id shared by a series' rows in consecutive periods (gaps and islands).

    Rows need a ``period_number`` and must be unique per series and period.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*series_key).orderBy("period_number")
    )
    return rows.withColumn("run", F.col("period_number") - row_number)
