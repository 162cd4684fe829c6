"""Row and null counts for input tables, used to verify that a load is complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfscope.functions.columns import named_exprs
from shelfscope.session import map_concurrently
from shelfscope.sources.panel import Panel
from shelfscope.sources.schemas import PERIODIC_TABLES, REPORT_INPUTS


def count_rows_and_nulls(table_name: str, df: DataFrame) -> DataFrame:
    """Return row and null counts per periodicity and column. Non-periodic tables use the periodicity ``all``."""
    periodicity_expr = "periodicity" if table_name in PERIODIC_TABLES else "'all'"
    non_null_counts_sql = ", ".join(
        f"'{column}', count({column})" for column in df.columns
    )
    return (
        df.groupBy(*named_exprs(piece=periodicity_expr))
        .agg(*named_exprs(row_count="count(*)", filled=f"map({non_null_counts_sql})"))
        .selectExpr(
            "piece", "row_count", "explode(filled) AS (column_name, filled_count)"
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "piece AS periodicity",
            "column_name",
            "row_count",
            "row_count - filled_count AS null_count",
        )
    )


def profile_inputs(panel: Panel) -> DataFrame:
    """Validate each report input against its declared schema, then count its rows and nulls in a single scan."""
    validated_panel = panel.checked()
    count_dfs = map_concurrently(
        panel.spark,
        lambda name: count_rows_and_nulls(name, validated_panel.table(name)),
        REPORT_INPUTS,
    )
    return reduce(DataFrame.unionByName, count_dfs)
