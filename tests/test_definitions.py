"""Tests that exact analyses match their SQL definitions and that all analyses handle edge-case input."""

from __future__ import annotations

import pytest

from shelfscope import definitions
from shelfscope.analyses import ANALYSES

ANALYSES_WITH_SQL = [name for name in ANALYSES if name in definitions.find_sql_files()]

# Physical operators that compare every pair of rows or evaluate a Python UDF per row.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
# Spark optimises these plans away entirely when there are no periods, so inspect them on a non-empty panel.
ANALYSES_REQUIRING_PERIODS = {"price_grid"}


@pytest.mark.parametrize("name", ANALYSES)
def test_empty_panel_returns_no_rows_and_plans_avoid_unscalable_operators(
    spark, empty_folder, awkward_folder, capsys, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    result_df = ANALYSES[name](spark, empty_folder)
    result_df.explain()
    inspected_folder = empty_folder
    if name in ANALYSES_REQUIRING_PERIODS:
        inspected_folder = awkward_folder
        ANALYSES[name](spark, inspected_folder).explain()
    plans = capsys.readouterr().out
    assert inspected_folder.rpartition("/")[2] in plans
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
    assert result_df.collect() == []
