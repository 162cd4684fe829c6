"""Data quality checks on a panel's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.census import profile_inputs
from shelfscope.sources.panel import Panel, open_panel


def load_tables(spark: SparkSession, data: str | Panel) -> DataFrame:
    """Load all input tables with their declared schemas and profile their row and null counts."""
    return profile_inputs(open_panel(spark, data))
