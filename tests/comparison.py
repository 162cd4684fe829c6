"""Helpers for comparing Spark results with reference SQL queries run on DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope import definitions
from shelfscope.sources.schemas import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a panel folder."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_query(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition against a panel folder."""
    return connect(folder).sql(definitions.build_statement(name)).to_arrow_table()


def run_reference_query_as_pandas(folder: str, name: str) -> pd.DataFrame:
    """Return the result of :func:`run_reference_query` as a pandas DataFrame."""
    return run_reference_query(folder, name).to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles must agree to nine digits."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones from timestamps and sort the rows, using floating-point columns as the last sort keys."""
    table = pa.table(
        {
            name: (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns, strict=True)
        }
    )
    sort_cols = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_cols])
    )
