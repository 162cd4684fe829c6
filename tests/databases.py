"""Helpers for in-memory Derby databases, which run inside the Spark JVM and need no server."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime
from tempfile import NamedTemporaryFile
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope import Database

_DERBY_TYPES = {"string": "VARCHAR(99)", "decimal(38,0)": "DECIMAL(31)"}


def create_in_process_database(spark: SparkSession, *statements: str) -> Database:
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex}",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    execute(spark, database, *statements)
    return database


def execute(spark: SparkSession, database: Database, *statements: str) -> None:
    connect = spark.sparkContext._jvm.java.sql.DriverManager.getConnection
    with closing(connect(f"{database.url};create=true")) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def create_database_from_tables(spark: SparkSession, **tables: pa.Table) -> Database:
    database = create_in_process_database(spark)
    for name, rows in tables.items():
        column_types = {
            field.name: field.dataType.simpleString()
            for field in from_arrow_schema(rows.schema)
        }
        columns_ddl = ", ".join(
            f"{column} {_DERBY_TYPES.get(dtype, dtype)}"
            for column, dtype in column_types.items()
        )
        execute(spark, database, f"CREATE TABLE {name} ({columns_ddl})")
        insert(spark, database, name, rows)
    return database


def insert(spark: SparkSession, database: Database, table: str, rows: pa.Table) -> None:
    """Bulk insert rows in a single transaction."""
    with NamedTemporaryFile("w", encoding="utf-8") as file:
        file.writelines(
            ",".join(map(_format_field, row.values())) + "\n"
            for row in rows.to_pylist()
        )
        file.flush()
        arguments = f"NULL, '{table.upper()}', '{file.name}', NULL, NULL, 'UTF-8', 0"
        execute(spark, database, f"CALL SYSCS_UTIL.SYSCS_IMPORT_TABLE({arguments})")


def _format_field(value: Any) -> str:
    if isinstance(value, datetime):
        return f"{value.astimezone():%Y-%m-%d %H:%M:%S.%f}"
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "" if value is None else str(value)
