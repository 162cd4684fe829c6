"""Per-file schema validation for Parquet tables, covering the columns that a job reads.

Spark reads a column that is missing from a file as nulls, so one bad file among thousands would silently change the
results. Here executors read all footers and group the files by schema, and one file per group is validated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.functions.columns import named_exprs
from shelfscope.session import map_concurrently
from shelfscope.sinks.filesystem import parquet_outline
from shelfscope.sources.schemas import SchemaError, find_schema_errors

# Each footer costs one or two round trips to storage, so reading this many takes about as long as reading one file.
_FILES_PER_TASK = 128


class SchemaGroup(NamedTuple):
    """A group of files with the same schema, described by its first file in name order and its file count."""

    example: str
    files: int


def validate_file_schemas(
    table_name: str, df: DataFrame, schema: StructType, check_types: bool = False
) -> None:
    """Raise a :class:`SchemaError` naming the table, column and file if an input file of ``df`` is missing a column.

    With ``check_types``, a type that differs from ``schema`` is also an error; otherwise the column is either widened
    or fails at read time. Partition columns in the directory path count as present.
    """
    spark = df.sparkSession

    def get_error_message(group: SchemaGroup) -> str | None:
        partition_columns = {
            name.lower() for name in re.findall(r"/(\w+)=", group.example)
        }
        data_schema = StructType(
            [column for column in schema if column.name not in partition_columns]
        )
        if not check_types and _has_all_fields(
            parquet_outline(spark, group.example), data_schema
        ):
            return None
        errors = find_schema_errors(
            table_name,
            data_schema,
            spark.read.parquet(_escape_glob_path(group.example)).schema,
        )
        count_suffix = f" and {group.files - 1} more" if group.files > 1 else ""
        return (
            f"{'; '.join(errors)} in {unquote(group.example)}{count_suffix}"
            if errors
            else None
        )

    if messages := list(
        filter(
            None,
            map_concurrently(
                spark, get_error_message, group_files_by_schema(spark, df.inputFiles())
            ),
        )
    ):
        raise SchemaError("; ".join(messages))


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[SchemaGroup]:
    """Group Parquet files by schema, reading only their footers.

    A file that PyArrow cannot open, for example on a file system that only Spark supports, gets its own group.
    """
    if len(files) < 2:
        return [SchemaGroup(file, 1) for file in files]

    # Defined locally so that it is pickled by value and executors do not need this library installed.
    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_footer_schema(file: str) -> str:
            try:
                fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", file))
                return str(pq.read_metadata(path, filesystem=fs).schema).partition(
                    "\n"
                )[2]
            except (OSError, pa.ArrowException):
                return file

        for batch in batches:
            yield batch.append_column(
                "outline",
                pa.array(
                    map(read_footer_schema, batch["file"].to_pylist()), pa.string()
                ),
            )

    groups_df = (
        spark.createDataFrame(pa.table({"file": files}))
        .repartition(-(-len(files) // _FILES_PER_TASK), "file")
        .mapInArrow(read_footers, "file string, outline string")
        .groupBy("outline")
        .agg(*named_exprs(example="min(file)", files="count(*)"))
    )
    return sorted(SchemaGroup(*row) for row in groups_df.drop("outline").collect())


def _has_all_fields(footer_schema: str, schema: StructType) -> bool:
    """Return whether a footer lists all columns and nested fields of ``schema``, without running a Spark job."""
    footer_columns, footer_nested_fields = (
        re.findall(rf"(?m)^{indent}\w+ \S+ (\w+)", footer_schema.lower())
        for indent in ("  ", "   +")
    )
    expected_nested_fields = {
        name
        for column in schema
        for name in re.findall(r"(\w+):", column.dataType.simpleString())
    }
    return set(schema.names) <= set(footer_columns) and expected_nested_fields <= set(
        footer_nested_fields
    )


def _escape_glob_path(uri: str) -> str:
    """URL-decode a file URI and escape glob characters so that Spark's readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
