"""Prefix sums and range lookups over a global ordering, without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfscope.workspace import materialize, materialize_and_release


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over all preceding rows, ordered by ``order_cols`` with nulls first.

    ``order_cols`` must uniquely identify each row. Rows are range-partitioned and stored, each partition is summed by
    its own task, and only the partition sums are collected to the driver. The result is materialized.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id())
    )
    partition_sums = dict(partitioned.groupBy("_range").sum(value_col).collect())
    offsets = accumulate(
        (
            partition_sums.get(partition_id, 0)
            for partition_id in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    running_sum = F.sum(value_col).over(
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        _array_literal(list(offsets), "array<bigint>")[F.col("_range")]
        + running_sum
        - F.col(value_col)
    )
    return materialize_and_release(
        partitioned, partitioned.withColumn(output_col, prefix_sum).drop("_range")
    )


def with_range_number(
    df: DataFrame,
    order_cols: Sequence[str],
    lower_bounds: Sequence[Sequence[Any]],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the zero-based index of the last lower bound that sorts at or before the row.

    ``lower_bounds`` must be ascending, and each bound has a value or null for every column in ``order_cols``.
    The index is found by binary search, without a join.
    """
    bounds_type = ArrayType(df.select(*order_cols).schema)
    bounds_array = _array_literal(
        [dict(zip(order_cols, bound, strict=True)) for bound in lower_bounds],
        bounds_type,
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= F.struct(*order_cols), index + step
        ).otherwise(index)

    return df.withColumn(output_col, F.aggregate(steps, F.lit(0), advance_index))


def _array_literal(values: list, data_type: str | ArrayType) -> Column:
    """Encode a list as a single literal, which is cheap to build and plan regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
