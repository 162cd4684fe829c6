"""Partition sizing based on row counts.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count.
Sorting and aggregation need memory per row, so memory use per task would otherwise grow with the panel size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 300_000


def estimate_num_tasks(df: DataFrame) -> int:
    """Return the number of tasks needed for ``ROWS_PER_TASK`` rows each, with at least one task per core.

    This triggers a count, so ``df`` should be a stored table. Counting Parquet reads no column data.
    """
    return max(
        -(-df.count() // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )


def in_shares(rows: DataFrame, key: Sequence[str], tasks: int | None) -> DataFrame:
    """Hash-partition ``rows`` into ``tasks`` partitions ahead of a step that groups by ``key``.

    If ``tasks`` is None, partitioning is left to Spark.
    """
    return rows.repartition(tasks, *key) if tasks else rows
