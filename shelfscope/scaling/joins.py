"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscope.functions.columns import computed_once


def look_up(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup already grouped or joined by ``key``, allowing hot keys to be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A plain
    join would reuse the lookup's partitioning instead, and send all rows of a hot key to one task.
    Re-projecting a key column prevents that, and costs nothing when the lookup is broadcast.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    return rows.join(computed_once(lookup, key_cols[-1]), key_cols, how)


def left_join_where(
    rows: DataFrame, condition: str, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join only the rows that satisfy ``condition``. The rest pass through without a shuffle.

    ``rows`` is evaluated twice, so it should be cheap to compute.
    """
    joined = rows.filter(condition).join(lookup, list(key), "left")
    return joined.unionByName(
        rows.filter(f"({condition}) IS NOT TRUE"), allowMissingColumns=True
    )
