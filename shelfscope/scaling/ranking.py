"""Ranking and row numbering within groups, without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this kind of window limit before the shuffle, so each task emits at most
    ``limit`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {int(limit)}")


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a greater ``value_col``.

    Values must be positive. They are sharded on a log scale, so only values within about 3% of each other
    are ranked together.
    """
    ranked = _rank_in_shards(
        df, group_cols, f"-floor(32 * ln({value_col}))", F.desc(value_col)
    )
    return ranked.withColumn(rank_col, F.expr("int(_rank)")).drop(
        "_rank", "_group_size"
    )


def assign_member_positions(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    num_shards: int = 256,
) -> DataFrame:
    """Assign each group's distinct members a ``position`` from 0 to ``member_count`` - 1.

    The numbering is deterministic: it depends only on the members, not on input order or partitioning.
    """
    ranked = _rank_in_shards(
        members,
        group_cols,
        f"pmod(xxhash64({member_col}), {int(num_shards)})",
        F.asc(member_col),
    )
    return ranked.selectExpr(
        "* EXCEPT (_rank, _group_size)",
        "_rank - 1 AS position",
        "_group_size AS member_count",
    )


def _rank_in_shards(
    df: DataFrame, group_cols: Sequence[str], shard_sql: str, order_col: Column
) -> DataFrame:
    """Rank rows within each shard of a group, then offset by the row count of all lower-numbered shards.

    Adds ``_rank`` and ``_group_size``. Group columns must not contain nulls.
    """
    shard_key = [*group_cols, "_shard"]
    sharded = df.withColumn("_shard", F.expr(shard_sql))
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sharded.groupBy(*shard_key)
        .agg(F.expr("count(*) AS _size"))
        .withColumns(
            {
                "_up_to": F.sum("_size").over(group_window.orderBy("_shard")),
                "_group_size": F.sum("_size").over(group_window),
            }
        )
    )
    return (
        sharded.withColumn(
            "_rank", F.rank().over(Window.partitionBy(*shard_key).orderBy(order_col))
        )
        .join(offsets, shard_key)
        .withColumn("_rank", F.expr("_up_to - _size + _rank"))
        .drop("_shard", "_size", "_up_to")
    )
