"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.columns import named_exprs
from shelfscope.session import tune_session
from shelfscope.workspace import materialize

# Composite key that identifies a text even when doc_id is not unique.
TEXT_KEY_COLUMNS = ["doc_id", "text_key"]

_CORE_COLUMN_TYPES = {"doc_id": "long", "text": "string"}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPLICATION_BLOCK_SIZE = 1 << 16


class WeightStats(NamedTuple):
    """Row weights: the ``total``, the most added by one row's duplicates (``repeats``), and the maximum (``heaviest``)."""

    total: int
    repeats: int
    heaviest: int

    def parts(self, partition_weight: int) -> int:
        """Return the number of partitions needed for each to weigh about ``partition_weight``."""
        return max(-(-self.total // partition_weight), 1)


def to_working_copy(docs: DataFrame) -> DataFrame:
    """Normalize documents to ``doc_id``, ``text`` and ``text_key``, renaming all other columns to avoid collisions."""
    tune_session(docs.sparkSession)
    renamed_df = docs.toDF(*_get_working_column_names(docs))
    typed_df = renamed_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in _CORE_COLUMN_TYPES.items()}
    )
    return typed_df.withColumn("text_key", F.xxhash64("text"))


def from_working_copy(
    docs: DataFrame, working_df: DataFrame, /, **result_columns: str | Column
) -> DataFrame:
    """Restore the original columns of ``docs`` on rows derived from its working copy, and append ``result_columns``."""
    name_pairs = zip(_get_working_column_names(docs), docs.columns, strict=True)
    restored_columns = [
        F.col(working_name).alias(name)
        for working_name, name in name_pairs
        if name.lower() not in result_columns
    ]
    return working_df.select(*restored_columns, *named_exprs(**result_columns))


def settle(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately, since they can be as large as the corpus.

    Spark only offers this setting per session. If it has been set explicitly, to either value, it is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, path)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, path)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def estimate_num_partitions(
    df: DataFrame, weight_expr: str, partition_weight: int
) -> int:
    """Return the number of partitions needed for ``weight_expr`` to sum to about ``partition_weight`` in each."""
    total = df.agg(F.expr(f"sum({weight_expr})")).first()[0] or 1
    return -(-total // partition_weight)


def compute_weight_stats(df: DataFrame, key: Column, weight_expr: str) -> WeightStats:
    """Aggregate ``weight_expr``. Rows with the same ``key`` are duplicates, which hash partitioning cannot separate."""
    key_weights = df.groupBy(key).agg(
        *named_exprs(load=f"sum({weight_expr})", single=f"max({weight_expr})")
    )
    return WeightStats(
        *(
            value or 0
            for value in key_weights.selectExpr(
                "sum(load)", "max(load - single)", "max(single)"
            ).first()
        )
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row of a materialized DataFrame ``count_col`` times, replacing that column with a 0-based copy index.

    Rows with very large counts are expanded in blocks across many tasks to avoid skew.
    """
    block_size = _REPLICATION_BLOCK_SIZE
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_expr = f"transform(sequence({block_size}L, {count_col} - 1, {block_size}), low -> array(low, least(low + {block_size}, {count_col}) - 1))"
    first_block = df.withColumn(
        count_col,
        F.expr(f"explode(sequence(0L, least({count_col}, {block_size}) - 1))"),
    )
    return first_block.unionByName(
        df.filter(f"{count_col} > {block_size}")
        .withColumn(count_col, F.expr(f"explode({blocks_expr})"))
        .repartition(num_partitions, count_col)
        .withColumn(
            count_col, F.expr(f"explode(sequence({count_col}[0], {count_col}[1]))")
        )
    )


def _get_working_column_names(docs: DataFrame) -> list[str]:
    names = [name.lower() for name in docs.columns]
    return [
        name if name in _CORE_COLUMN_TYPES else f"carried_{i}"
        for i, name in enumerate(names)
    ]
