"""Tests that observation input partitions stay bounded in size regardless of core count."""

from __future__ import annotations

import pyarrow.parquet as pq

from shelfscope import Panel
from tests.builders import arrow_table, scan


def test_large_file_is_split_into_multiple_partitions_on_single_core(spark, tmp_path):
    table = arrow_table(
        "observations", [scan(code=f"{i:01000}") for i in range(40_000)]
    )
    pq.write_table(
        table,
        tmp_path / "observations.parquet",
        row_group_size=2_000,
        compression="none",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    partition_ids_df = Panel(session, str(tmp_path)).observations.selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000
