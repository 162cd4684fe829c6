"""Tests that size-tiered compaction preserves rows and does not rewrite older data for small upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.sinks.upserts import CROWDED, UpsertTable, count_layers_to_compact


def make_totals_table(spark, path) -> UpsertTable:
    return UpsertTable(
        spark,
        str(path),
        "id % 2",
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )


@pytest.mark.parametrize(
    ("sizes", "folded"),
    [
        ([1, 1, 1], 3),
        ([100, 1, 1, 1], 3),
        ([100, 60, 30, 10], 4),
        ([8, 4, 2, 1], 2),
        ([1, 50], 2),
    ],
)
def test_layer_is_compacted_once_newer_layers_reach_its_size(sizes, folded):
    assert count_layers_to_compact(sizes) == folded


def test_write_amplification_stays_low_over_many_batches():
    layer_sizes, total_rewritten = [], 0
    for _ in range(10_000):
        layer_sizes.append(1)
        if len(layer_sizes) >= CROWDED:
            count = count_layers_to_compact(layer_sizes)
            layer_sizes[-count:] = [sum(layer_sizes[-count:])]
            total_rewritten += layer_sizes[-1]
        assert len(layer_sizes) < CROWDED
    assert total_rewritten < 7 * sum(layer_sizes)


def test_small_batches_are_compacted_without_rewriting_base_files(spark, tmp_path):
    table = make_totals_table(spark, tmp_path)
    base_files = set(
        table.upsert(
            spark.range(20_000).selectExpr("id", "1L AS amount")
        ).rows.inputFiles()
    )
    for batch_id in range(3):
        table.upsert(
            spark.sql("SELECT 4L AS id, 10L AS amount"), notes={"batch": batch_id}
        )
        table.compact_by_size(min_batches=4)

    reopened = make_totals_table(spark, tmp_path)
    assert (reopened.stored.layers(), reopened.stored.notes) == (
        {"0": 2, "1": 1},
        {"batch": 2},
    )
    assert base_files < set(reopened.read().inputFiles())
    assert dict(reopened.read().groupBy("amount").count().collect()) == {
        1: 19_999,
        31: 1,
    }
