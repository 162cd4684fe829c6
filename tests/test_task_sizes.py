"""Tests for the shuffle partition size defaults that limit the data processed per task."""

from __future__ import annotations

from shelfscope import Panel


def test_shuffle_partition_sizes_default_to_small_values_unless_overridden(spark):
    conf_keys = [
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ]
    session = spark.newSession()
    assert [Panel(session).spark.conf.get(key) for key in conf_keys] == ["16m", "32m"]
    session.conf.set(conf_keys[0], "1g")
    assert Panel(session).spark.conf.get(conf_keys[0]) == "1g"
