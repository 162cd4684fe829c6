"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance settings that the jobs rely on. They do not affect results.
_TUNING_SETTINGS = {
    # By default AQE optimizes a skewed join only when that adds no extra shuffle. A single item or
    # store can account for a large part of a panel, so the extra shuffle is worth the cost.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and codegen for wide report rows can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Partitions are sized by compressed bytes, and a report row is about 20x larger in memory than in a
    # shuffle. With the defaults, a single task would have to sort gigabytes of rows.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # An observation takes about 15 bytes in Parquet, and 10x that in memory during aggregation or sorting.
    "spark.sql.files.maxPartitionBytes": "16m",
}

_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join when all lookup partitions are within this size, to avoid sorting the observations.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for panel jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("shelfscope").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply the tuning settings without overriding any that are already set on the session."""
    for key, value in _TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently. They inherit the caller's job group and scheduler pool."""
    items = list(items)
    if len(items) < 2:
        return list(map(job, items))
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
