"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``.

Whatever is stored there survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sinks.filesystem import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Work directories created by this process, keyed by the DataFrame that reads them.
_MANAGED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path that is accessible to all executors."""
    return f"{_get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` or in a work directory, and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics. A checkpoint inherits an estimate
    that grows with every join, which prevents broadcast joins and stalls query planning in long loops.
    ``options`` are passed to the Parquet writer.
    """
    output_dir = path or new_work_dir(rows.sparkSession, "intermediate")
    rows.write.options(**options or {}).parquet(output_dir)
    df = rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
    if not path:
        _MANAGED_DIRS[df] = output_dir
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the work directories of DataFrames returned by :func:`materialize`. They must no longer be in use.

    Any other DataFrame, including one materialized to a caller-supplied path, is ignored.
    """
    for df in dfs:
        if work_dir := _MANAGED_DIRS.pop(df, None):
            parent, _, name = work_dir.rpartition("/")
            Folder(df.sparkSession, parent).remove(name)


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous state it was computed from."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return context.getCheckpointDir()
