"""Maintain a table of current observations, upserting redelivered records over their earlier versions."""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscope.functions.columns import named_exprs
from shelfscope.functions.dates import utc_date
from shelfscope.operators.versions import HAS_RECORD_KEY, current_versions
from shelfscope.session import map_concurrently
from shelfscope.sinks.upserts import UpsertTable
from shelfscope.sinks.versioned import VersionedTable
from shelfscope.vocabulary import IS_MONTHLY

# Partition values look like w2402 or m2402, so a monthly delivery does not touch the weekly partition with the same id.
# Dropping the century bounds the partition count regardless of which period ids are delivered.
PERIOD_PARTITION_EXPR = f"concat(IF({IS_MONTHLY}, 'm', 'w'), pmod(period_id, 10000))"


class CurrentObservations:
    """Manages the ``<path>/current`` table (one row per record) and the ``<path>/quarantine`` table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.current = UpsertTable(
            spark,
            f"{path}/current",
            PERIOD_PARTITION_EXPR,
            current_versions,
            clustered=True,
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", partition_by="batch_id"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch of deliveries, quarantining rows with an incomplete key.

        This is idempotent, and batches may arrive out of order. A failure leaves both tables readable,
        and retrying the batch completes it. Only the batch's own rows are written; call
        ``current.compact()`` periodically to remove superseded versions.
        """
        invalid_rows = batch.filter(f"NOT ({HAS_RECORD_KEY})").selectExpr(
            "*", f"{int(batch_id)}L AS batch_id"
        )
        write_tasks = [
            partial(self.quarantine.write, invalid_rows, [batch_id]),
            partial(self.current.upsert, batch),
        ]
        map_concurrently(batch.sparkSession, operator.call, write_tasks)

    def backfill(self, observations: DataFrame) -> None:
        """Apply historical deliveries in one batch per UTC quarter of ``loaded_at``, with batch ids such as 20241."""
        quarter_bounds = (
            observations.withColumn("day", utc_date("loaded_at"))
            .groupBy(*named_exprs(batch_id="year(day) * 10 + quarter(day)"))
            .agg(
                *named_exprs(
                    first="unix_micros(min(loaded_at))",
                    last="unix_micros(max(loaded_at))",
                )
            )
        )
        for batch_id, start_micros, end_micros in sorted(quarter_bounds.collect()):
            batch_filter = f"loaded_at BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
            self.apply(observations.filter(batch_filter), batch_id)
        if not self.current.stored.exists:
            self.apply(observations, 0)
