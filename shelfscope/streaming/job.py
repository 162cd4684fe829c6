"""Streaming file sources and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfscope.sources.panel import Panel
from shelfscope.sources.schemas import SCHEMAS


def read_deliveries(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream observations from the Parquet files that land in ``input_dir``."""
    return _read_inbox(spark, "observations", input_dir, files_per_batch)


def read_reviews(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream reviews from the Parquet files that land in ``input_dir``."""
    return _read_inbox(spark, "report_reviews", input_dir, files_per_batch)


def _read_inbox(
    spark: SparkSession, table_name: str, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class StreamingJob(ABC):
    """Base class for jobs that write to ``<destination>/table`` and checkpoint to ``<destination>/progress``.

    ``panel`` supplies all tables other than the observations. The job can be stopped at any time;
    when restarted with the same destination, it neither loses nor duplicates rows.
    """

    def __init__(self, panel: Panel, destination: str) -> None:
        self.panel = panel
        self.destination = destination
        self.table_path = f"{destination}/table"

    def start(
        self, deliveries: DataFrame, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Process new deliveries every ``interval`` until the returned query is stopped."""
        return self._checkpointed(deliveries).trigger(processingTime=interval).start()

    def catch_up(self, deliveries: DataFrame) -> None:
        """Process all currently available deliveries, then stop."""
        query = self._checkpointed(deliveries).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self, deliveries: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    def _checkpointed(self, deliveries: DataFrame) -> DataStreamWriter:
        return self._writer(deliveries).option(
            "checkpointLocation", f"{self.destination}/progress"
        )
