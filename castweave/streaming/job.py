"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from castweave.plans.snapshots import create_scratch_folder
from castweave.sources.files import publish_once


class StreamJob(ABC):
    """A job that incrementally updates the tables under `folder` from a stream.

    On restart, Spark replays the unfinished batch with the same batch id. Writes are keyed by
    that id and skipped if already committed, so no data is lost or duplicated. Jobs do not
    set a watermark because they must process arbitrarily late rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without an interval, process the available data and stop."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply any transformations that run before `foreachBatch`, such as stateful operators."""
        return stream_df

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent for a given `batch_id`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches from the output tables."""

    def append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a plain Parquet table as the partition `batch=<batch_id>`."""
        publish_once(df, f"{self.folder}/{table_name}/batch={batch_id}")

    def appended(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}").drop("batch")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once, whether the job then
        # reads it several times or, on a replay, not at all.
        scratch_folder = create_scratch_folder(self.spark, "batch")
        batch_df.write.parquet(scratch_folder.path)
        self.take_in(
            self.spark.read.schema(batch_df.schema).parquet(scratch_folder.path),
            batch_id,
        )
        scratch_folder.remove()


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"
