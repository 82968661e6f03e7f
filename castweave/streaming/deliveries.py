"""Streaming ingestion of raw file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from castweave.sources.tsv import (
    FILE_KINDS,
    HEADER,
    OK,
    get_accepted_records,
    get_rejected_lines,
    scan_lines,
)
from castweave.streaming.job import StreamJob

_FILE_KEY = ["file_name", "file_kind"]


class DeliveryIngest(StreamJob):
    """Appends valid records to one table per file kind, rejected lines to `quarantine`, and counts to `tallies`."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Treat the first line as the header even if the file kind is unknown.
        return scan_lines(stream_df).withColumn(
            "status", when(col("line_no") == 1, HEADER).otherwise(col("status"))
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        for kind in FILE_KINDS:
            self.append(
                kind,
                get_accepted_records(
                    batch_df, kind, "line_id", "file_name", "exported_at"
                ),
                batch_id,
            )
        self.append("quarantine", get_rejected_lines(batch_df), batch_id)
        status_counts_df = batch_df.groupBy(*_FILE_KEY, "status").agg(
            count("*").alias("lines"), F.max("delivered_at").alias("delivered_at")
        )
        self.append("tallies", status_counts_df, batch_id)

    def result(self) -> DataFrame:
        """Return each file's header, accepted and rejected line counts, and its latest delivery time."""
        status = col("status")
        conditions = {
            "header": status == HEADER,
            "accepted": status == OK,
            "rejected": ~status.isin(HEADER, OK),
        }
        line_counts = [
            F.sum(cond.cast("int") * col("lines")).alias(f"{name}_lines")
            for name, cond in conditions.items()
        ]
        return (
            self.appended("tallies")
            .groupBy(_FILE_KEY)
            .agg(*line_counts, F.max("delivered_at").alias("delivered_at"))
        )
