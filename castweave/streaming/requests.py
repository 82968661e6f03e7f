"""Streaming jobs for connection requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from castweave.functions.clock import utc_day
from castweave.functions.text import is_present
from castweave.operators.answers import Answerer
from castweave.operators.traversal import MAX_DEGREES
from castweave.plans.skew import top_n_per_group
from castweave.sources.keyed_table import KeyedTable
from castweave.streaming.job import StreamJob, batch_label


class RequestAnswers(StreamJob):
    """Appends one answer per request to the `answers` table. All batches reuse the same prebuilt graph."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        answerer: Answerer,
        max_degrees: int = MAX_DEGREES,
    ) -> None:
        super().__init__(spark, folder)
        self._answerer = answerer
        self._max_degrees = max_degrees

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(
            "answers",
            self._answerer.connect(batch_df, self._max_degrees).drop("path"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.appended("answers")


class RequestTrends(StreamJob):
    """Maintains request counts per UTC day and target name in the `counts` table."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, names_per_day: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self._names_per_day = names_per_day
        self.counts = KeyedTable(spark, f"{folder}/counts", ["asked_on", "target_name"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(is_present("target_name"))
        by_day_and_target = valid_df.groupBy(
            utc_day("asked_at").alias("asked_on"), "target_name"
        )
        return by_day_and_target.agg(count("*").alias("request_count"))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_df, batch_label(batch_id))

    def result(self) -> DataFrame:
        """Return the most requested target names per day, with their rank in `place`."""
        order_by = [desc("request_count"), "target_name"]
        top_names_df = top_n_per_group(
            self.counts.read(), ["asked_on"], order_by, self._names_per_day
        )
        return top_names_df.select("asked_on", "place", "target_name", "request_count")
