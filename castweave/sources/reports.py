"""Report storage: a table that holds any number of reports, and export to one text file per report."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    when,
)

from castweave.functions.reports import NO_PATH_REPORT
from castweave.plans.settings import get_shuffle_partitions
from castweave.plans.snapshots import table_snapshot
from castweave.sources.files import make_folder, write_small_file
from castweave.sources.keyed_table import KeyedTable

# Characters that could allow path traversal, hide a file or make a path invalid.
_UNSAFE_FILE_NAME_PATTERN = r"[%/\\:\p{Cc}]|\A[._]"
_MAX_FILE_NAME_LENGTH = 200


def report_file_name(report_name: Column) -> Column:
    """Return the report name if it is a safe file name, otherwise `<sanitized prefix>%<SHA-256 of the name>.txt`."""
    is_safe = ~report_name.rlike(_UNSAFE_FILE_NAME_PATTERN) & (
        octet_length(report_name) <= _MAX_FILE_NAME_LENGTH
    )
    prefix = regexp_replace(
        substring(report_name, 1, 30), _UNSAFE_FILE_NAME_PATTERN, "-"
    )
    return when(is_safe, report_name).otherwise(
        concat(prefix, lit("%"), sha2(report_name, 256), lit(".txt"))
    )


def _with_file_columns(reports: DataFrame) -> DataFrame:
    """Drop null reports, add `file_name`, and replace `report` with `content`, newline-terminated if a path was found."""
    content = when(col("report") == NO_PATH_REPORT, col("report")).otherwise(
        concat("report", lit("\n"))
    )
    non_null_reports = reports.filter("report IS NOT NULL")
    return non_null_reports.withColumns(
        {"file_name": report_file_name(col("report_name")), "content": content}
    ).drop("report")


def write_report_file(report: DataFrame, folder: str) -> None:
    """Write a single row (`report_name`, `report`) as UTF-8 text, overwriting any existing file. Skip a null report."""
    if row := _with_file_columns(report).first():
        write_small_file(report.sparkSession, f"{folder}/{row.file_name}", row.content)


def write_report_files(reports: DataFrame, folder: str) -> DataFrame:
    """Write uniquely named reports as one file each, directly in `folder`, leaving its other files untouched.

    Writes run on the executors, so the folder must be on shared storage that Arrow supports: a mount,
    HDFS or an object store. Task retries are idempotent. The result has the
    `file_name` of each report, with the `content` and `byte_count` as read back.
    """
    spark = reports.sparkSession
    files_df = _with_file_columns(reports)
    folder_uri = make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)

        def write_and_read_back(file_name: str, content: str) -> bytes:
            with file_system.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as file:
                file.write(content.encode())
            with file_system.open_input_stream(
                f"{root}/{file_name}", compression=None
            ) as file:
                return file.read()

        for batch in batches:
            contents = list(
                map(
                    write_and_read_back,
                    batch["file_name"].to_pylist(),
                    batch["content"].to_pylist(),
                )
            )
            yield batch.drop_columns(["content"]).append_column(
                "content", pa.array(contents, pa.string())
            )

    written_df = files_df.repartition(
        get_shuffle_partitions(spark), "file_name"
    ).mapInArrow(write_partition, files_df.schema)
    return table_snapshot(
        written_df.withColumn("byte_count", octet_length("content").cast("bigint"))
    ).frame


class ReportStore:
    """A table of reports keyed by name.

    Names are stored as column values rather than paths, so any name is safe and large numbers
    of reports do not cause a small files problem. Each write is clustered by name, which lets `fetch`
    skip nearly all row groups.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, key=["report_name"])

    def save(self, reports: DataFrame) -> None:
        """Upsert reports (`report_name`, `request_id`, `report`) by name."""
        self._table.merge(
            reports.repartitionByRange("report_name").sortWithinPartitions(
                "report_name"
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def fetch(self, report_name: str) -> str | None:
        row = self.read().filter(col("report_name") == report_name).first()
        return None if row is None else row.report

    def hand_out(self, folder: str, report_names: list[str] | None = None) -> DataFrame:
        """Export all reports, or only those in `report_names`, as text files; see `write_report_files`."""
        reports = self.read()
        if report_names is not None:
            reports = reports.filter(col("report_name").isin(report_names))
        return write_report_files(reports, folder)
