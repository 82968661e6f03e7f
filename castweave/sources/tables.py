"""Schemas and readers for the input tables, each stored as `<name>.parquet` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = LongType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_columns(names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), _TEXT)


_REQUEST_SCHEMA = _build_schema(
    request_id=_NUMBER,
    asked_at=_INSTANT,
    **_string_columns("source_name source_title target_name target_title"),
)

SCHEMAS = {
    "titles": _build_schema(
        **_string_columns(
            "title_id title_type primary_title original_title is_adult start_year end_year runtime_minutes genres"
        )
    ),
    "credits": _build_schema(
        **_string_columns("title_id billing person_id category job character_names")
    ),
    "people": _build_schema(
        **_string_columns(
            "person_id primary_name birth_year death_year professions known_for"
        )
    ),
    "ratings": _build_schema(
        title_id=_TEXT, average_rating=DecimalType(3, 1), num_votes=IntegerType()
    ),
    "title_crews": _build_schema(**_string_columns("title_id directors writers")),
    "requests": _REQUEST_SCHEMA,
    "credit_changes": _build_schema(
        change_id=_NUMBER,
        changed_at=_INSTANT,
        logged_at=_INSTANT,
        **_string_columns("change_kind title_id person_id category"),
    ),
    "dump_lines": _build_schema(
        line_id=_NUMBER,
        file_kind=_TEXT,
        file_name=_TEXT,
        line_no=_NUMBER,
        exported_at=_INSTANT,
        delivered_at=_INSTANT,
        line_text=_TEXT,
    ),
    "adjacency_lines": _build_schema(line_id=_NUMBER, file_name=_TEXT, line_text=_TEXT),
    "adjacency_requests": _REQUEST_SCHEMA,
    # Only the key columns of the order tables are read.
    "lineitem": _build_schema(l_orderkey=_NUMBER, l_partkey=_NUMBER),
    "orders": _build_schema(o_orderkey=_NUMBER),
    "part": _build_schema(p_partkey=_NUMBER),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a stream; files added later are picked up in subsequent micro-batches."""
    # The file source requires a directory or a glob. Using a glob lets the path match a single file too.
    glob_pattern = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_pattern)
    )
