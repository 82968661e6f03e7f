"""Read and write raw TSV catalog files, which have positional fields, no quoting, and a null marker.

Lines are read as text and split here, because Spark's CSV reader skips blank lines and
accepts a short row whenever the missing column is not selected.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    lit,
    map_filter,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType

from castweave.functions.text import NULL_MARKER, is_present, known, split_tsv_fields
from castweave.plans.snapshots import snapshot
from castweave.sources.files import publishing
from castweave.sources.tables import SCHEMAS

# Positions of the required id fields, by file kind.
ID_POSITIONS = {"titles": (0,), "credits": (0, 2), "people": (0,), "ratings": (0,)}
FILE_KINDS = tuple(ID_POSITIONS)

# Positions of the fields the graph does not need, by file kind. The key is extracted separately.
UNUSED_POSITIONS = {
    "titles": (0, 1, 3, 4, 5, 6, 7, 8),
    "credits": (0, 1, 3, 4, 5),
    "people": (0, 2, 3, 4, 5),
    "ratings": (2,),
}

OK = "ok"
HEADER = "header"


def _select_by_file_kind(values_by_kind: Mapping[str, Column | int]) -> Column:
    return coalesce(
        *(
            when(col("file_kind") == kind, value)
            for kind, value in values_by_kind.items()
        )
    )


def _fields_to_columns(fields_col: str, kind: str) -> list[Column]:
    """Cast fields to the schema of `kind`. Schemas with numeric columns also get `unparsed`: failed casts as JSON."""
    raw_values = {
        column.name: known(get(fields_col, position))
        for position, column in enumerate(SCHEMAS[kind])
    }
    values = {
        column.name: raw_values[column.name].try_cast(column.dataType)
        for column in SCHEMAS[kind]
    }
    numeric_columns = [
        column.name for column in SCHEMAS[kind] if column.dataType != StringType()
    ]
    if numeric_columns:
        failed_casts = array(
            *(when(values[name].isNull(), raw_values[name]) for name in numeric_columns)
        )
        unparsed = map_filter(
            map_from_arrays(lit(numeric_columns), failed_casts),
            lambda _, text: text.isNotNull(),
        )
        values["unparsed"] = when(size(unparsed) > 0, to_json(unparsed))
    return [value.alias(name) for name, value in values.items()]


def _read_data_lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Read lines into a `value` column, skipping the first line of each file if `header` is set."""
    lines = spark.read.text(path)
    if not header:
        return lines
    lines = lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start = 0 AS in_first_block",
    )
    first_block_lines = lines.filter("in_first_block").select("file", "value")
    numbered_lines = first_block_lines.withColumn(
        "position", monotonically_increasing_id()
    )
    headers = snapshot(
        numbered_lines.groupBy("file").agg(min_by("value", "position").alias("value"))
    )
    # A scan has no line numbers, so remove all first-block lines equal to the header, then add back all but one.
    join_keys = ["file", "value"]
    header_duplicates = first_block_lines.join(
        headers.for_join(), join_keys, "semi"
    ).exceptAll(headers.frame)
    other_lines = lines.join(
        headers.for_join().withColumn("in_first_block", lit(True)),
        [*join_keys, "in_first_block"],
        "anti",
    )
    return other_lines.select("value").union(header_duplicates.select("value"))


def _read_fields(
    spark: SparkSession, path: str, header: bool, min_fields: int, row_label: str
) -> DataFrame:
    error_message = concat(
        lit(f"{row_label} has fewer than {min_fields} fields: "), "value"
    )
    split_lines = _read_data_lines(spark, path, header).withColumn(
        "fields", split_tsv_fields("value")
    )
    # Run the check in a generator so the optimizer cannot prune it or push it below the header removal.
    validated_fields = when(size("fields") >= min_fields, array("fields")).otherwise(
        raise_error(error_message)
    )
    return split_lines.select(explode(validated_fields).alias("fields"))


def read_tsv(
    spark: SparkSession, path: str, kind: str, header: bool = True
) -> DataFrame:
    """Read a file, or a folder of files with the same layout, using the schema of table `kind`.

    Missing values become null and extra fields are ignored. A row with too few fields fails the job,
    whichever columns are selected. With `header`, the first line of each file is skipped regardless of content.
    """
    return _read_fields(spark, path, header, len(SCHEMAS[kind]), f"{kind} row").select(
        _fields_to_columns("fields", kind)
    )


def project_tsv(
    spark: SparkSession,
    path: str,
    dropped_positions: Collection[int],
    header: bool = True,
) -> DataFrame:
    """Read files of any layout into `record_id` (field 0) and `kept` (the fields not in `dropped_positions`).

    Positions are zero-based and may be in any order. Values are left unchanged, extra fields are
    kept, and a line that lacks one of the positions fails the job.
    """
    if min(dropped_positions, default=0) < 0:
        raise ValueError("positions count from 0")
    fields_df = _read_fields(
        spark, path, header, max(dropped_positions, default=0) + 1, "line"
    )
    return fields_df.select(
        _project_id_and_fields(lit(list(dropped_positions)).cast("array<int>"))
    )


def _project_id_and_fields(dropped_positions: Column) -> list[Column]:
    remaining_fields = F.filter(
        "fields", lambda _, position: ~array_contains(dropped_positions, position)
    )
    return [get("fields", 0).alias("record_id"), remaining_fields.alias("kept")]


def write_tsv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a DataFrame as TSV files that `read_tsv` can read. Values must not contain tabs or line breaks."""
    with publishing(df.sparkSession, path) as staging_path:
        # The writer quotes a first field that starts with the comment character, so use a tab, which no field starts with.
        df.write.option("comment", "\t").csv(
            staging_path,
            sep="\t",
            header=header,
            quote="",
            escapeQuotes=False,
            nullValue=NULL_MARKER,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def scan_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Validate raw lines (`file_kind`, `line_no`, `line_text`) against the schema of their file kind.

    Adds `field_count` and `status`, which is the first match among unknown_kind, header, short,
    no_id and ok. Valid lines also get `record_id` and `field_values`. With
    `strict`, a short line fails the job.
    """
    expected_field_count = _select_by_file_kind(
        {kind: len(SCHEMAS[kind]) for kind in FILE_KINDS}
    )
    id_positions = _select_by_file_kind(
        {kind: lit(list(positions)) for kind, positions in ID_POSITIONS.items()}
    )
    status = (
        when(expected_field_count.isNull(), "unknown_kind")
        .when(col("line_no") == 1, HEADER)
        .when(size("fields") < expected_field_count, "short")
        .when(
            forall(id_positions, lambda position: is_present(get("fields", position))),
            OK,
        )
        .otherwise("no_id")
    )
    scanned = lines.withColumn("fields", split_tsv_fields("line_text")).withColumn(
        "status", status
    )
    if strict:
        error_message = concat(
            "file_kind", lit(" line has too few fields: "), "line_text"
        )
        scanned = scanned.filter(
            assert_true(col("status") != "short", error_message).isNull()
        )
    is_valid = col("status") == OK
    return scanned.withColumns(
        {
            "field_count": size("fields").cast("bigint"),
            "record_id": when(is_valid, get("fields", 0)),
            "field_values": when(
                is_valid, transform(F.slice("fields", 1, expected_field_count), known)
            ),
        }
    ).drop("fields")


def get_accepted_records(
    scanned: DataFrame, kind: str, *passthrough_columns: str
) -> DataFrame:
    """Return the valid lines of `kind` as rows of its table, preceded by `passthrough_columns`."""
    accepted = scanned.filter((col("file_kind") == kind) & (col("status") == OK))
    return accepted.select(
        *passthrough_columns, *_fields_to_columns("field_values", kind)
    )


def get_rejected_lines(scanned: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its `reason`."""
    rejected = scanned.filter(~col("status").isin(OK, HEADER))
    return rejected.selectExpr("line_id", "status AS reason", "file_kind", "line_text")


def drop_positions(
    lines: DataFrame,
    positions_by_kind: Mapping[str, Collection[int]] = UNUSED_POSITIONS,
) -> DataFrame:
    """Drop fields by zero-based position, specified per file kind in any order.

    Adds `record_id`, which is field 0 even if that field is dropped, and `kept`, the remaining
    fields unchanged. Headers and lines that lack one of the positions are filtered out.
    """
    dropped_positions = _select_by_file_kind(
        {
            kind: lit(list(positions)).cast("array<int>")
            for kind, positions in positions_by_kind.items()
        }
    )
    return (
        lines.filter((col("line_no") != 1) & col("file_kind").isin(*positions_by_kind))
        .withColumn("fields", split_tsv_fields("line_text"))
        .filter(size("fields") > coalesce(array_max(dropped_positions), lit(0)))
        .select(*lines.columns, *_project_id_and_fields(dropped_positions))
    )
