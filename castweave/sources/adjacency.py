"""Read and write saved graphs: a folder with one subfolder of adjacency list files for titles and one for people."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    explode,
    format_string,
    get,
    lit,
    size,
    when,
)

from castweave.functions.adjacency import (
    KIND_PREFIXES,
    PERSON,
    TITLE,
    format_adjacency_line,
    is_list,
    get_vertex_kind,
    parse_list,
)
from castweave.functions.text import is_present, known, split_tsv_fields
from castweave.sources.files import publishing

# Subfolder of a saved graph for each vertex kind.
KIND_FOLDERS = {TITLE: "joinedTitles", PERSON: "joinedCrew"}


def get_kind_folder(graph_folder: str, kind: str) -> str:
    return f"{graph_folder}/{KIND_FOLDERS[kind]}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under a folder into a `line_text` column."""
    return spark.read.text(folder, recursiveFileLookup=True).toDF("line_text")


def scan_adjacency(
    lines: DataFrame, strict: bool = False, prefixes: Mapping[str, str] = KIND_PREFIXES
) -> DataFrame:
    """Parse `line_text` into `id`, `name`, `kind` and `associations`.

    `status` is the first match among short, no_id, bad_list and ok, and the parsed columns
    are null unless it is ok. With `strict`, any other status fails the job.
    """
    vertex_id, name, raw_associations = (
        get("fields", position) for position in range(3)
    )
    status = (
        when(size("fields") < 3, "short")
        .when(~is_present(vertex_id), "no_id")
        .when(~is_list(raw_associations), "bad_list")
        .otherwise("ok")
    )
    # Emit the fields through a generator so each line is split once; a plain column would be
    # inlined into, and re-evaluated by, every filter on the status.
    scanned = lines.withColumn(
        "fields", explode(array(split_tsv_fields("line_text")))
    ).withColumn("status", status)
    is_valid = col("status") == "ok"
    if strict:
        error_message = format_string(
            "malformed adjacency line (%s): %s", "status", "line_text"
        )
        scanned = scanned.filter(assert_true(is_valid, error_message).isNull())
    parsed_columns = {
        "id": vertex_id,
        "name": known(name),
        "kind": get_vertex_kind(vertex_id, prefixes),
        "associations": parse_list(raw_associations),
    }
    return scanned.withColumns(
        {column: when(is_valid, value) for column, value in parsed_columns.items()}
    ).drop("fields")


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that a search quarantines, each with its `reason`."""
    return (
        scan_adjacency(lines)
        .filter("status != 'ok'")
        .select(*lines.columns, col("status").alias("reason"))
    )


def read_graph(spark: SparkSession, graph_folder: str) -> DataFrame:
    """Read the vertices saved by `write_graph`. `kind` comes from the subfolder, regardless of the id prefix."""
    vertex_dfs = [
        scan_adjacency(
            read_lines(spark, get_kind_folder(graph_folder, kind)), strict=True
        ).withColumn("kind", lit(kind))
        for kind in KIND_FOLDERS
    ]
    return reduce(DataFrame.unionByName, vertex_dfs).select(
        "kind", "id", "name", "associations"
    )


def _write_lines(vertices: DataFrame, folder: str, single_file: bool) -> None:
    lines = vertices.select(format_adjacency_line("id", "name", "associations"))
    (lines.repartition(1) if single_file else lines).write.text(folder)


def write_vertices(
    vertices: DataFrame, graph_folder: str, kind: str, single_file: bool = False
) -> None:
    """Write vertices (`id`, `name`, `associations`) to the graph's subfolder for `kind`.

    `single_file` writes all lines from one task, so it is meant for small graphs.
    """
    with publishing(
        vertices.sparkSession, get_kind_folder(graph_folder, kind)
    ) as staging_path:
        _write_lines(vertices, staging_path, single_file)


def write_graph(
    vertices: DataFrame, graph_folder: str, single_file: bool = False
) -> None:
    """Write vertices of both kinds to a new graph folder, publishing both subfolders atomically."""
    with publishing(vertices.sparkSession, graph_folder) as staging_path:
        for kind in KIND_FOLDERS:
            _write_lines(
                vertices.filter(col("kind") == kind),
                get_kind_folder(staging_path, kind),
                single_file,
            )


def restore_graph(lines: DataFrame, graph_folder: str) -> None:
    """Restore a graph folder from a table of archived lines (`file_name`, `line_text`), writing them unchanged."""
    kind_by_file = when(
        col("file_name").startswith(KIND_FOLDERS[PERSON]), PERSON
    ).otherwise(TITLE)
    with publishing(lines.sparkSession, graph_folder) as staging_path:
        for kind in KIND_FOLDERS:
            lines.filter(kind_by_file == kind).select("line_text").write.text(
                get_kind_folder(staging_path, kind)
            )
