"""Ingestion queries that parse raw deliveries and project the catalog to the columns the graph needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from castweave.operators import catalog
from castweave.operators.history import build_credit_periods
from castweave.queries.defaults import create_output_folder
from castweave.sources.files import publish_table
from castweave.sources.tables import read_table
from castweave.sources.tsv import (
    UNUSED_POSITIONS,
    drop_positions,
    project_tsv,
    scan_lines,
    write_tsv,
)


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw line with a status that separates valid records from headers and malformed lines."""
    scanned = scan_lines(read_table(spark, folder, "dump_lines"))
    return scanned.select(
        "line_id", "status", "field_count", "record_id", "field_values"
    )


def drop_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Project raw lines to their key and the fields the graph needs."""
    return drop_positions(read_table(spark, folder, "dump_lines")).select(
        "line_id", "file_kind", "record_id", "kept"
    )


def tsv_file_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Read ratings (without vote counts) and each title's directors from TSV files with no declared schema."""

    def export_and_project(
        table_name: str, dropped_positions: tuple[int, ...], header: bool
    ) -> DataFrame:
        path = create_output_folder(spark, table_name)
        write_tsv(read_table(spark, folder, table_name), path, header)
        return project_tsv(spark, path, dropped_positions, header).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )

    return export_and_project("ratings", UNUSED_POSITIONS["ratings"], True).union(
        export_and_project("title_crews", (0, 2), False)
    )


def project_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and name of each title."""
    return catalog.project_titles(read_table(spark, folder, "titles"))


def project_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and name of each person."""
    return catalog.project_people(read_table(spark, folder, "people"))


def project_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return a (title, person) pair for each credit that has both ids."""
    return catalog.project_credits(read_table(spark, folder, "credits"))


def crew_credit_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge credits with the director and writer lists and publish one table of (title, person) pairs."""
    pairs = catalog.merge_crew_credits(
        read_table(spark, folder, "credits"), read_table(spark, folder, "title_crews")
    )
    return publish_table(pairs, create_output_folder(spark, "pairs"))


def credit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validity periods of each credited pair, so the graph can be rebuilt as of any earlier time."""
    periods = build_credit_periods(
        read_table(spark, folder, "credits"),
        read_table(spark, folder, "credit_changes"),
    )
    return publish_table(periods, create_output_folder(spark, "history"))
