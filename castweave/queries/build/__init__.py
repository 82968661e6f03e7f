"""Queries that build the graph from the catalog, save it and keep it up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castweave.functions.adjacency import PERSON, TITLE
from castweave.jobs import build as jobs
from castweave.operators import audits
from castweave.operators.build import build_adjacency_lists, group_credit_lists
from castweave.operators.catalog import (
    Catalog,
    project_credits,
    project_people,
    project_titles,
)
from castweave.queries.defaults import SOURCE_ID, create_output_folder
from castweave.sources.adjacency import read_lines, scan_adjacency
from castweave.sources.tables import read_table
from castweave.sources.tsv import write_tsv


def _read_credit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return project_credits(read_table(spark, folder, "credits"))


def _export_to_tsv(spark: SparkSession, folder: str, table: str) -> str:
    """Export the table as TSV files to a new folder and return its path."""
    path = create_output_folder(spark, table)
    write_tsv(read_table(spark, folder, table), path)
    return path


def _described(lines: DataFrame, id_column: str) -> DataFrame:
    columns = (
        f"id AS {id_column}",
        "bigint(size(associations)) AS entry_count",
        "line_text AS line",
    )
    return scan_adjacency(lines).selectExpr(*columns)


def people_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credited person ids for each title id, sorted ascending and including duplicates."""
    return group_credit_lists(_read_credit_pairs(spark, folder), TITLE).toDF(
        "title_id", "person_ids"
    )


def titles_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credited title ids for each person id, sorted ascending and including duplicates."""
    return group_credit_lists(_read_credit_pairs(spark, folder), PERSON).toDF(
        "person_id", "title_ids"
    )


def title_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and adjacency list of each catalog title that has credits."""
    return build_adjacency_lists(
        project_titles(read_table(spark, folder, "titles")),
        _read_credit_pairs(spark, folder),
        TITLE,
    )


def person_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and adjacency list of each catalog person who has credits."""
    return build_adjacency_lists(
        project_people(read_table(spark, folder, "people")),
        _read_credit_pairs(spark, folder),
        PERSON,
    )


def adjacency_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog's full graph and read its adjacency lines back."""
    graph_folder = create_output_folder(spark, "graph")
    jobs.build_graph(Catalog.read(spark, folder), graph_folder)
    return read_lines(spark, graph_folder)


def title_adjacency_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and return each title's adjacency line from title and credit TSV files."""
    paths = (_export_to_tsv(spark, folder, table) for table in ("titles", "credits"))
    return _described(
        jobs.build_title_lists(spark, *paths, create_output_folder(spark, "graph")),
        "title_id",
    )


def person_adjacency_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and return each person's adjacency line from person and credit TSV files."""
    paths = (_export_to_tsv(spark, folder, table) for table in ("people", "credits"))
    return _described(
        jobs.build_person_lists(spark, *paths, create_output_folder(spark, "graph")),
        "person_id",
    )


def graph_build_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the graph from a raw dump that includes malformed lines, and return its vertices."""
    dump_lines = read_table(spark, folder, "dump_lines")
    return jobs.build_graph_from_dump(
        dump_lines,
        create_output_folder(spark, "graph"),
        create_output_folder(spark, "quarantine"),
    )


def vertex_union(spark: SparkSession, folder: str) -> DataFrame:
    """Publish people and titles as one vertex table, along with an edge table, for downstream graph jobs."""
    return jobs.publish_graph_tables(
        Catalog.read(spark, folder), create_output_folder(spark, "graph-tables")
    )


def neighbourhood_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the vertices within two degrees of the source as a self-contained subgraph."""
    return jobs.export_neighbourhood(
        Catalog.read(spark, folder), SOURCE_ID, create_output_folder(spark, "extract")
    )


def build_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the unknown, missing and uncredited ids that the build drops or leaves dangling."""
    return audits.audit_build_losses(Catalog.read(spark, folder))


def list_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count people and titles by number of links, to show the graph's skew."""
    return audits.list_size_distribution(Catalog.read(spark, folder))
