"""Shortest-path queries for a single pair of people or a batch of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castweave.jobs import search as jobs
from castweave.operators import chains, landmarks
from castweave.operators.catalog import Catalog
from castweave.operators.resolution import join_link_names, resolve_requests
from castweave.plans.snapshots import snapshot
from castweave.queries.defaults import (
    END_TITLE_ID,
    SAVED_SOURCE,
    SAVED_TARGET,
    SOURCE_ID,
    START_TITLE_ID,
    TARGET_ID,
    create_output_folder,
)
from castweave.sources.adjacency import restore_graph
from castweave.sources.files import publish_table
from castweave.sources.reports import ReportStore
from castweave.sources.tables import read_table


def _read_saved_graph_and_requests(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "adjacency_lines"), read_table(
        spark, folder, "adjacency_requests"
    )


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Find and report a shortest path between two people, looked up by name and title in the saved graph's files."""
    graph_folder = create_output_folder(spark, "graph")
    restore_graph(read_table(spark, folder, "adjacency_lines"), graph_folder)
    return jobs.connect_people(
        spark,
        graph_folder,
        *SAVED_SOURCE,
        *SAVED_TARGET,
        report_folder=create_output_folder(spark, "reports"),
        quarantine_folder=create_output_folder(spark, "quarantine"),
    )


def degrees_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Answer all requests against the saved graph and write the results to a table."""
    lines, requests = _read_saved_graph_and_requests(spark, folder)
    output_folder = create_output_folder(spark, "batch")
    return jobs.answer_requests(
        lines,
        requests,
        f"{output_folder}/answers",
        quarantine_folder=f"{output_folder}/quarantine",
    )


def path_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a human-readable report for each request whose people resolve in the saved graph."""
    lines, requests = _read_saved_graph_and_requests(spark, folder)
    return (
        jobs.load_search_engine(lines)
        .answer(requests)
        .select("request_id", "report")
        .dropna()
    )


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store the saved graph's reports, keyed by the two people's names, and read them back."""
    return jobs.export_reports(
        *_read_saved_graph_and_requests(spark, folder),
        create_output_folder(spark, "reports"),
    ).read()


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved graph's reports as one plain text file each and read them back."""
    store = jobs.export_reports(
        *_read_saved_graph_and_requests(spark, folder),
        create_output_folder(spark, "reports"),
    )
    return store.hand_out(create_output_folder(spark, "report-files"))


def catalog_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save a graph from the catalog, then answer all requests against it."""
    requests = read_table(spark, folder, "requests")
    answers = jobs.build_and_answer(
        Catalog.read(spark, folder), requests, create_output_folder(spark, "run")
    )
    return answers.drop("report")


def shortest_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices on one shortest path between two titles."""
    catalog = Catalog.read(spark, folder)
    path = chains.shortest_path(
        catalog.graph().from_titles(), catalog.title(START_TITLE_ID), END_TITLE_ID
    )
    return path.join(catalog.names, "id").select("hop", "id", "kind", "name")


def all_shortest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every link on any shortest path between two people, to show all alternative paths."""
    catalog = Catalog.read(spark, folder)
    return chains.find_shortest_path_links(
        catalog.graph(), catalog.person(SOURCE_ID), TARGET_ID
    )


def request_degree_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return an upper bound on the degrees of separation for each resolved request, using a saved landmark index."""
    catalog = Catalog.read(spark, folder)
    graph = catalog.graph()
    resolved = resolve_requests(
        join_link_names(graph.links, catalog.names),
        read_table(spark, folder, "requests"),
    )
    pairs = snapshot(resolved.dropna()).frame
    requested_people = pairs.selectExpr(
        "explode(array(source_id, target_id)) AS person_id"
    )
    index = publish_table(
        landmarks.build_landmark_index(graph, requested_people),
        create_output_folder(spark, "landmarks"),
    )
    return landmarks.estimate_degrees(index, pairs)
