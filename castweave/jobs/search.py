"""Jobs that answer shortest-path requests from a saved graph."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from castweave.functions.reports import path_text, report_name
from castweave.jobs.build import build_graph
from castweave.operators.answers import Answerer, named_reports
from castweave.operators.catalog import Catalog
from castweave.operators.traversal import MAX_DEGREES
from castweave.operators.vertices import load_vertices
from castweave.plans.snapshots import snapshot
from castweave.sources.adjacency import get_malformed_lines, read_lines
from castweave.sources.files import exists, publish_table, ensure_paths_absent
from castweave.sources.keyed_table import KeyedTable
from castweave.sources.reports import ReportStore, write_report_file


def load_search_engine(
    lines: DataFrame, *, strict: bool = False, quarantine_folder: str | None = None
) -> Answerer:
    """Load adjacency lines into an `Answerer`.

    Malformed lines fail the job if `strict` is set and are skipped otherwise. If `quarantine_folder`
    is given, they are saved there with their rejection reason, in a new `run` partition per call.
    """
    vertices = load_vertices(lines, strict)
    if quarantine_folder is not None:
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        publish_table(get_malformed_lines(lines), f"{quarantine_folder}/run={run_id}")
    return Answerer.of_vertices(vertices)


def _build_answers_table(
    answerer: Answerer, requests: DataFrame, max_degrees: int
) -> DataFrame:
    return (
        answerer.answer(requests, max_degrees)
        .withColumn("path", path_text("path"))
        .drop("names")
    )


def connect_people(
    spark: SparkSession,
    graph_folder: str,
    source_name: str,
    source_title: str,
    target_name: str,
    target_title: str,
    report_folder: str | None = None,
    *,
    max_degrees: int = MAX_DEGREES,
    strict: bool = False,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Find a shortest path between two people and return the answer as a single-row DataFrame.

    If `report_folder` is given, the report is also saved there as `Source_Target.txt`, overwriting
    any existing file. No report is produced if either person is unknown.
    """
    answerer = load_search_engine(
        read_lines(spark, graph_folder),
        strict=strict,
        quarantine_folder=quarantine_folder,
    )
    request = spark.sql(
        "VALUES (0L, ?, ?, ?, ?) AS request (request_id, source_name, source_title, target_name, target_title)",
        args=[source_name, source_title, target_name, target_title],
    )
    answer = snapshot(
        _build_answers_table(answerer, request, max_degrees).drop("request_id")
    ).frame
    if report_folder is not None:
        name = report_name(lit(source_name), lit(target_name))
        write_report_file(
            answer.select(name.alias("report_name"), "report"), report_folder
        )
    return answer


def answer_requests(
    lines: DataFrame,
    requests: DataFrame,
    answers_folder: str,
    *,
    max_degrees: int = MAX_DEGREES,
    strict: bool = False,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Answer a table of requests from adjacency lines, save the answers as a new table and return it."""
    ensure_paths_absent(lines.sparkSession, answers_folder)
    answerer = load_search_engine(
        lines, strict=strict, quarantine_folder=quarantine_folder
    )
    return publish_table(
        _build_answers_table(answerer, requests, max_degrees), answers_folder
    )


def export_reports(
    lines: DataFrame,
    requests: DataFrame,
    reports_folder: str,
    max_degrees: int = MAX_DEGREES,
) -> ReportStore:
    """Upsert the report of every answered request into the report store, keyed by report name."""
    store = ReportStore(lines.sparkSession, reports_folder)
    store.save(
        named_reports(load_search_engine(lines).answer(requests, max_degrees), requests)
    )
    return store


def build_and_answer(
    catalog: Catalog, requests: DataFrame, folder: str, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Build the graph in `folder/graph`, answer the requests from it, and return the table `folder/answers`.

    A rerun on the same folder reuses the graph, which exists only if its build completed,
    and upserts its answers into the table by request id.
    """
    spark = requests.sparkSession
    graph_folder = f"{folder}/graph"
    if not exists(spark, graph_folder):
        build_graph(catalog, graph_folder)
    answerer = load_search_engine(read_lines(spark, graph_folder), strict=True)
    answers_table = KeyedTable(spark, f"{folder}/answers", key=["request_id"])
    answers_table.merge(_build_answers_table(answerer, requests, max_degrees))
    return answers_table.read()
