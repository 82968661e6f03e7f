"""Command-line interface: `python -m castweave --help`, or `spark-submit castweave/__main__.py ...` on a cluster."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from castweave.jobs import build, search
from castweave.jobs.degree_table import publish_degree_table
from castweave.operators.catalog import Catalog
from castweave.operators.history import get_pairs_as_of
from castweave.operators.traversal import MAX_DEGREES
from castweave.plans.snapshots import temporary_steps
from castweave.queries import find_queries
from castweave.session import open_session
from castweave.sources.adjacency import read_lines
from castweave.sources.files import publish_table
from castweave.sources.reports import ReportStore
from castweave.sources.tsv import project_tsv

_Command = Callable[[SparkSession, argparse.Namespace], int]


def _run_build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and save a graph from tab-separated title, credit and person files."""
    input_paths = (args.titles, args.credits, args.people)
    build.build_graph_from_files(
        spark,
        *input_paths,
        args.graph,
        header=not args.no_header,
        single_file=args.single_file,
    )
    return 0


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the graph as of a given timestamp, from a folder of tables and a saved credit history."""
    as_of = args.instant if args.instant.tzinfo else args.instant.replace(tzinfo=UTC)
    credits = get_pairs_as_of(spark.read.parquet(args.history), as_of)
    build.build_graph(
        replace(Catalog.read(spark, args.tables), credits=credits), args.graph
    )
    return 0


def _run_project(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert tab-separated files of any schema to a Parquet table of each key and the fields that are not dropped."""
    publish_table(
        project_tsv(spark, args.files, args.drop, header=not args.no_header),
        args.output,
    )
    return 0


def _run_connect(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print a shortest path between two people, each identified by name and one of their titles."""
    endpoints = (
        args.source_name,
        args.source_title,
        args.target_name,
        args.target_title,
    )
    answer = search.connect_people(
        spark,
        args.graph,
        *endpoints,
        report_folder=args.report_folder,
        max_degrees=args.max_degrees,
        strict=args.strict,
        quarantine_folder=args.quarantine,
    ).first()
    print(answer.report or answer.status)
    return 0 if answer.report else 1


def _run_answer(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer a Parquet table of requests, and save the answers as a new table."""
    search.answer_requests(
        read_lines(spark, args.graph),
        spark.read.parquet(args.requests),
        args.answers,
        max_degrees=args.max_degrees,
        strict=args.strict,
        quarantine_folder=args.quarantine,
    )
    return 0


def _run_export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer a Parquet table of requests, and add their reports to a report store."""
    lines = read_lines(spark, args.graph)
    requests = spark.read.parquet(args.requests)
    search.export_reports(lines, requests, args.reports, args.max_degrees)
    return 0


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print one report from a report store."""
    report = ReportStore(spark, args.reports).fetch(args.report_name)
    print(report or "no such report")
    return 0 if report else 1


def _run_write_report_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write each report in a report store to its own text file."""
    ReportStore(spark, args.reports).hand_out(args.output, args.names)
    return 0


def _run_degrees(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish every person's degrees of separation from one person id. Rerun to resume an interrupted job."""
    publish_degree_table(
        Catalog.read(spark, args.tables), args.source_id, args.output, args.max_degrees
    )
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a predefined query over a folder of tables, and show or save its result."""
    result = find_queries()[args.name](spark, args.tables)
    if args.output:
        publish_table(result, args.output)
    else:
        result.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="castweave", description="Find how people are connected through titles."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local threads instead of the configured master",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    build_parser = add_command(
        "build", _run_build, "graph", "titles", "credits", "people"
    )
    build_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file per half; for small graphs",
    )
    rebuild_parser = add_command("rebuild", _run_rebuild, "graph", "tables", "history")
    rebuild_parser.add_argument(
        "instant",
        type=datetime.fromisoformat,
        help="in ISO 8601; UTC unless it says otherwise",
    )
    project_parser = add_command("project", _run_project, "files", "output")
    project_parser.add_argument(
        "--drop", type=int, nargs="*", default=[], help="positions of fields, from 0"
    )
    connect_parser = add_command(
        "connect",
        _run_connect,
        "graph",
        "source_name",
        "source_title",
        "target_name",
        "target_title",
    )
    connect_parser.add_argument(
        "--report-folder", help="also save the report there as Source_Target.txt"
    )
    answer_parser = add_command("answer", _run_answer, "graph", "requests", "answers")
    export_parser = add_command("export", _run_export, "graph", "requests", "reports")
    add_command("fetch", _run_fetch, "reports", "report_name")
    add_command("hand-out", _run_write_report_files, "reports", "output").add_argument(
        "--names", nargs="+", help="only these reports"
    )
    degrees_parser = add_command(
        "degrees", _run_degrees, "tables", "source_id", "output"
    )
    query_parser = add_command("query", _run_query, "tables")
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="save the result there as a new Parquet table"
    )
    for subparser in (build_parser, project_parser):
        subparser.add_argument(
            "--no-header", action="store_true", help="the files start with data"
        )
    for subparser in (connect_parser, answer_parser):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a malformed line of the graph",
        )
        subparser.add_argument(
            "--quarantine", help="save the malformed lines of the graph there"
        )
    for subparser in (connect_parser, answer_parser, export_parser, degrees_parser):
        subparser.add_argument(
            "--max-degrees", type=int, default=MAX_DEGREES, help="default: %(default)s"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status: 1 for an unknown person or report, 2 for an unusable path."""
    args = _build_parser().parse_args(argv)
    try:
        with temporary_steps():
            return args.run(spark or open_session(args.cores), args)
    except (FileExistsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 2
