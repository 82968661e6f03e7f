"""Queries that read, validate and traverse a saved graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from castweave.jobs.build import repair_graph
from castweave.operators import audits, chains, degrees, resolution, vertices
from castweave.operators.graph import Graph
from castweave.operators.traversal import expand_frontier
from castweave.plans.snapshots import snapshot
from castweave.queries.defaults import SAVED_SOURCE_ID, create_output_folder
from castweave.sources.adjacency import scan_adjacency
from castweave.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adjacency_lines")


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "adjacency_requests")


def _vertices(spark: SparkSession, folder: str) -> DataFrame:
    return vertices.load_vertices(_lines(spark, folder))


def _select_source(vertices_df: DataFrame) -> DataFrame:
    return vertices_df.filter(col("id") == SAVED_SOURCE_ID).select("id")


def _build_named_links(vertices_df: DataFrame) -> DataFrame:
    return resolution.join_link_names(
        Graph.of_alternating_edges(vertices.get_bipartite_edges(vertices_df)).links,
        vertices_df,
    )


def _resolve_requested_people(
    spark: SparkSession, folder: str, vertices_df: DataFrame
) -> DataFrame:
    resolved_sides = resolution.resolve_sides(
        _build_named_links(vertices_df), _read_requests(spark, folder)
    )
    return resolved_sides.selectExpr("person_id AS id").dropna().distinct()


def adjacency_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each adjacency line into a vertex, or flag it with an error status."""
    return scan_adjacency(_lines(spark, folder)).select(
        "line_id", "status", "id", "name", "kind", "associations"
    )


def merge_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate vertices by id, keeping the longest name and the longest adjacency list."""
    return vertices.merge_vertices(_lines(spark, folder))


def explode_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Explode adjacency lists, such as casts and filmographies, into a directed edge list with names."""
    return vertices.explode_associations(_vertices(spark, folder))


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each person's titles by reversing the title edges, and compare them with the person's adjacency list."""
    return vertices.reverse_title_lists(_vertices(spark, folder))


def graph_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find integrity defects in the saved graph that cause searches to miss paths."""
    return audits.find_graph_defects(_vertices(spark, folder))


def graph_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write a repaired copy of the graph with no asymmetric or dangling edges, and return its vertices."""
    return repair_graph(_lines(spark, folder), create_output_folder(spark, "graph"))


def vertices_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every person or title whose name appears in a request."""
    request_sides = resolution.explode_request_sides(_read_requests(spark, folder))
    return vertices.lookup_vertices_by_name(_vertices(spark, folder), request_sides)


def vertex_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Look up by id the vertex of each person that a request resolves to."""
    vertices_df = _vertices(spark, folder)
    return vertices.lookup_vertices_by_id(
        vertices_df, _resolve_requested_people(spark, folder, vertices_df)
    ).drop("line_count")


def person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all candidate people for each side of a request."""
    return resolution.find_person_candidates(
        _build_named_links(_vertices(spark, folder)), _read_requests(spark, folder)
    )


def candidate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate people for each side of a request, with 0 for no match."""
    resolved_sides = resolution.resolve_sides(
        _build_named_links(_vertices(spark, folder)), _read_requests(spark, folder)
    )
    return resolved_sides.select("request_id", "side", "candidate_count")


def frontier_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Run one BFS step from all requested people, returning each newly reached id with its minimum parent id."""
    vertices_df = _vertices(spark, folder)
    frontier = snapshot(_resolve_requested_people(spark, folder, vertices_df))
    candidates = Graph.of_edges(vertices.get_listed_edges(vertices_df)).follow(
        frontier, 0
    )
    return expand_frontier(
        candidates, frontier, {"parent_id": "min(id)", "parent_count": "count(1)"}
    )


def one_way_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Find people whose degrees of separation to and from the source differ due to incomplete adjacency lists."""
    vertices_df = _vertices(spark, folder)
    return degrees.find_asymmetric_degrees(
        vertices.get_bipartite_edges(vertices_df), _select_source(vertices_df)
    )
