"""Data quality checks for a graph: records dropped by the build, structural defects and degree skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from castweave.functions.text import is_present
from castweave.operators.build import to_bidirectional_edges
from castweave.operators.catalog import Catalog, project_credits
from castweave.operators.vertices import get_listed_edges


def find_graph_defects(vertices: DataFrame) -> DataFrame:
    """Return one row per merged vertex and `defect` found, with the number of occurrences in `amount`."""
    vertex_defects = vertices.selectExpr(
        "id",
        "size(associations) - size(array_distinct(associations)) AS repeated_entry",
        "line_count - 1 AS repeated_line",
        "int(size(associations) = 0) AS empty_list",
        "int(name IS NULL) AS no_name",
    )
    edges = get_listed_edges(vertices)
    edge_defects = (
        edges.join(
            edges.selectExpr("neighbour AS id", "id AS neighbour"),
            ["id", "neighbour"],
            "anti",
        )
        .join(
            vertices.selectExpr("id AS neighbour", "true AS is_vertex"),
            "neighbour",
            "left",
        )
        .groupBy("id")
        .agg(
            expr("count_if(is_vertex IS NULL) AS dead_end"),
            expr("count(is_vertex) AS one_way"),
        )
    )
    vertex_defects, edge_defects = (
        df.unpivot("id", None, "defect", "amount")
        for df in (vertex_defects, edge_defects)
    )
    return vertex_defects.unionByName(edge_defects).filter("amount > 0")


def audit_build_losses(catalog: Catalog) -> DataFrame:
    """Return one row per `issue` and `id` that the build drops or leaves dangling, with its `credit_rows` count."""
    credit_counts = (
        to_bidirectional_edges(project_credits(catalog.credits))
        .groupBy("kind", "id")
        .count()
    )
    unmatched_df = (
        credit_counts.join(
            catalog.names.selectExpr("kind", "id", "true AS listed"),
            ["kind", "id"],
            "full",
        )
        .filter("listed IS NULL OR count IS NULL")
        .selectExpr(
            "concat(if(listed, 'uncredited_', 'unknown_'), kind) AS issue",
            "id",
            "coalesce(count, 0) AS credit_rows",
        )
    )
    invalid_credits = catalog.credits.filter(
        ~(is_present("title_id") & is_present("person_id"))
    )
    missing_id_df = invalid_credits.selectExpr(
        "'missing_id' AS issue", "'' AS id", "count(1) AS credit_rows"
    )
    return unmatched_df.unionByName(missing_id_df.filter("credit_rows > 0"))


def list_size_distribution(catalog: Catalog) -> DataFrame:
    """Return the degree distribution: per `kind`, the number of vertices with exactly and at least `list_size` links."""
    endpoints = to_bidirectional_edges(catalog.graph().links).selectExpr(
        "kind", "id", "1 AS links"
    )
    by_vertex = endpoints.unionByName(
        catalog.names.selectExpr("kind", "id", "0 AS links")
    ).groupBy("kind", "id")
    by_degree = by_vertex.agg(F.sum("links").alias("list_size")).groupBy(
        "kind", "list_size"
    )
    # n links yield fewer than sqrt(2n) + 1 distinct degrees, so the window partitions stay small.
    degree_desc_window = Window.partitionBy("kind").orderBy(desc("list_size"))
    return by_degree.agg(count("*").alias("vertex_count")).withColumn(
        "at_least_count", F.sum("vertex_count").over(degree_desc_window)
    )
