"""Operators on the vertices (`id`, `kind`, `name`, `associations`) of a saved graph.

A saved graph is used as is: adjacency lists are directed, and an edge to an id that has no
line of its own is a dangling edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count, explode

from castweave.functions.adjacency import TITLE, longest_list
from castweave.functions.text import longest_text
from castweave.plans.skew import prepare_lookup_table, collect_sorted_lists
from castweave.plans.snapshots import table_snapshot
from castweave.sources.adjacency import scan_adjacency


def merge_vertices(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate the well-formed lines into one vertex per id, with its `line_count`.

    If an id has several lines, the longest name and the longest adjacency list are selected independently.
    Lists are never combined.
    """
    valid_lines = scan_adjacency(lines, strict).filter("status = 'ok'")
    return valid_lines.groupBy("id", "kind").agg(
        longest_text("name").alias("name"),
        longest_list("associations").alias("associations"),
        count("*").alias("line_count"),
    )


def load_vertices(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Materialise the result of `merge_vertices` so that the text is parsed only once."""
    return table_snapshot(merge_vertices(lines, strict)).frame


def get_listed_edges(vertices: DataFrame) -> DataFrame:
    """Return one edge (`id`, `kind`, `neighbour`) per distinct entry in each vertex's adjacency list."""
    return vertices.select(
        "id", "kind", explode(array_distinct("associations")).alias("neighbour")
    )


def get_bipartite_edges(vertices: DataFrame) -> DataFrame:
    """Return the traversable edges: those from a person vertex to a title vertex, or vice versa."""
    neighbours = vertices.selectExpr("id AS neighbour", "kind AS neighbour_kind")
    return (
        get_listed_edges(vertices)
        .join(neighbours, "neighbour")
        .filter("kind != neighbour_kind")
        .drop("neighbour_kind")
    )


def get_undirected_links(vertices: DataFrame) -> DataFrame:
    """Return the distinct (`title_id`, `person_id`) vertex pairs with an edge in either direction."""
    is_title = f"kind = '{TITLE}'"
    pair_exprs = [
        f"if({is_title}, id, neighbour) AS title_id",
        f"if({is_title}, neighbour, id) AS person_id",
    ]
    return get_bipartite_edges(vertices).selectExpr(*pair_exprs).distinct()


def explode_associations(vertices: DataFrame) -> DataFrame:
    """Explode adjacency lists into `src` to `dst` edges, with vertex names and an occurrence count (`times`)."""
    edges = vertices.selectExpr(
        "id AS src", "name AS src_name", "explode(associations) AS dst"
    )
    return (
        edges.groupBy("src", "dst", "src_name")
        .agg(count("*").alias("times"))
        .join(
            vertices.selectExpr("id AS dst", "name AS dst_name", "true AS is_vertex"),
            "dst",
            "left",
        )
        .selectExpr(
            "src",
            "dst",
            "times",
            "src_name",
            "dst_name",
            "is_vertex IS NULL AS dead_end",
        )
    )


def reverse_title_lists(vertices: DataFrame) -> DataFrame:
    """Invert the title adjacency lists into `title_ids` per person; `agrees` flags a match with the person's list."""
    title_edges = vertices.filter(col("kind") == TITLE).selectExpr(
        "id AS title_id", "explode(associations) AS person_id"
    )
    person_lists = vertices.selectExpr(
        "id AS person_id",
        "name",
        "sort_array(array_distinct(associations)) AS own_titles",
    )
    return (
        collect_sorted_lists(title_edges, "person_id", "title_id")
        .join(person_lists, "person_id", "left")
        .selectExpr(
            "person_id",
            "name",
            "entries AS title_ids",
            "array_distinct(entries) = own_titles AS agrees",
        )
    )


def lookup_vertices_by_id(vertices: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the vertices whose `id` occurs in `ids`."""
    return vertices.join(ids.select("id").distinct(), "id", "semi")


def lookup_vertices_by_name(vertices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the vertices that exactly match a `name` in `requests`, with vertex and request counts per name."""
    request_counts = requests.groupBy("name").agg(count("*").alias("times_asked"))
    name_counts = vertices.groupBy("name").agg(count("*").alias("namesake_count"))
    return vertices.join(
        prepare_lookup_table(name_counts.join(request_counts, "name")), "name"
    ).selectExpr(
        "id",
        "kind",
        "name",
        "bigint(size(associations)) AS entry_count",
        "namesake_count",
        "times_asked",
    )
