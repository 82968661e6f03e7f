"""Build the adjacency lists and the vertex and edge tables of the title-person graph from catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from castweave.functions.adjacency import PERSON, TITLE
from castweave.functions.text import longest_text
from castweave.operators.catalog import Catalog, project_credits
from castweave.plans.skew import collect_sorted_lists
from castweave.plans.snapshots import union_all

# Maps each vertex kind to the credit columns that hold its (vertex id, neighbour id).
_ENDPOINT_COLUMNS = {
    TITLE: ("title_id", "person_id"),
    PERSON: ("person_id", "title_id"),
}


def to_bidirectional_edges(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Expand each title-person pair into one edge per direction, with `kind`, `id`, `neighbour` and `passthrough_cols`."""
    edge_structs = [
        struct(
            lit(kind).alias("kind"),
            col(id_col).alias("id"),
            col(neighbour_col).alias("neighbour"),
        )
        for kind, (id_col, neighbour_col) in _ENDPOINT_COLUMNS.items()
    ]
    return pairs.select(inline(array(*edge_structs)), *passthrough_cols)


def group_credit_lists(pairs: DataFrame, kind: str) -> DataFrame:
    """Collect the neighbour ids of each title or person `id` into `associations`, sorted ascending with duplicates kept."""
    return collect_sorted_lists(pairs, *_ENDPOINT_COLUMNS[kind]).toDF(
        "id", "associations"
    )


def build_adjacency_lists(names: DataFrame, pairs: DataFrame, kind: str) -> DataFrame:
    """Build the vertices (`id`, `name`, `associations`) of one kind.

    A vertex requires a row in `names` and at least one pair. Neighbour ids are not validated, so an
    unknown id stays in the list as a dangling reference.
    """
    return names.select("id", "name").join(group_credit_lists(pairs, kind), "id")


def build_vertices(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the title and person vertices. `names` must have one row per `kind` and `id`."""
    return union_all(
        [
            build_adjacency_lists(
                names.filter(col("kind") == kind), pairs, kind
            ).withColumn("kind", lit(kind))
            for kind in _ENDPOINT_COLUMNS
        ]
    )


def deduplicate_names(names: DataFrame) -> DataFrame:
    """Keep the longest name per `kind` and `id`, since records may be delivered more than once."""
    return names.groupBy("kind", "id").agg(longest_text("name").alias("name"))


def build_edge_table(catalog: Catalog) -> DataFrame:
    """Return one directed edge per vertex and distinct neighbour.

    `times` is the number of credits for the edge, and `dead_end` is true when `dst` is not in the catalog.
    """
    pairs = (
        project_credits(catalog.credits)
        .groupBy("title_id", "person_id")
        .agg(count("*").alias("times"))
    )
    for table, kind in ((catalog.titles, TITLE), (catalog.people, PERSON)):
        pairs = pairs.join(
            table.selectExpr(f"{kind}_id", f"true AS has_{kind}"), f"{kind}_id", "left"
        )
    is_title = col("kind") == TITLE
    has_src = when(is_title, col("has_title")).otherwise(col("has_person"))
    has_dst = when(is_title, col("has_person")).otherwise(col("has_title"))
    edges = to_bidirectional_edges(pairs, "times", "has_title", "has_person").filter(
        has_src
    )
    return edges.withColumn("dead_end", has_dst.isNull()).selectExpr(
        "id AS src", "neighbour AS dst", "kind AS src_kind", "times", "dead_end"
    )


def build_vertex_table(catalog: Catalog, edges: DataFrame) -> DataFrame:
    """Return one row per credited title and person, with counts aggregated from the `build_edge_table` output."""
    edge_counts = edges.groupBy(
        col("src").alias("id"), col("src_kind").alias("kind")
    ).agg(
        F.sum("times").alias("entry_count"),
        count("*").alias("neighbour_count"),
        count_if("dead_end").alias("dead_end_count"),
    )
    return catalog.names.join(edge_counts, ["id", "kind"])
