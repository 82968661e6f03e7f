"""Connected components by graph contraction.

In each pass, every vertex merges into the nearby vertex with the lowest pseudo-random rank, and
the edges are relabelled to the remaining vertices. The graph shrinks by a constant factor per pass,
so the number of passes is logarithmic in its size and does not depend on its diameter.

Ranks stay fixed across passes. A low-ranked vertex has already absorbed many others, so it absorbs
the whole core in the next pass, whereas new ranks would select that vertex again only by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from castweave.operators.graph import LinkGraph
from castweave.plans.skew import prepare_lookup_table
from castweave.plans.snapshots import Snapshot, snapshot

# Number of additional merges that a vertex follows within one pass (pointer jumping).
_POINTER_JUMPS = 2

# Target bytes per partition. The data shrinks quickly between passes, so partitions are coalesced to this size.
_PARTITION_SIZE = 1 << 20


def label_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `vertices`, holding the `id` of one member of the component.

    `edges` has `id` and `neighbour` columns and is treated as undirected.
    """
    remaining_edges = snapshot(_to_undirected_edges(edges))
    merges_by_pass: list[Snapshot] = []
    while remaining_edges.rows:
        merges = _find_contractions(remaining_edges)
        merges_by_pass.append(merges)
        contracted = _relabel_vertices(
            _relabel_vertices(remaining_edges.frame, "id", merges), "neighbour", merges
        )
        remaining_edges = _saved(_to_undirected_edges(contracted), remaining_edges)
    labelled = vertices.withColumn("component", col("id"))
    if not merges_by_pass:
        return labelled
    # Compose the merges in reverse order, so that each join is only as large as its own pass.
    final_merges = merges_by_pass.pop()
    for merges in reversed(merges_by_pass):
        final_merges = merges.bounding(
            _relabel_vertices(merges.frame, "into", final_merges)
        )
    return _relabel_vertices(
        labelled, "component", _saved(final_merges.frame, final_merges)
    )


def _saved(df: DataFrame, size_reference: Snapshot) -> Snapshot:
    return snapshot(df.coalesce(size_reference.size // _PARTITION_SIZE + 1))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(id, neighbour) AS id", "greatest(id, neighbour) AS neighbour"
    )
    return ordered.filter("id != neighbour").distinct()


def _find_contractions(edges: Snapshot) -> Snapshot:
    """Map each `vertex` to the vertex that it merges `into`."""
    endpoints = edges.frame.selectExpr(
        "stack(2, id, neighbour, neighbour, id) AS (vertex, other)"
    )
    rank_exprs = [
        f"named_struct('rank', xxhash64({endpoint}), 'id', {endpoint})"
        for endpoint in ("vertex", "other")
    ]
    lowest_ranked = _saved(
        endpoints.groupBy("vertex").agg(
            expr(f"min(least({', '.join(rank_exprs)})).id AS into")
        ),
        edges,
    )
    merges = lowest_ranked.frame
    for _ in range(_POINTER_JUMPS):
        merges = _relabel_vertices(merges, "into", lowest_ranked)
    return _saved(merges, lowest_ranked)


def _relabel_vertices(df: DataFrame, column: str, merges: Snapshot) -> DataFrame:
    """Replace each vertex in `column` with the vertex that it was merged into, if any."""
    mapping = merges.for_join().selectExpr(f"vertex AS `{column}`", "into AS moved_to")
    select_exprs = (
        f"coalesce(moved_to, {name}) AS {name}" if name == column else f"`{name}`"
        for name in df.columns
    )
    return df.join(mapping, column, "left").selectExpr(*select_exprs)


def label_person_components(graph: LinkGraph, people: DataFrame) -> DataFrame:
    """Label each row of `people` with a `component_id`, the smallest `person_id` among the rows in its component.

    `component_people` and `component_titles` count its members, provided that `people` includes every linked person.
    """
    # Linking each cast member to the title's smallest `person_id` preserves connectivity without title vertices.
    anchors = snapshot(
        graph.links.groupBy("title_id").agg(F.min("person_id").alias("neighbour"))
    )
    edges = graph.links.join(anchors.for_join(), "title_id").selectExpr(
        "person_id AS id", "neighbour"
    )
    anchor_title_counts = anchors.frame.groupBy(col("neighbour").alias("id")).agg(
        count("*").alias("anchored_titles")
    )
    vertices = people.withColumnRenamed("person_id", "id").join(
        anchor_title_counts, "id", "left"
    )
    labelled = snapshot(label_connected_components(vertices, edges)).frame
    component_stats = labelled.groupBy("component").agg(
        F.min("id").alias("component_id"),
        count("*").alias("component_people"),
        expr("coalesce(sum(anchored_titles), 0) AS component_titles"),
    )
    enriched = labelled.join(prepare_lookup_table(component_stats), "component")
    return enriched.withColumnRenamed("id", "person_id").drop(
        "component", "anchored_titles"
    )


def find_component_centres(graph: LinkGraph) -> DataFrame:
    """Return `component_id`, `component_people` and the most credited person's `id` per component of linked people."""
    people = label_person_components(graph, graph.title_counts())
    return people.groupBy("component_id", "component_people").agg(
        expr("min_by(person_id, struct(-title_count, person_id)) AS id")
    )
