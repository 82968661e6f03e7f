"""Incrementally update a shortest-path tree after edge changes in an undirected graph.

Only vertices below a removed tree edge, and those that a new edge brings closer, are searched again.
The graph and the tree are probed but never copied, so the data written scales with the change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from castweave.operators.graph import Graph
from castweave.operators.traversal import aggregate_by_neighbour
from castweave.plans.snapshots import Snapshot, union_snapshots, snapshot, union_all

_EDGE_KEY = ["id", "neighbour"]


@dataclass(frozen=True)
class EditedGraph:
    """A `base` graph overlaid with `edits` (`id`, `neighbour`, `present`), which list both directions of each edge."""

    base: Graph
    edits: DataFrame

    def follow(self, vertices: Snapshot) -> DataFrame:
        """Return the outgoing edges of `vertices` after applying the edits, with the source vertex's columns."""
        edited_edges = snapshot(self.edits.join(vertices.for_join(), "id"))
        unchanged_edges = self.base.follow(vertices, 0).join(
            edited_edges.for_join().select(_EDGE_KEY), _EDGE_KEY, "anti"
        )
        return unchanged_edges.unionByName(
            edited_edges.frame.filter("present").select(unchanged_edges.columns)
        )


def repair_tree(
    graph: EditedGraph, tree: DataFrame, changed_edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the vertices (`id`) that need new `hops` or a new `parent_id`. Both are null if now unreachable.

    `tree` has those columns for the previous graph, and `graph` is the current graph.
    `changed_edges` (`id`, `neighbour`, `present`) must include every edge that differs between the two.
    """
    changes = snapshot(changed_edges.select(*_EDGE_KEY, "present"))
    detached = _find_detached_vertices(
        tree,
        changes.bounding(
            changes.frame.filter("NOT present")
            .select(_EDGE_KEY)
            .toDF("parent_id", "id")
        ),
    )
    attached = tree.select("id", "hops").join(detached.for_join(), "id", "anti")

    edges_to_detached = graph.follow(detached).selectExpr(
        "neighbour AS id", "id AS neighbour"
    )
    seed_edges = snapshot(
        edges_to_detached.unionByName(changes.frame.filter("present").select(_EDGE_KEY))
    )
    frontiers = [
        _filter_improved_candidates(
            attached.join(seed_edges.for_join(), "id"), attached, max_hops
        )
    ]
    while frontiers[-1].rows:
        known_distances = union_all(
            [attached, *(frontier.frame.drop("parent_id") for frontier in frontiers)]
        )
        frontiers.append(
            _filter_improved_candidates(
                graph.follow(frontiers[-1]), known_distances, max_hops
            )
        )

    updates = union_snapshots(frontiers).frame.unionByName(
        detached.frame, allowMissingColumns=True
    )
    return updates.groupBy("id").agg(
        F.min("hops").alias("hops"), min_by("parent_id", "hops").alias("parent_id")
    )


def _find_detached_vertices(tree: DataFrame, removed_edges: Snapshot) -> Snapshot:
    """Return the `id` of every vertex whose path to the root uses a removed edge."""
    subtree_roots = snapshot(
        tree.join(removed_edges.for_join(), ["parent_id", "id"], "semi").select("id")
    )
    levels = [subtree_roots]
    while levels[-1].rows:
        children = tree.join(
            levels[-1].for_join().toDF("parent_id"), "parent_id", "semi"
        ).select("id")
        levels.append(snapshot(children.join(subtree_roots.for_join(), "id", "anti")))
    return union_snapshots(levels)


def _filter_improved_candidates(
    candidate_edges: DataFrame, known_distances: DataFrame, max_hops: int
) -> Snapshot:
    aggregates = {"nearest": "min(struct(hops, id))"}
    best = aggregate_by_neighbour(
        candidate_edges.filter(col("hops") < max_hops), aggregates
    )
    best = snapshot(
        best.selectExpr("id", "nearest.hops + 1 AS hops", "nearest.id AS parent_id")
    )
    unimproved = (
        known_distances.toDF("id", "known_hops")
        .join(best.for_join(), "id")
        .filter("known_hops <= hops")
    )
    return snapshot(
        best.frame.join(
            best.bounding(unimproved.select("id").distinct()).for_join(), "id", "anti"
        )
    )
