"""Graph cohesion: k-cores and articulation points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from castweave.functions.adjacency import PERSON, TITLE
from castweave.operators.build import to_bidirectional_edges
from castweave.operators.chains import build_bfs_forest
from castweave.operators.components import (
    find_component_centres,
    label_connected_components,
)
from castweave.operators.graph import LinkGraph
from castweave.operators.numbering import assign_dense_ids
from castweave.operators.traversal import union_levels
from castweave.plans.skew import prepare_lookup_table, with_exclusive_running_total
from castweave.plans.snapshots import snapshot, table_snapshot, union_all


def dense_core(graph: LinkGraph, least_links: int = 3) -> DataFrame:
    """Return the k-core: the largest set of people and titles that each have at least `least_links` links within it.

    Vertices below the threshold are removed iteratively. Each iteration follows only the links of
    the newly removed vertices and decrements the link counts of their neighbours.
    """
    is_below_threshold = col("core_links") < least_links
    counts = to_bidirectional_edges(graph.links).groupBy("id", "kind").count()
    counts = counts.selectExpr(
        "id", "kind", "count AS core_links", "count AS all_links"
    )
    members = snapshot(counts, leaving=count_if(is_below_threshold))
    while members.facts["leaving"]:
        removed = members.frame.filter(is_below_threshold).select("id", "kind")
        removed = members.bounding(removed) if members.is_small else snapshot(removed)
        count_rows = members.frame.filter(~is_below_threshold)
        for hops, (kind, other_kind) in enumerate([(PERSON, TITLE), (TITLE, PERSON)]):
            removed_edges = graph.follow(
                removed.bounding(removed.frame.filter(col("kind") == kind)), hops
            )
            decrements = removed_edges.selectExpr(
                "neighbour", f"'{other_kind}'", "-1L", "0L"
            ).toDF(*count_rows.columns)
            count_rows = count_rows.unionByName(decrements)
        counts = (
            count_rows.groupBy("id", "kind")
            .sum("core_links", "all_links")
            .toDF(*count_rows.columns)
        )
        members = snapshot(
            counts.filter("all_links > 0"), leaving=count_if(is_below_threshold)
        )
    return members.frame


def cut_people(graph: LinkGraph) -> DataFrame:
    """Return the people who are articulation points, with the `group_count` and `people_cut_off` after their removal.

    Follows Tarjan and Vishkin (1985), which needs no depth-first search: build a spanning forest,
    and put two tree edges in the same *block* (biconnected component) whenever a cycle contains both.
    Each block below a person, other than that of their parent edge, is disconnected as one group.
    The algorithm has many steps, so it runs on integer ids, which take about half the bytes of string ids.
    """
    people, titles = (
        assign_dense_ids(
            graph.links.select(f"{kind}_id").distinct(), [f"{kind}_id"], kind
        ).for_join()
        for kind in ("person", "title")
    )
    links = graph.links.join(titles, "title_id").join(people, "person_id")
    cut_vertices = _find_cut_vertices(
        LinkGraph(links.selectExpr("person AS person_id", "-1 - title AS title_id"))
    )
    with_original_ids = cut_vertices.withColumnRenamed("person_id", "person").join(
        people, "person"
    )
    return with_original_ids.select(cut_vertices.columns)


def _find_cut_vertices(graph: LinkGraph) -> DataFrame:
    centres = snapshot(find_component_centres(graph).select("id"))
    levels = build_bfs_forest(graph, centres.frame, max_hops=None)
    forest = _number_forest_preorder(union_levels(levels), len(levels))
    non_tree_edges = snapshot(_find_non_tree_edges(graph, forest)).frame

    # Each tree edge is identified by the id of its child vertex.
    auxiliary_edges = non_tree_edges.select("id", "neighbour").unionByName(
        _find_escaping_subtrees(forest, non_tree_edges, len(levels))
    )
    blocks = snapshot(label_connected_components(forest, auxiliary_edges)).frame
    people = blocks.filter("hops % 2 = 0").selectExpr(
        "id AS person_id", "component AS own_block", "root_id"
    )
    child_blocks = (
        blocks.filter("hops % 2 = 1 AND people_below > 0")
        .groupBy(col("parent_id").alias("person_id"), "component")
        .agg(F.sum("people_below").alias("people"))
    )
    disconnected_groups = (
        child_blocks.join(people, "person_id")
        .filter("component != own_block")
        .groupBy("person_id", "root_id")
        .agg(
            count("*").alias("groups"),
            F.sum("people").alias("people"),
            F.max("people").alias("largest"),
        )
    )
    component_sizes = blocks.filter("hops = 0").selectExpr(
        "root_id", "people_below - 1 AS others"
    )
    return (
        disconnected_groups.join(prepare_lookup_table(component_sizes), "root_id")
        .selectExpr(
            "person_id",
            "groups + int(others > people) AS group_count",
            "others - greatest(largest, others - people) AS people_cut_off",
        )
        .filter("group_count > 1")
    )


def _save_by_level(vertices: DataFrame) -> DataFrame:
    """Materialise the vertices sorted by `hops`, so that a filter on one level can skip the others."""
    return table_snapshot(vertices.repartition("id").sortWithinPartitions("hops")).frame


def _aggregate_subtrees(
    vertex_values: DataFrame, depth: int, aggregates: dict[str, str]
) -> DataFrame:
    """Aggregate `vertex_values` bottom-up over the subtree of each `id`. `aggregates` maps columns to SQL functions."""
    agg_exprs = [
        expr(f"{function}({column}) AS {column}")
        for column, function in aggregates.items()
    ]
    aggregated_levels: list[DataFrame] = []
    for hops in reversed(range(depth)):
        rows = vertex_values.filter(col("hops") == hops).select(
            "id", "parent_id", *aggregates
        )
        if aggregated_levels:
            rows = rows.union(
                aggregated_levels[-1].select("parent_id", lit(None), *aggregates)
            )
        aggregated_levels.append(
            snapshot(
                rows.groupBy("id").agg(
                    F.max("parent_id").alias("parent_id"), *agg_exprs
                )
            ).frame
        )
    return union_all(
        [
            level.withColumn("hops", lit(hops))
            for hops, level in enumerate(reversed(aggregated_levels))
        ]
    )


def _number_forest_preorder(parents: DataFrame, depth: int) -> DataFrame:
    """Add each vertex's `root_id` and preorder `number`, and the `size` and `people_below` of its subtree."""
    vertex_values = _save_by_level(
        parents.selectExpr("*", "1L AS size", "1 - hops % 2 AS people_below")
    )
    subtree_sizes = _save_by_level(
        _aggregate_subtrees(
            vertex_values, depth, {"size": "sum", "people_below": "sum"}
        )
    )
    children = _save_by_level(
        with_exclusive_running_total(
            subtree_sizes.filter("hops > 0"), "parent_id", ["id"], col("size"), "elder"
        )
    )
    numbered_levels = [
        snapshot(
            subtree_sizes.filter("hops = 0").selectExpr(
                "*", "id AS root_id", "0L AS number"
            )
        )
    ]
    for hops in range(1, depth):
        parent_level = (
            numbered_levels[-1]
            .for_join()
            .selectExpr("id AS parent_id", "root_id", "number")
        )
        level = children.filter(col("hops") == hops).join(parent_level, "parent_id")
        numbered_levels.append(
            snapshot(
                level.withColumn("number", expr("number + 1 + elder")).drop("elder")
            )
        )
    return _save_by_level(union_all([level.frame for level in numbered_levels]))


def _find_non_tree_edges(graph: LinkGraph, forest: DataFrame) -> DataFrame:
    """Return the links that are not in the spanning forest, with the preorder numbers of both endpoints."""
    titles = forest.filter("hops % 2 = 1").selectExpr(
        "id AS neighbour", "parent_id AS title_parent", "number AS far"
    )
    return (
        graph.links.selectExpr("person_id AS id", "title_id AS neighbour")
        .join(forest.filter("hops % 2 = 0"), "id")
        .join(titles, "neighbour")
        .filter("title_parent != id AND parent_id IS DISTINCT FROM neighbour")
        .select("id", "neighbour", "number", "far")
    )


def _find_escaping_subtrees(
    forest: DataFrame, non_tree_edges: DataFrame, depth: int
) -> DataFrame:
    """Return each vertex whose subtree has a non-tree edge leaving its parent's subtree, with the parent as `neighbour`."""
    endpoints = non_tree_edges.selectExpr(
        "stack(2, id, far, neighbour, number) AS (id, far)"
    )
    preorder_bounds = endpoints.groupBy("id").agg(
        F.min("far").alias("low"), F.max("far").alias("high")
    )
    vertex_values = _save_by_level(
        forest.select("id", "parent_id", "hops").join(preorder_bounds, "id", "left")
    )
    return (
        _aggregate_subtrees(vertex_values, depth, {"low": "min", "high": "max"})
        .join(forest.selectExpr("id AS parent_id", "number", "size"), "parent_id")
        .filter("low < number OR high >= number + size")
        .selectExpr("id", "parent_id AS neighbour")
    )
