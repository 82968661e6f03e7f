"""Shortest paths from a single source: path reconstruction, path counts and betweenness dependencies."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    reverse,
    size,
    when,
)

from castweave.functions.adjacency import PERSON, TITLE
from castweave.operators.graph import Graph, LinkGraph, join_link_ratings
from castweave.operators.traversal import (
    MAX_DEGREES,
    MAX_HOPS,
    union_levels,
    breadth_first_search,
    breadth_first_search_to_target,
    degrees_to_max_hops,
    union_person_levels,
    accumulate_backward,
)
from castweave.plans.snapshots import Snapshot, snapshot, union_all

_COUNT_TYPE = "decimal(38, 0)"
_INITIAL_CHAIN_COUNT = f"CAST(1 AS {_COUNT_TYPE}) AS chain_count"
_CHAIN_COUNT_AGGS = {"chain_count": "sum(chain_count)"}
_MIN_PARENT_PATH_AGGS = {"path": "array_append(min_by(path, id), neighbour)"}

# Expressions that extend each half of a bidirectional search path. Both halves are stored in target-to-source order.
_HALF_PATH_EXPRS = {
    "source_half": "array_prepend(source_half, neighbour)",
    "target_half": "array_append(target_half, neighbour)",
}
_BEST_HALF_PATH_AGGS = [
    f"min(struct({half} IS NULL, size({half}), {half})).{half} AS {half}"
    for half in _HALF_PATH_EXPRS
]
# Each iteration has a fixed overhead, so both frontiers are expanded together if neither exceeds this many vertices.
_SMALL_FRONTIER_SIZE = 200


def compute_distances(
    graph: Graph, source: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return each reachable `id` with its `hops`, its smallest `parent_id` and the `path` through those parents."""
    levels = breadth_first_search(
        graph,
        source.selectExpr("id", "array(id) AS path"),
        max_hops,
        _MIN_PARENT_PATH_AGGS,
    )
    return union_levels(levels).selectExpr(
        "id", "hops", "try_element_at(path, -2) AS parent_id", "path"
    )


def build_bfs_forest(
    graph: Graph, roots: DataFrame, max_hops: int | None
) -> list[Snapshot]:
    """Return the levels of a BFS forest, keeping only each `id` and its smallest `parent_id` so rows stay narrow."""
    seeds = roots.selectExpr("id", "if(false, id, NULL) AS parent_id")
    return list(breadth_first_search(graph, seeds, max_hops, {"parent_id": "min(id)"}))


def find_path_bidirectional(
    graph: Graph, source: DataFrame, target: DataFrame, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return the same source-to-target `path` as `compute_distances`, or no rows if the target is unreachable.

    Runs a BFS from each end and expands the smaller frontier first. The searches meet in the
    middle, long before either visits the whole graph. Ids must be unique across both vertex kinds.
    """
    graphs, hops = dict(
        zip(_HALF_PATH_EXPRS, (graph, graph.reversed()))
    ), dict.fromkeys(_HALF_PATH_EXPRS, 0)
    candidates = [
        source.selectExpr("id", "array(id)", "NULL"),
        target.selectExpr("id", "NULL", "array(id)"),
    ]
    active_halves, levels, frontiers = list(_HALF_PATH_EXPRS), [], {}
    while True:
        is_new = {half: array_size(half) > hops[half] for half in active_halves}
        paths_by_id = union_all(
            [df.toDF("id", *_HALF_PATH_EXPRS) for df in candidates + levels]
        ).groupBy("id")
        best_paths = paths_by_id.agg(*map(expr, _BEST_HALF_PATH_AGGS))
        frontier_sizes = {
            half: count_if(condition) for half, condition in is_new.items()
        }
        level = snapshot(
            best_paths.filter(reduce(or_, is_new.values())),
            met=expr(f"count({', '.join(_HALF_PATH_EXPRS)})"),
            **frontier_sizes,
        )
        levels.append(level.frame)
        for half in active_halves:
            frontiers[half] = replace(
                level, frame=level.frame.filter(is_new[half]), rows=level.facts[half]
            )

        smaller, larger = sorted(
            _HALF_PATH_EXPRS, key=lambda half: frontiers[half].rows
        )
        active_halves = (
            [smaller, larger]
            if frontiers[larger].rows <= _SMALL_FRONTIER_SIZE
            else [smaller]
        )
        active_halves = (
            active_halves
            if max_hops is None
            else active_halves[: max_hops - sum(hops.values())]
        )
        if level.facts["met"] or not frontiers[smaller].rows or not active_halves:
            full_paths = level.frame.dropna().selectExpr(
                "concat(target_half, array_remove(source_half, id)) AS path"
            )
            return (
                full_paths.orderBy(size("path"), "path")
                .limit(1)
                .select(reverse("path").alias("path"))
            )
        candidates = [
            _extend_half_paths(graphs[half].follow(frontiers[half], hops[half]), half)
            for half in active_halves
        ]
        hops |= {half: hops[half] + 1 for half in active_halves}


def _extend_half_paths(edges: DataFrame, active_half: str) -> DataFrame:
    return edges.selectExpr(
        "neighbour",
        *(
            extend_expr if half == active_half else "NULL"
            for half, extend_expr in _HALF_PATH_EXPRS.items()
        ),
    )


def shortest_path(
    graph: Graph, source: DataFrame, target_id: object, max_hops: int | None = MAX_HOPS
) -> DataFrame:
    """Return the `id` at each `hop` of the `find_path_bidirectional` path, or no rows if the target is unreachable."""
    target = source.sparkSession.sql("VALUES (?) AS target (id)", args=[target_id])
    path = find_path_bidirectional(graph, source, target, max_hops)
    return path.select(posexplode("path")).selectExpr("bigint(pos) AS hop", "col AS id")


def count_shortest_chains(
    graph: Graph, source: DataFrame, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return each person's `degrees` and the number of distinct shortest paths to them."""
    seeds = source.selectExpr("id", _INITIAL_CHAIN_COUNT)
    return union_person_levels(
        breadth_first_search(
            graph, seeds, degrees_to_max_hops(max_degrees), _CHAIN_COUNT_AGGS
        )
    )


def find_shortest_path_links(
    graph: LinkGraph, source: DataFrame, target_id: str, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return every link on a shortest path to the target person, with the number of paths that use it.

    The count is the paths into the link times the paths out of it, so paths are never enumerated.
    """

    def vertex_weight(hops: int) -> Column:
        return ((col("id") == target_id) & lit(hops % 2 == 0)).cast(_COUNT_TYPE)

    seeds = source.selectExpr("id", _INITIAL_CHAIN_COUNT)
    levels = breadth_first_search_to_target(
        graph, seeds, target_id, degrees_to_max_hops(max_degrees), _CHAIN_COUNT_AGGS
    )
    path_vertices = union_levels(
        accumulate_backward(graph, levels, vertex_weight)
    ).filter("total > 0")
    prefix_counts = path_vertices.selectExpr(
        "id", "hops + 1 AS hop", "chain_count AS chains_before"
    )
    suffix_counts = path_vertices.selectExpr(
        "id AS neighbour", "hops AS hop", "total AS chains_after"
    )
    return (
        graph.edges.join(prefix_counts, "id")
        .join(suffix_counts, ["neighbour", "hop"])
        .selectExpr(
            "id AS from_id",
            "neighbour AS to_id",
            "hop",
            "chains_before * chains_after AS chain_count",
        )
    )


def compute_brandes_dependencies(
    graph: LinkGraph, source: DataFrame, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return, per person, the fraction of shortest paths that pass through them, summed over all other targets.

    This is the single-source dependency of Brandes (2001), with only people as targets.
    """

    def vertex_weight(hops: int) -> Column:
        return lit(0.0) if hops % 2 else 1 / col("chain_count")

    seeds = source.selectExpr("id", "1D AS chain_count")
    levels = list(
        breadth_first_search(
            graph, seeds, degrees_to_max_hops(max_degrees), _CHAIN_COUNT_AGGS
        )
    )
    accumulated = union_person_levels(
        accumulate_backward(graph, levels, vertex_weight)
    ).filter("degrees > 0")
    return accumulated.selectExpr(
        "person_id", "degrees", "chain_count * onward AS brokered"
    )


def find_most_voted_chains(
    links: DataFrame,
    ratings: DataFrame,
    source: DataFrame,
    max_degrees: int = MAX_DEGREES,
) -> DataFrame:
    """Return, per person, the shortest path that maximises the minimum vote count of its titles."""
    rated_links = join_link_ratings(links, ratings)
    link_votes = rated_links.selectExpr(
        "person_id", "title_id", "coalesce(num_votes, 0L) AS votes"
    )
    # `weakest_votes` is null at the source, and `least` ignores nulls.
    bottleneck_votes = "least(weakest_votes, votes)"
    aggregates = {
        "weakest_votes": f"max({bottleneck_votes})",
        "path": f"array_append(min_by(path, struct(-{bottleneck_votes}, id)), neighbour)",
    }
    seeds = source.selectExpr(
        "id", "bigint(NULL) AS weakest_votes", "array(id) AS path"
    )
    return union_person_levels(
        breadth_first_search(
            LinkGraph(link_votes), seeds, degrees_to_max_hops(max_degrees), aggregates
        )
    ).filter("degrees > 0")


def extract_neighbourhood(
    graph: LinkGraph, source: DataFrame, degrees: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (`id`, `hops`, `kind`) and links of the induced subgraph within `degrees` of the source."""
    kind = when(col("hops") % 2 == 0, PERSON).otherwise(TITLE)
    vertices = union_levels(
        breadth_first_search(graph, source, degrees_to_max_hops(degrees))
    ).withColumn("kind", kind)
    # The last level holds people, so every included title has its full cast included too.
    titles = vertices.filter(col("kind") == TITLE).selectExpr("id AS title_id")
    return vertices, graph.links.join(titles, "title_id", "semi")
