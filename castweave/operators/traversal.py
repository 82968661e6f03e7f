"""Level-synchronous graph traversals, on which most other operators are built.

Each hop joins the frontier to the edges, aggregates per neighbour (map-side first, so high-degree
vertices do not cause skew) and saves the newly reached vertices. Neither the graph nor the earlier
levels are rewritten. A search yields its levels one at a time, starting with the seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from castweave.functions.bitsets import Bitset
from castweave.operators.graph import Graph
from castweave.plans.snapshots import Snapshot, union_snapshots, snapshot, union_all

# One degree of separation is two hops: person, title, person. The hop after the sixth degree reaches only titles.
MAX_DEGREES = 6
MAX_HOPS = 2 * MAX_DEGREES + 1

# A search has passed the dense core once it has visited this many vertices and a level adds less than this fraction.
_MIN_CORE_ROWS = 1_000
_SPARSE_FRONTIER_RATIO = 0.05

# Saves the level at the given number of hops.
SaveLevel = Callable[[DataFrame, int], Snapshot]

# Builds the level at the given number of hops from the frontier's edges and the earlier levels, if any.
_ExpandLevel = Callable[[DataFrame, Snapshot | None, int], DataFrame]


def degrees_to_max_hops(max_degrees: int | None) -> int | None:
    return None if max_degrees is None else 2 * max_degrees


def _save_to_scratch(level: DataFrame, hops: int) -> Snapshot:
    return snapshot(level)


def _iterate_levels(
    graph: Graph,
    seeds: DataFrame,
    max_hops: int | None,
    expand_level: _ExpandLevel,
    *,
    save: SaveLevel = _save_to_scratch,
    revisits: bool = False,
    sheds_edges: bool = False,
) -> Iterator[Snapshot]:
    levels = [save(seeds, 0)]
    yield levels[0]
    while levels[-1].rows and (max_hops is None or len(levels) <= max_hops):
        hops = len(levels)
        if sheds_edges and hops > 2 and _has_passed_core(levels):
            graph, sheds_edges = graph.without(levels[:-1]), False
        # In an undirected graph, no edge skips a BFS level, so only the last two levels need checking.
        start_index = 0 if revisits or not graph.symmetric else max(hops - 2, 0)
        same_side_levels = [
            levels[index]
            for index in range(start_index, hops)
            if (hops - index) % len(graph.sides) == 0
        ]
        frontier_edges = graph.follow(levels[-1], hops - 1)
        levels.append(
            save(
                expand_level(
                    frontier_edges,
                    union_snapshots(same_side_levels) if same_side_levels else None,
                    hops,
                ),
                hops,
            )
        )
        if levels[-1].rows:
            yield levels[-1]


def _has_passed_core(levels: Sequence[Snapshot]) -> bool:
    """Return whether only a sparse tail remains, where every hop would needlessly scan the core's edges."""
    visited_count = sum(level.rows for level in levels)
    return (
        visited_count >= _MIN_CORE_ROWS
        and levels[-1].rows < visited_count * _SPARSE_FRONTIER_RATIO
    )


def aggregate_by_neighbour(
    edges: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Group edges by destination vertex, which becomes `id`. `aggregates` maps output columns to SQL expressions."""
    if not aggregates:
        return edges.selectExpr("neighbour AS id").distinct()
    aggregated = edges.groupBy("neighbour").agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return aggregated.withColumnRenamed("neighbour", "id")


def expand_frontier(
    frontier_edges: DataFrame, visited: Snapshot | None, aggregates: Mapping[str, str]
) -> DataFrame:
    """Run one BFS hop and return the unvisited vertices that the frontier's edges lead to."""
    reached = aggregate_by_neighbour(frontier_edges, aggregates)
    return (
        reached if visited is None else reached.join(visited.for_join(), "id", "anti")
    )


def breadth_first_search(
    graph: Graph,
    seeds: DataFrame,
    max_hops: int | None,
    aggregates: Mapping[str, str] | None = None,
    save: SaveLevel = _save_to_scratch,
) -> Iterator[Snapshot]:
    """Yield the vertices at 0, 1, 2, ... hops from the nearest seed.

    `aggregates` maps each seed column other than `id` to the SQL aggregate that computes it for a
    new vertex. Each aggregate runs over the edges from the previous level and can reference the
    parent as `id` with its columns, the new vertex as `neighbour`, and the edge's attributes.
    """

    def expand_level(
        frontier_edges: DataFrame, visited: Snapshot | None, hops: int
    ) -> DataFrame:
        return expand_frontier(frontier_edges, visited, aggregates or {})

    return _iterate_levels(
        graph, seeds, max_hops, expand_level, save=save, sheds_edges=max_hops is None
    )


def breadth_first_search_to_target(
    graph: Graph,
    seeds: DataFrame,
    target_id: object,
    max_hops: int | None,
    aggregates: Mapping[str, str],
) -> list[Snapshot]:
    """Return the levels up to the one containing the target, or all levels if it is not found or not given."""

    def save(level: DataFrame, hops: int) -> Snapshot:
        return snapshot(level, has_target=bool_or(col("id") == target_id))

    levels = []
    for level in breadth_first_search(graph, seeds, max_hops, aggregates, save):
        levels.append(level)
        if level.facts["has_target"]:
            break
    return levels


def bellman_ford(
    graph: Graph, seeds: DataFrame, max_hops: int, title_cost_sql: str
) -> Iterator[Snapshot]:
    """Run Bellman-Ford from people. Level n holds the vertices whose minimum `cost` improves when n hops are allowed.

    `title_cost_sql` computes a path's cost after it enters one more title, from its `cost` so far
    and the edge's attributes; null excludes the title. It must be non-decreasing in `cost`.
    """

    def expand_level(
        frontier_edges: DataFrame, visited: Snapshot | None, hops: int
    ) -> DataFrame:
        min_costs = aggregate_by_neighbour(
            frontier_edges, {"cost": f"min({title_cost_sql if hops % 2 else 'cost'})"}
        )
        min_costs = min_costs.filter("cost IS NOT NULL")
        if visited is None:
            return min_costs
        known_costs = visited.for_join().selectExpr(
            "id AS known_id", "cost AS known_cost"
        )
        return min_costs.join(
            known_costs, expr("id = known_id AND known_cost <= cost"), "anti"
        )

    return _iterate_levels(graph, seeds, max_hops, expand_level, revisits=True)


def multi_source_bfs(
    graph: Graph,
    seeds: DataFrame,
    bitset: Bitset,
    max_hops: int | None,
    edge_mask: str = "-1L",
) -> Iterator[Snapshot]:
    """Run one BFS per seed `slot`, with all searches sharing each pass over the edges.

    A level holds, per vertex, the bitset of searches that first reach it at that hop. For up to
    64 searches, `edge_mask` may name an edge attribute: the bitmask of searches allowed to use the edge.
    """

    def expand_level(
        frontier_edges: DataFrame, visited: Snapshot | None, hops: int
    ) -> DataFrame:
        masked_words = [f"{word} & {edge_mask} AS {word}" for word in bitset.words]
        rows = frontier_edges.selectExpr("neighbour", *masked_words, "true AS new")
        if visited is not None:
            rows = rows.unionByName(
                visited.frame.selectExpr(
                    "id AS neighbour", *bitset.words, "false AS new"
                )
            )
        unvisited_bits = {
            word: f"bit_or(if(new, {word}, 0L)) & ~bit_or(if(new, 0L, {word}))"
            for word in bitset.words
        }
        return aggregate_by_neighbour(rows, unvisited_bits).filter(bitset.size() > 0)

    initial_frontier = seeds.groupBy("id").agg(*bitset.gather("slot"))
    return _iterate_levels(graph, initial_frontier, max_hops, expand_level)


def accumulate_backward(
    graph: Graph, levels: Sequence[Snapshot], value_fn: Callable[[int], Column]
) -> list[Snapshot]:
    """Accumulate values from the deepest level of a completed BFS back towards its seeds.

    `value_fn` returns a vertex's own value given its hops. Each level gains `onward`, the sum of
    the end vertex's value over all shortest-path continuations from the vertex, and `total`, which
    adds the vertex's own value. The graph must be symmetric.
    """
    accumulated: list[Snapshot] = []
    for hops in reversed(range(len(levels))):
        level = levels[hops].frame.withColumn("own", value_fn(hops))
        if accumulated:
            successors = accumulated[-1].bounding(
                accumulated[-1].frame.filter("total > 0").select("id", "total")
            )
            successor_totals = aggregate_by_neighbour(
                graph.follow(successors, hops + 1), {"onward": "sum(total)"}
            )
            level = level.join(successor_totals, "id", "left").withColumn(
                "onward", expr("coalesce(onward, 0)")
            )
        else:
            level = level.withColumn("onward", lit(0))
        accumulated.append(
            snapshot(level.withColumn("total", expr("own + onward")).drop("own"))
        )
    return accumulated[::-1]


def union_levels(levels: Iterable[Snapshot]) -> DataFrame:
    """Union all levels and add a `hops` column."""
    return union_all(
        [
            level.frame.selectExpr("*", f"{hops}L AS hops")
            for hops, level in enumerate(levels)
        ]
    )


def union_person_levels(levels: Iterable[Snapshot]) -> DataFrame:
    """Union the person levels of a search seeded with people, as `person_id`, `degrees` and the remaining columns."""
    return union_all(
        [
            level.frame.selectExpr(
                "id AS person_id", f"{degrees}L AS degrees", "* EXCEPT (id)"
            )
            for degrees, level in enumerate(list(levels)[::2])
        ]
    )
