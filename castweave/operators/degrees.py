"""Degrees of separation from a source person, under various path constraints.

A `source` is a DataFrame with the `id` of a person. If it is empty, no one is reachable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from castweave.functions.adjacency import PERSON, TITLE
from castweave.functions.bitsets import Bitset
from castweave.operators.graph import Graph, LinkGraph, join_link_ratings
from castweave.operators.traversal import (
    MAX_DEGREES,
    breadth_first_search,
    bellman_ford,
    degrees_to_max_hops,
    multi_source_bfs,
    union_person_levels,
)
from castweave.plans.snapshots import Snapshot, snapshot

# A title's cost is COST_CEILING minus its rating. A missing or invalid rating defaults to WORST_RATING.
COST_CEILING = 11
WORST_RATING, BEST_RATING = 1, 10

# BFS aggregates that track each vertex's smallest parent and that parent's own parent.
NEXT_STEP_AGGS = {"parent_id": "min(id)", "grandparent_id": "min_by(parent_id, id)"}

# Bitset for two simultaneous searches, and the edge masks that select which of them may use an edge.
_TWO_SEARCH_BITSET = Bitset(2)
_FIRST, _SECOND, _BOTH = 0b01, 0b10, 0b11


def build_next_step_seeds(source: DataFrame) -> DataFrame:
    null_id = lit(None).cast(source.schema["id"].dataType)
    return source.select("id", *(null_id.alias(column) for column in NEXT_STEP_AGGS))


def build_next_step_table(levels: Iterable[Snapshot]) -> DataFrame:
    return union_person_levels(levels).withColumnsRenamed(
        {"parent_id": "via_title_id", "grandparent_id": "via_person_id"}
    )


def degree_table(
    graph: Graph, source: DataFrame, max_degrees: int | None = MAX_DEGREES
) -> DataFrame:
    """Return each reachable person with their minimum `degrees` and the next step towards the source.

    `via_title_id` is the smallest title id shared with a person one degree closer, and
    `via_person_id` is the smallest id of such a person in that title.
    """
    return build_next_step_table(
        breadth_first_search(
            graph,
            build_next_step_seeds(source),
            degrees_to_max_hops(max_degrees),
            NEXT_STEP_AGGS,
        )
    )


def degree_histogram(graph: Graph, source: DataFrame, people: DataFrame) -> DataFrame:
    """Count `people` by degrees of separation, with no depth limit; -1 means unreachable."""
    # Each level's snapshot already has a row count, so only `people` still needs counting.
    level_counts = [level.rows for level in breadth_first_search(graph, source, None)][
        ::2
    ]
    row_exprs = [
        f"{degrees}L, {count}L, {sum(level_counts[: degrees + 1])}L"
        for degrees, count in enumerate(level_counts)
    ]
    row_exprs.append(f"-1L, everybody - {sum(level_counts)}L, NULL")
    return (
        people.agg(F.count("*").alias("everybody"))
        .selectExpr(
            "everybody",
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (degrees, people_count, within_count)",
        )
        .filter("people_count > 0")
        .selectExpr(
            "degrees",
            "people_count",
            "people_count / everybody AS share",
            "within_count",
        )
    )


def _run_paired_searches(
    graph: Graph,
    source: DataFrame,
    max_degrees: int,
    first_column: str,
    second_column: str,
) -> DataFrame:
    """Compute degrees over two edge subsets, selected by the `searches` bitmask, in a single traversal."""
    seeds = source.selectExpr("id", "explode(array(0, 1)) AS slot")
    reached = union_person_levels(
        multi_source_bfs(
            graph,
            seeds,
            _TWO_SEARCH_BITSET,
            degrees_to_max_hops(max_degrees),
            edge_mask="searches",
        )
    )
    return reached.groupBy("person_id").agg(
        *(
            F.min(when(_TWO_SEARCH_BITSET.has(slot), col("degrees"))).alias(name)
            for slot, name in enumerate((first_column, second_column))
        )
    )


def compare_degrees(
    links_before: DataFrame,
    links_after: DataFrame,
    source: DataFrame,
    max_degrees: int = MAX_DEGREES,
) -> DataFrame:
    """Return `degrees_before` and `degrees_after` for each person reachable through either set of links."""
    masked_before = links_before.withColumn("searches", lit(_FIRST))
    masked_links = masked_before.unionByName(
        links_after.withColumn("searches", lit(_SECOND))
    )
    graph = LinkGraph(
        masked_links.groupBy("person_id", "title_id").agg(
            bit_or("searches").alias("searches")
        )
    )
    return _run_paired_searches(
        graph, source, max_degrees, "degrees_before", "degrees_after"
    )


def degrees_without_hubs(
    graph: LinkGraph,
    source: DataFrame,
    hub_count: int = 10,
    max_degrees: int = MAX_DEGREES,
) -> DataFrame:
    """Return each non-hub person's degrees before and after removing the hubs (the most credited people)."""
    hubs = snapshot(
        graph.most_credited(hub_count, other_than=source).selectExpr(
            "person_id", f"{_FIRST} AS searches"
        )
    )
    masked_graph = LinkGraph(
        graph.links.join(hubs.for_join(), "person_id", "left").fillna(
            {"searches": _BOTH}
        )
    )
    comparison = _run_paired_searches(
        masked_graph, source, max_degrees, "degrees_before", "degrees_after"
    )
    return comparison.join(hubs.for_join(), "person_id", "anti")


def find_asymmetric_degrees(
    edges: DataFrame, source: DataFrame, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return the people whose degrees from and to the source differ over directed bipartite `edges`."""
    reversed_edges = edges.select(
        col("neighbour").alias("id"),
        col("id").alias("neighbour"),
        when(col("kind") == PERSON, TITLE).otherwise(PERSON).alias("kind"),
        lit(_SECOND).alias("searches"),
    )
    bidirectional_edges = edges.withColumn("searches", lit(_FIRST)).unionByName(
        reversed_edges
    )
    masked_edges = bidirectional_edges.groupBy("id", "neighbour", "kind").agg(
        bit_or("searches").alias("searches")
    )
    comparison = _run_paired_searches(
        Graph.of_alternating_edges(masked_edges),
        source,
        max_degrees,
        "degrees_from",
        "degrees_to",
    )
    return comparison.filter("degrees_from IS DISTINCT FROM degrees_to")


def _compute_cost_history(
    graph: Graph, source: DataFrame, max_degrees: int, cost_expr: str
) -> DataFrame:
    """Return one row per person for each value of `degrees` that lowers their `cost`. The source has cost 0."""
    seeds = source.selectExpr("id", "0L AS cost")
    return union_person_levels(
        bellman_ford(graph, seeds, degrees_to_max_hops(max_degrees), cost_expr)
    )


def rating_weighted_distance(
    links: DataFrame,
    ratings: DataFrame,
    source: DataFrame,
    max_degrees: int = MAX_DEGREES,
) -> DataFrame:
    """Return each person's minimum path `cost` and the fewest `degrees` at that cost. Higher-rated titles cost less."""
    rating = col("average_rating")
    valid_rating = when(rating.between(WORST_RATING, BEST_RATING), rating).otherwise(
        WORST_RATING
    )
    cost_tenths = ((COST_CEILING - valid_rating) * 10).cast("bigint").alias("tenths")
    graph = LinkGraph(
        join_link_ratings(links, ratings).select("person_id", "title_id", cost_tenths)
    )
    return (
        _compute_cost_history(graph, source, max_degrees, "cost + tenths")
        .groupBy("person_id")
        .agg(
            expr("CAST(min(cost) * 0.1 AS decimal(4, 1)) AS cost"),
            F.max("degrees").alias("degrees"),
        )
    )


def first_connected_year(
    dated_graph: LinkGraph, source: DataFrame, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return the year in which each person first became reachable, over links with a known `year`.

    This is a minimax path problem (minimise the latest year on the path), so one search covers all years.
    """
    history = _compute_cost_history(
        dated_graph, source, max_degrees, "greatest(cost, year)"
    ).filter("degrees > 0")
    return history.groupBy("person_id").agg(
        F.min("cost").alias("first_year"),
        F.max("degrees").alias("degrees_then"),
        F.min("degrees").alias("degrees_now"),
    )


def chronological_degrees(
    dated_graph: LinkGraph, source: DataFrame, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return each person's minimum `degrees` and `earliest_year` of arrival over paths with non-decreasing years."""
    history = _compute_cost_history(
        dated_graph, source, max_degrees, "if(year >= cost, year, NULL)"
    ).filter("degrees > 0")
    return history.groupBy("person_id").agg(
        F.min("degrees").alias("degrees"), F.min("cost").alias("earliest_year")
    )


def find_nearest_hub(
    graph: LinkGraph, hub_count: int = 100, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return each person's nearest hub (most credited person), breaking ties by smallest id. All hubs share one BFS."""
    seeds = graph.most_credited(hub_count).selectExpr(
        "person_id AS id", "person_id AS hub_id"
    )
    levels = breadth_first_search(
        graph, seeds, degrees_to_max_hops(max_degrees), {"hub_id": "min(hub_id)"}
    )
    return union_person_levels(levels).select("person_id", "hub_id", "degrees")


def rank_by_closeness(
    graph: LinkGraph, centre_count: int = 20, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Return the reachable-person count, mean degrees and harmonic closeness of each of the most credited people."""
    bitset = Bitset(centre_count)
    centres = snapshot(
        graph.most_credited(centre_count).withColumn("slot", col("place") - 1)
    )
    seeds = centres.frame.selectExpr("person_id AS id", "slot")
    reached = union_person_levels(
        multi_source_bfs(graph, seeds, bitset, degrees_to_max_hops(max_degrees))
    ).filter("degrees > 0")
    counts_per_centre = array(
        *(count_if(bitset.has(slot)) for slot in range(centre_count))
    )
    totals = (
        reached.groupBy("degrees")
        .agg(counts_per_centre.alias("per_centre"))
        .select("degrees", posexplode("per_centre").alias("slot", "people"))
        .groupBy("slot")
        .agg(
            expr("sum(people) AS reached"),
            expr("try_divide(sum(people * degrees), sum(people)) AS mean_degrees"),
            expr("sum(people / degrees) AS closeness"),
        )
    )
    centre_stats = centres.frame.join(totals, "slot", "left").fillna(
        0, ["reached", "closeness"]
    )
    return centre_stats.select(
        "person_id", "title_count", "reached", "mean_degrees", "closeness"
    )
