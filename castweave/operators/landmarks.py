"""Upper bounds on the degrees between any two people, from their degrees to a few landmarks.

A path through a landmark is a real path, so the shortest one never underestimates the distance.
The estimate is exact if a landmark lies on a shortest path. That is usually true of hubs, and always
true of a frequently requested landmark for the requests that name that person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, when

from castweave.functions.bitsets import Bitset
from castweave.operators.components import label_person_components
from castweave.operators.graph import LinkGraph
from castweave.operators.traversal import multi_source_bfs, union_person_levels
from castweave.plans.skew import top_n_per_group
from castweave.plans.snapshots import snapshot


def build_landmark_index(
    graph: LinkGraph,
    requested_people: DataFrame,
    hub_count: int = 44,
    top_requested_count: int = 4,
) -> DataFrame:
    """Return one row per linked person, with their `component_id` and their `degrees` to each of its landmarks.

    Each component has its own landmarks: its most credited people, and those whose `person_id` is most
    frequent in `requested_people`. Components are disjoint, so they all share the same few search slots.
    """
    people = snapshot(label_person_components(graph, graph.title_counts())).frame
    request_counts = people.join(
        requested_people.groupBy("person_id").count(), "person_id"
    )
    hubs = top_n_per_group(
        people, ["component_id"], [desc("title_count"), "person_id"], hub_count
    )
    top_requested = top_n_per_group(
        request_counts,
        ["component_id"],
        [desc("count"), "person_id"],
        top_requested_count,
    )
    seeds = hubs.selectExpr("person_id AS id", "place - 1 AS slot").unionByName(
        top_requested.selectExpr("person_id AS id", f"place - 1 + {hub_count} AS slot")
    )
    bitset = Bitset(hub_count + top_requested_count)
    landmark_degrees = array(
        *(
            F.min(when(bitset.has(slot), col("degrees").cast("int")))
            for slot in range(bitset.slots)
        )
    )
    reached = union_person_levels(multi_source_bfs(graph, seeds, bitset, None))
    index = reached.groupBy("person_id").agg(landmark_degrees.alias("degrees"))
    return index.join(people.select("person_id", "component_id"), "person_id")


def estimate_degrees(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an `estimate` to `pairs` (`source_id`, `target_id`), which is null if and only if no path connects them."""
    estimate_expr = """
        CASE WHEN source_id = target_id THEN 0L
             WHEN source.component_id = target.component_id
             THEN array_min(zip_with(source.degrees, target.degrees, (there, back) -> there + back))
        END AS estimate"""
    enriched_pairs = pairs
    for side in ("source", "target"):
        entries = index.selectExpr(
            f"person_id AS {side}_id", f"struct(component_id, degrees) AS {side}"
        )
        enriched_pairs = enriched_pairs.join(entries, f"{side}_id", "left")
    return enriched_pairs.selectExpr(*pairs.columns, estimate_expr)
