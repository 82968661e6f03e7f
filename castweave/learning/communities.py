"""Community detection for people and titles by greedy modularity optimisation, after Liu and Murata (2010).

The algorithm alternates between two phases. In a *local move*, all titles or all people pick their
best community while the other side stays fixed, which prevents oscillation. In a *merge*, whole
communities join the neighbour with the highest modularity gain. Labels propagate only along
edges, so a community never spans two connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from castweave.functions.adjacency import PERSON, TITLE
from castweave.operators.graph import LinkGraph
from castweave.operators.traversal import aggregate_by_neighbour
from castweave.plans.skew import prepare_lookup_table
from castweave.plans.snapshots import Snapshot, snapshot

# Each title is initially labelled with its highest-degree person, avoiding hubs: people whose
# expected number of edges to the title under the null model is at least this threshold.
_HUB_THRESHOLD = 0.1


def detect_communities(graph: LinkGraph, min_gain: float = 0.02) -> DataFrame:
    """Return each non-isolated vertex's `id`, `kind`, `community_id` (the smallest member id) and `community_size`.

    Merging stops after an iteration that improves modularity by less than `min_gain`.
    """
    people, titles = (
        snapshot(counts.toDF("id", "links"))
        for counts in (graph.title_counts(), graph.cast_sizes())
    )
    people, titles = _run_local_moves(
        graph, people, _init_communities(graph, people, titles)
    )
    people, titles = _run_local_moves(
        graph, people, _merge_communities(graph, people, titles, min_gain)
    )

    members = people.frame.withColumn("kind", lit(PERSON)).unionByName(
        titles.frame.withColumn("kind", lit(TITLE))
    )
    community_stats = members.groupBy("community").agg(
        F.min("id").alias("community_id"), count("*").alias("community_size")
    )
    return members.join(prepare_lookup_table(community_stats), "community").select(
        "id", "kind", "community_id", "community_size"
    )


def _init_communities(graph: LinkGraph, people: Snapshot, titles: Snapshot) -> Snapshot:
    candidates = graph.to_titles(people).join(
        titles.for_join().toDF("neighbour", "cast_size"), "neighbour"
    )
    score_expr = f"if(links * double(cast_size) < {_HUB_THRESHOLD * graph.saved.rows}D, links, -links)"
    best_person_expr = f"max_by(id, struct({score_expr}, xxhash64(id)))"
    return snapshot(
        aggregate_by_neighbour(
            candidates, {"links": "count(1)", "community": best_person_expr}
        )
    )


def _run_local_moves(
    graph: LinkGraph, people: Snapshot, titles: Snapshot
) -> tuple[Snapshot, Snapshot]:
    people = _reassign_communities(graph, people, titles, hops=1)
    return people, _reassign_communities(graph, titles, people, hops=0)


def _reassign_communities(
    graph: LinkGraph, active_side: Snapshot, fixed_side: Snapshot, hops: int
) -> Snapshot:
    """Assign each vertex in `active_side` to the neighbouring community with the highest modularity gain."""
    volumes = fixed_side.bounding(
        fixed_side.frame.groupBy("community").agg(F.sum("links").alias("volume"))
    )
    candidates = (
        graph.follow(fixed_side, hops)
        .groupBy("neighbour", "community")
        .count()
        .join(prepare_lookup_table(volumes), "community")
        .join(
            active_side.for_join().selectExpr("id AS neighbour", "links"), "neighbour"
        )
    )
    gain_expr = f"count - links * (volume / {max(graph.saved.rows, 1)}L)"
    best_community_expr = f"max_by(community, struct({gain_expr}, xxhash64(community)))"
    return snapshot(
        aggregate_by_neighbour(
            candidates, {"links": "max(links)", "community": best_community_expr}
        )
    )


def _merge_communities(
    graph: LinkGraph, people: Snapshot, titles: Snapshot, min_gain: float
) -> Snapshot:
    """Iteratively merge communities, coarsening the community graph each time, and return the relabelled titles."""
    labelled_edges = (
        graph.to_titles(people)
        .selectExpr("neighbour AS id", "community AS other")
        .join(titles.for_join(), "id")
    )
    bidirectional_edges = labelled_edges.selectExpr(
        "stack(2, community, other, other, community) AS (community, other)",
        "1L AS links",
    )
    community_edges = snapshot(_sum_community_links(bidirectional_edges))
    merged_titles = titles.frame
    while True:
        merges = snapshot(
            _find_best_merges(community_edges, max(graph.saved.rows, 1)),
            gain=F.sum("gain"),
        )
        merged_titles = _relabel_communities(merged_titles, "community", merges)
        if not merges.rows or merges.facts["gain"] < min_gain:
            return snapshot(merged_titles)
        community_edges = snapshot(
            _sum_community_links(
                _relabel_communities(
                    _relabel_communities(community_edges.frame, "community", merges),
                    "other",
                    merges,
                )
            )
        )


def _sum_community_links(community_edges: DataFrame) -> DataFrame:
    return community_edges.groupBy("community", "other").agg(
        F.sum("links").alias("links")
    )


def _find_best_merges(community_edges: Snapshot, total_links: int) -> DataFrame:
    """Return each community's best merge target (`into`), provided the target is larger and is not itself merging."""
    community_volumes = community_edges.frame.groupBy("community").agg(
        expr(f"sum(links) / {total_links}L AS volume")
    )
    volume_lookup = prepare_lookup_table(community_edges.bounding(community_volumes))
    candidate_merges = (
        community_edges.frame.filter("community != other")
        .join(volume_lookup, "community")
        .join(volume_lookup.toDF("other", "other_volume"), "other")
        .groupBy("community", "volume")
        .agg(
            expr(
                f"max(struct(links / {total_links}L - volume * other_volume / 2 AS gain, other_volume, other)) AS best"
            )
        )
        .filter("best.gain > 0")
        .filter(
            "volume < best.other_volume OR (volume = best.other_volume AND community < best.other)"
        )
        .selectExpr("community", "best.other AS into", "best.gain")
    )
    return candidate_merges.join(
        candidate_merges.selectExpr("community AS into"), "into", "anti"
    )


def _relabel_communities(df: DataFrame, column: str, merges: Snapshot) -> DataFrame:
    label_mapping = merges.for_join().selectExpr(f"community AS {column}", "into")
    return (
        df.join(label_mapping, column, "left")
        .withColumn(column, coalesce("into", column))
        .drop("into")
    )
