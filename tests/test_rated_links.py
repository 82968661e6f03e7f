from decimal import Decimal

import pytest

from castweave.operators import chains, degrees, graph
from castweave.plans.snapshots import snapshot
from tests.builders import (
    multiset,
    catalog,
    make_links_df,
    make_link_graph,
    rows,
    start,
    table,
)


@pytest.fixture
def graph_tasks(monkeypatch):
    """Record the partition count of each saved graph, with a target of ten links per task."""
    partition_counts = []
    save_edges = graph._save_edges

    def save_and_count_partitions(edges):
        edges_snapshot = save_edges(edges)
        partition_counts.append(edges_snapshot.frame.rdd.getNumPartitions())
        return edges_snapshot

    monkeypatch.setattr(graph, "TASK_LINKS", 10)
    monkeypatch.setattr(graph, "_save_edges", save_and_count_partitions)
    return partition_counts


def make_rated_cast(spark):
    links_df = make_links_df(spark, [("t0", f"n{i}") for i in range(95)])
    ratings_df = table(
        spark,
        "ratings",
        [{"title_id": "t0", "average_rating": Decimal("8.0"), "num_votes": 7}],
    )
    return links_df, ratings_df, start(spark, "n0")


def test_most_voted_chains_prepare_links_in_bounded_partitions(spark, graph_tasks):
    chains_df = chains.find_most_voted_chains(*make_rated_cast(spark), max_degrees=1)
    assert rows(chains_df.select("weakest_votes")) == multiset(*[(7,)] * 94)
    assert graph_tasks == [10]


def test_weighted_distances_prepare_links_in_bounded_partitions(spark, graph_tasks):
    distances_df = degrees.rating_weighted_distance(
        *make_rated_cast(spark), max_degrees=1
    )
    assert rows(distances_df.select("cost")) == multiset((0,), *[(3,)] * 94)
    assert graph_tasks == [10]


def test_spread_links_preserves_rows_and_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_LINKS", 10)
    input_catalog = catalog(spark, [("t0", f"n{i % 95}") for i in range(120)])
    repartitioned_df = snapshot(input_catalog.spread_links()).frame
    assert rows(repartitioned_df) == rows(input_catalog.links)
    assert repartitioned_df.rdd.getNumPartitions() > 12


def test_edges_are_sorted_in_bounded_partitions(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(graph, "TASK_LINKS", 10)
    link_graph = make_link_graph(spark, [(f"t{i}", f"n{i}") for i in range(95)])
    neighbours_df = link_graph.to_titles(snapshot(start(spark, "n7")))
    assert rows(neighbours_df) == multiset(("n7", "t7"))
    assert neighbours_df.rdd.getNumPartitions() == 10
