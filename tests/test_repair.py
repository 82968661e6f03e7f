import random

import pytest

from castweave.operators.graph import Graph
from castweave.operators.repair import EditedGraph, repair_tree
from tests import brute_force
from tests.builders import frame, random_links

MAX_HOPS = 6


def bidirectional_edges(links):
    return {*links, *(link[::-1] for link in links)}


def build_bfs_tree(links, max_hops=MAX_HOPS):
    paths = brute_force.shortest_paths(
        brute_force.undirected_adjacency(links), "n0", max_hops
    )
    return {
        vertex: (len(path) - 1, (None, *path)[-2]) for vertex, path in paths.items()
    }


def run_repair(spark, tree, old_links, new_links):
    base_graph = Graph.of_edges(
        frame(spark, bidirectional_edges(old_links), "id string, neighbour string")
    )
    changed_edges = [
        (*edge, edge in bidirectional_edges(new_links))
        for edge in bidirectional_edges(old_links ^ new_links)
    ]
    edits_df = frame(
        spark, changed_edges, "id string, neighbour string, present boolean"
    )
    tree_df = frame(
        spark,
        [(vertex, *entry) for vertex, entry in tree.items()],
        "id string, hops long, parent_id string",
    )
    return {
        row.id: row[1:]
        for row in repair_tree(
            EditedGraph(base_graph, edits_df), tree_df, edits_df, MAX_HOPS
        ).collect()
    }


@pytest.mark.parametrize("seed", range(3))
def test_repaired_path_lengths_match_full_bfs(spark, seed):
    rng, links = random.Random(seed), set(random_links(seed))
    candidate_links, tree = sorted(
        links | set(random_links(seed + 100))
    ), build_bfs_tree(links)
    for _ in range(3):
        old_links, links = links, links ^ set(rng.sample(candidate_links, 14))
        tree |= run_repair(spark, tree, old_links, links)
        tree = {vertex: entry for vertex, entry in tree.items() if entry[0] is not None}
        assert {vertex: tree[vertex][0] for vertex in tree} == {
            vertex: hops for vertex, (hops, _) in build_bfs_tree(links).items()
        }
        for vertex, (hops, parent) in tree.items():
            assert vertex == "n0" or (
                (parent, vertex) in bidirectional_edges(links)
                and tree[parent][0] == hops - 1
            )


def test_removing_non_tree_edge_produces_no_updates(spark):
    links = {("t1", "n0"), ("t1", "n1"), ("t2", "n0"), ("t2", "n1")}
    assert run_repair(spark, build_bfs_tree(links), links, links - {("t2", "n1")}) == {}
