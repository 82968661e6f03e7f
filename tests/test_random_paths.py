from collections import Counter
from itertools import product

import pytest

from castweave.operators import random_paths
from castweave.operators.random_paths import RandomPathSampler
from tests import brute_force
from tests.builders import cast_links, frame, make_link_graph, random_links, chain_links

TRIALS_SCHEMA = "trial long, source_id string, target_id string"


@pytest.mark.parametrize("spare_edges", [0, 10**9])
def test_paths_are_sampled_uniformly_despite_uneven_branching(
    spark, monkeypatch, spare_edges
):
    monkeypatch.setattr(random_paths, "SPARE_EDGES", spare_edges)
    links = cast_links(
        t1="nA nB",
        t2="nA nB",
        t3="nA nB",
        t4="nA nC",
        t5="nB nC nD",
        t6="nC nD",
        t7="nD nE",
        t8="nD nE",
    )
    shortest_paths = brute_force.all_shortest_chains(
        brute_force.undirected_adjacency(links), "nA"
    )["nE"]
    trials_df = spark.range(3_000).selectExpr(
        "id AS trial", "'nA' AS source_id", "'nE' AS target_id"
    )
    samples_df = RandomPathSampler(make_link_graph(spark, links)).draw(trials_df)
    path_counts = Counter(tuple(row.path) for row in samples_df.collect())
    assert path_counts == pytest.approx(
        dict.fromkeys(shortest_paths, 3_000 / len(shortest_paths)), rel=0.2
    )


def test_samples_shortest_path_for_connected_pairs_and_null_otherwise(
    spark, no_broadcasts
):
    links = [*random_links(seed=6, people=30, titles=24), *chain_links(3, "Island")]
    neighbours = brute_force.undirected_adjacency(links)
    vertices = sorted({*neighbours, "nUnlinked"})
    shortest_paths = {
        source: brute_force.all_shortest_chains(neighbours, source)
        for source in vertices
    }
    trials = [
        (trial, *pair)
        for trial, pair in enumerate(product(vertices, [*vertices, None]))
    ]
    samples = (
        RandomPathSampler(make_link_graph(spark, links))
        .draw(frame(spark, trials, TRIALS_SCHEMA))
        .collect()
    )
    assert len(samples) == len(trials)
    for _, source, target, path in samples:
        assert (path and tuple(path)) in shortest_paths[source].get(target, [None])


def test_empty_trials_return_no_paths(spark):
    assert (
        RandomPathSampler(make_link_graph(spark, chain_links(2)))
        .draw(frame(spark, [], TRIALS_SCHEMA))
        .count()
        == 0
    )
