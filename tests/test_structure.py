import math
from itertools import product

import numpy as np
import pytest

from castweave.operators import cohesion, landmarks, ranking
from castweave.operators.betweenness import betweenness
from castweave.operators.components import label_connected_components
from castweave.plans import snapshots
from castweave.queries import search, structure
from tests import brute_force
from tests.builders import (
    multiset,
    cast_links,
    catalog,
    frame,
    make_link_graph,
    random_links,
    requests,
    rows,
    chain_links,
    write_tables,
)

# A sparse core, a cycle attached by a single bridge, a disconnected chain, and a title with a one-person cast.
CYCLE_LINKS = [
    *chain_links(4, "Ring"),
    *cast_links(tBack="nRing3 nRing0", tBridge="n0 nRing0"),
]
LINKS = [
    *random_links(seed=10, people=45, titles=30),
    *CYCLE_LINKS,
    *chain_links(3, "Island"),
    ("tSolo", "nSolo"),
]
NEIGHBOURS = brute_force.undirected_adjacency(LINKS)
PEOPLE = brute_force.distinct_people(LINKS)
DEGREES_BY_PERSON = {
    person: brute_force.degrees(NEIGHBOURS, person) for person in PEOPLE
}


@pytest.fixture(scope="module")
def graph(spark):
    return make_link_graph(spark, LINKS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write LINKS as input tables, with duplicate and unusable credits and a request for every pair of people."""
    known_for = {person.upper(): title.upper() for title, person in LINKS}
    request_rows = [
        (*source, *target) for source, target in product(known_for.items(), repeat=2)
    ]
    requests_df = requests(spark, *request_rows, (None, "", "\\N", "T0"))
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        catalog(spark, LINKS, {"nUnlinked": None}),
        requests=requests_df,
    )


def reach(person, max_degrees):
    return sum(
        distance <= max_degrees for distance in DEGREES_BY_PERSON[person].values()
    )


def test_connected_components_match_brute_force(spark, tables):
    people = [*PEOPLE, "nUnlinked"]
    expected = [
        (
            person,
            min(component),
            len(component),
            len({title for title, member in LINKS if member in component}),
        )
        for component in brute_force.groups(LINKS, people)
        for person in component
    ]
    assert rows(structure.connected_components(spark, tables)) == multiset(*expected)


def test_component_labelling_converges_on_long_paths_of_ascending_ids(spark):
    edges_df = (
        spark.range(3_999).filter("id != 1999").selectExpr("id", "id + 1 AS neighbour")
    )
    labelled_df = label_connected_components(spark.range(4_000), edges_df)
    assert rows(
        labelled_df.groupBy("component").agg({"id": "min"}).drop("component")
    ) == multiset((0,), (2_000,))


def test_articulation_points_match_brute_force(spark, tables):
    expected = brute_force.find_articulation_people(LINKS)
    assert len(expected) > 5
    assert rows(structure.cut_people(spark, tables)) == multiset(*expected)


def test_articulation_points_on_path_graph_use_bounded_snapshots_without_arrays(
    spark, no_broadcasts, monkeypatch
):
    recorded_snapshots = []
    original_described = snapshots._described
    monkeypatch.setattr(
        snapshots,
        "_described",
        lambda *args: recorded_snapshots.append(original_described(*args))
        or recorded_snapshots[-1],
    )
    links = chain_links(7)
    assert rows(cohesion.cut_people(make_link_graph(spark, links))) == multiset(
        *brute_force.find_articulation_people(links)
    )
    assert max(snapshot.rows for snapshot in recorded_snapshots) <= 13
    assert not [
        dtype
        for snapshot in recorded_snapshots
        for _, dtype in snapshot.frame.dtypes
        if "array" in dtype
    ]


def test_k_core_peeling_runs_until_convergence(spark, no_broadcasts):
    core_links = cast_links(t1="nA nB nC", t2="nA nB nC", t3="nA nB nC nD")
    peripheral_links = cast_links(t4="nA nD nE", t5="nB nC nD")
    core_df = cohesion.dense_core(make_link_graph(spark, core_links + peripheral_links))
    assert rows(core_df.select("id", "core_links", "all_links")) == multiset(
        ("nA", 3, 4),
        ("nB", 3, 4),
        ("nC", 3, 4),
        ("t1", 3, 3),
        ("t2", 3, 3),
        ("t3", 3, 4),
    )


def test_global_and_personalized_pagerank_after_one_iteration(spark):
    graph = make_link_graph(spark, cast_links(t1="nA nB", t2="nB nC", t3="nD"))
    scores = dict(ranking.pagerank(graph, iterations=1, damping=0.8).collect())
    assert scores == pytest.approx({"nA": 0.2, "nB": 0.35, "nC": 0.2, "nD": 0.25})
    scores = dict(
        ranking.personalized_pagerank(graph, "nA", iterations=1, damping=0.8).collect()
    )
    assert scores == pytest.approx({"nA": 0.6, "nB": 0.4})
    assert ranking.personalized_pagerank(graph, "nUnlinked", iterations=1).count() == 0


def assert_close_betweenness(actual, expected):
    assert actual.keys() == expected.keys()
    for person, expected_score in expected.items():
        assert abs(actual[person] - expected_score) <= (
            0.02 + expected_score / 10 if expected_score else 0
        )
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.15)


def test_betweenness_approximates_brute_force(spark, tables):
    actual = dict(structure.betweenness_estimates(spark, tables).collect())
    assert_close_betweenness(actual, brute_force.betweenness(LINKS))


def test_betweenness_stays_accurate_with_small_components_and_large_cast(spark):
    small_component_links = [
        link for i in range(1_000) for link in chain_links(3, f"Chain{i}x")
    ]
    links = [
        *small_component_links,
        *(("tHuge", f"n{i}") for i in range(1_001)),
        *cast_links(tSide="n0 nOutside"),
    ]
    people = brute_force.distinct_people(links)
    raw_betweenness = {"n0": 1_000} | {f"nChain{i}x1": 1 for i in range(1_000)}
    expected = {
        person: raw_betweenness.get(person, 0) / math.comb(len(people) - 1, 2)
        for person in people
    }
    assert_close_betweenness(
        dict(betweenness(make_link_graph(spark, links)).collect()), expected
    )


def test_landmark_estimates_are_upper_bounds_and_exact_for_frequently_requested_person(
    spark, graph
):
    index_df = landmarks.build_landmark_index(
        graph, frame(spark, [("nRing2",)], "person_id string"), hub_count=4
    )
    pairs_df = frame(
        spark, product(PEOPLE, repeat=2), "source_id string, target_id string"
    )
    errors = {}
    for source, target, estimate in landmarks.estimate_degrees(
        index_df, pairs_df
    ).collect():
        assert (estimate is None) == (target not in DEGREES_BY_PERSON[source])
        if estimate is not None:
            errors[source, target] = estimate - DEGREES_BY_PERSON[source][target]
    assert index_df.count() == len(PEOPLE)
    assert min(errors.values()) == 0
    assert all(
        error == 0
        for (source, target), error in errors.items()
        if source in (target, "nRing2")
    )
    assert sum(error <= 1 for error in errors.values()) >= 0.8 * len(errors)


def test_every_resolved_request_gets_an_estimate(spark, tables):
    estimates = search.request_degree_estimates(spark, tables).collect()
    assert len(estimates) == len(PEOPLE) ** 2
    for _, source, target, estimate in estimates:
        exact_degrees = DEGREES_BY_PERSON[source].get(target)
        assert estimate in (
            (None,) if exact_degrees is None else (exact_degrees, exact_degrees + 1)
        )


@pytest.mark.parametrize(
    "operator",
    [
        cohesion.cut_people,
        cohesion.dense_core,
        betweenness,
        ranking.pagerank,
    ],
)
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(make_link_graph(spark, [])).count() == 0
