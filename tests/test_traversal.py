"""Compare single-source searches with brute force on graphs small enough to enumerate every chain."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from castweave.operators import chains, degrees
from castweave.operators.graph import Graph, LinkGraph
from tests import brute_force
from tests.builders import (
    multiset,
    cast_links,
    catalog,
    frame,
    make_links_df,
    make_link_graph,
    random_links,
    rows,
    start,
    chain_links,
)

LINKS = random_links(seed=1, people=22, titles=20, largest_cast=3)
NEIGHBOURS = brute_force.undirected_adjacency(LINKS)
TITLES = sorted({title for title, _ in LINKS})
SEARCH_DEPTH = 3


@pytest.fixture(scope="module")
def graph(spark):
    return make_link_graph(spark, LINKS)


@pytest.fixture(scope="module")
def source(spark):
    return start(spark, "n0")


def expected_shortest_chains():
    target_paths = brute_force.all_shortest_chains(NEIGHBOURS, "n0").items()
    return {
        target: paths
        for target, paths in target_paths
        if brute_force.is_person(target) and len(paths[0]) // 2 <= SEARCH_DEPTH
    }


def title_values_by_person(values_by_title):
    """Map each person to the title values along every simple chain from n0, up to SEARCH_DEPTH."""
    values_by_person = defaultdict(list)
    for chain in brute_force.all_simple_chains(NEIGHBOURS, ("n0",), SEARCH_DEPTH):
        values_by_person[chain[-1]].append(
            [values_by_title[title] for title in chain[1::2]]
        )
    return values_by_person


def test_distances_respect_edge_direction_with_cycles_and_dead_ends(
    spark, source, no_broadcasts
):
    edges = [
        ("n0", "a"),
        ("a", "n0"),
        ("a", "a"),
        ("n0", "b10"),
        ("n0", "b9"),
        ("b9", "c"),
        ("b10", "c"),
    ]
    edges += [("c", "n0"), ("c", "end"), ("end", "a"), ("unreached", "n0")]
    directed_graph = Graph.of_edges(frame(spark, edges, "id string, neighbour string"))
    paths = brute_force.shortest_paths(brute_force.directed_adjacency(edges), "n0")
    expected = [
        (target, len(path) - 1, path[-2] if target != "n0" else None, path)
        for target, path in paths.items()
    ]
    assert rows(chains.compute_distances(directed_graph, source)) == multiset(*expected)
    assert paths["c"] == ("n0", "b10", "c")


def test_degree_table_stops_at_six_degrees_by_default(spark, source):
    degrees_df = degrees.degree_table(make_link_graph(spark, chain_links(8)), source)
    assert rows(degrees_df) == multiset(
        ("n0", 0, None, None),
        *((f"n{i}", i, f"t{i - 1}", f"n{i - 1}") for i in range(1, 7)),
    )


def test_unknown_source_reaches_nobody_and_uncredited_source_reaches_only_itself(spark):
    small_catalog = catalog(spark, cast_links(t0="n0 n1"), names={"nAlone": "Alone"})
    graph = small_catalog.graph()
    assert (
        rows(degrees.degree_table(graph, small_catalog.person("nUnknown")))
        == multiset()
    )
    assert rows(
        degrees.degree_table(graph, small_catalog.person("nAlone"))
    ) == multiset(("nAlone", 0, None, None))
    assert rows(
        degrees.degree_histogram(
            graph, small_catalog.person("nUnknown"), small_catalog.people
        )
    ) == multiset((-1, 3, 1.0, None))


def test_unbounded_search_traverses_chain_attached_to_large_core(spark, source):
    links = [("tCore", f"nCore{i}") for i in range(1_500)] + [
        ("tCore", "n0"),
        ("tCore", "nTrail0"),
        *chain_links(4, "Trail"),
    ]
    people_df = frame(
        spark,
        [(person,) for person in [*brute_force.distinct_people(links), "nAlone"]],
        "person_id string",
    )
    histogram_df = degrees.degree_histogram(
        make_link_graph(spark, links), source, people_df
    ).drop("share")
    assert rows(histogram_df) == multiset(
        (-1, 1, None),
        (0, 1, 1),
        (1, 1501, 1502),
        (2, 1, 1503),
        (3, 1, 1504),
        (4, 1, 1505),
    )


def test_shortest_path_from_title_to_person(spark):
    title_graph = make_link_graph(spark, chain_links(4)).from_titles()
    source_df = start(spark, "t0")
    assert rows(chains.shortest_path(title_graph, source_df, "n2")) == multiset(
        *enumerate(["t0", "n1", "t1", "n2"])
    )
    assert (
        rows(chains.shortest_path(title_graph, source_df, "n2", max_hops=2))
        == multiset()
    )


def test_shortest_chain_counts_match_brute_force(graph, source):
    expected = [
        (person, len(paths[0]) // 2, len(paths))
        for person, paths in expected_shortest_chains().items()
    ]
    assert rows(chains.count_shortest_chains(graph, source, SEARCH_DEPTH)) == multiset(
        *expected
    )


def test_shortest_path_links_match_brute_force(graph, source):
    target, paths = max(
        expected_shortest_chains().items(), key=lambda item: (len(item[1]), item[0])
    )
    link_counts = Counter(
        (path[hop - 1], path[hop], hop) for path in paths for hop in range(1, len(path))
    )
    assert len(paths) > 1
    assert rows(chains.find_shortest_path_links(graph, source, target)) == multiset(
        *((*link, n) for link, n in link_counts.items())
    )
    assert (
        rows(chains.find_shortest_path_links(graph, source, "nUnknown", max_degrees=1))
        == multiset()
    )


def test_brandes_dependencies_match_brute_force(graph, source):
    paths_by_person = expected_shortest_chains()
    expected = {
        person: sum(
            person in path[1:-1] and 1 / len(paths)
            for paths in paths_by_person.values()
            for path in paths
        )
        for person in paths_by_person.keys() - {"n0"}
    }
    assert dict(
        chains.compute_brandes_dependencies(graph, source, SEARCH_DEPTH)
        .drop("degrees")
        .collect()
    ) == pytest.approx(expected)


def test_most_voted_chain_maximizes_bottleneck_votes_among_shortest_chains(
    spark, source
):
    rng = random.Random(2)
    votes = {title: rng.randint(1, 50) for title in TITLES[3:]}

    def get_bottleneck_votes(path):
        return min(votes.get(title, 0) for title in path[1::2])

    ratings_df = frame(spark, votes.items(), "title_id string, num_votes int")
    actual = chains.find_most_voted_chains(
        catalog(spark, LINKS).links, ratings_df, source, SEARCH_DEPTH
    ).collect()
    paths_by_person = expected_shortest_chains()
    assert sorted(row.person_id for row in actual) == sorted(
        paths_by_person.keys() - {"n0"}
    )
    for row in actual:
        assert tuple(row.path) in paths_by_person[row.person_id]
        assert (
            row.weakest_votes
            == get_bottleneck_votes(row.path)
            == max(map(get_bottleneck_votes, paths_by_person[row.person_id]))
        )


def test_lowest_cost_chain_may_be_longer_than_shortest_chain(spark, source):
    rng = random.Random(3)
    ratings = {
        title: Decimal(rng.choice(["0.0", "2.5", "9.0", "9.9", "10.0", "11.0"]))
        for title in TITLES[2:]
    }
    costs = {
        title: 11 - ratings[title] if 1 <= ratings.get(title, 0) <= 10 else 10
        for title in TITLES
    }
    expected = [
        (p, *min((sum(c), len(c)) for c in chain_costs))
        for p, chain_costs in title_values_by_person(costs).items()
    ]
    assert any(
        length > brute_force.degrees(NEIGHBOURS, "n0")[person]
        for person, _, length in expected
    )
    ratings_df = frame(
        spark, ratings.items(), "title_id string, average_rating decimal(3, 1)"
    )
    result_df = degrees.rating_weighted_distance(
        make_links_df(spark, LINKS), ratings_df, source, SEARCH_DEPTH
    )
    assert rows(result_df) == multiset(("n0", 0, 0), *expected)


def test_temporal_searches_match_brute_force(spark, source):
    rng = random.Random(4)
    years = {title: rng.choice([0, 1990, 1990, 2000, 2010]) for title in TITLES}
    dated_links = [(title, person, years[title]) for title, person in LINKS]
    temporal_graph = LinkGraph(
        frame(spark, dated_links, "title_id string, person_id string, year long")
    )
    years_by_person = title_values_by_person(years)

    expected_first_connected = [
        (p, *min((max(c), len(c)) for c in chain_years), min(map(len, chain_years)))
        for p, chain_years in years_by_person.items()
    ]
    assert rows(
        degrees.first_connected_year(temporal_graph, source, SEARCH_DEPTH)
    ) == multiset(*expected_first_connected)

    chronological_years = {
        person: [c for c in chain_years if c == sorted(c)]
        for person, chain_years in years_by_person.items()
    }
    expected_chronological = [
        (p, min(map(len, chain_years)), min(c[-1] for c in chain_years))
        for p, chain_years in chronological_years.items()
        if chain_years
    ]
    assert rows(
        degrees.chronological_degrees(temporal_graph, source, SEARCH_DEPTH)
    ) == multiset(*expected_chronological)


def test_closeness_handles_more_than_64_sources_and_isolated_person(spark):
    links = [*random_links(seed=5, people=90, titles=70), ("tSolo", "nSolo")]
    neighbours = brute_force.undirected_adjacency(links)
    people = brute_force.distinct_people(links)
    ranking = {
        row.person_id: row
        for row in degrees.rank_by_closeness(
            make_link_graph(spark, links), 100, 2
        ).collect()
    }
    assert sorted(ranking) == people and len(people) > 64
    for person, row in ranking.items():
        distances = [
            distance
            for distance in brute_force.degrees(neighbours, person, 2).values()
            if distance
        ]
        assert (row.reached, row.closeness) == (
            len(distances),
            pytest.approx(sum(1 / distance for distance in distances)),
        )
    assert ranking["nSolo"].mean_degrees is None
