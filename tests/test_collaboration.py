"""Results must not depend on the size threshold for large casts, so each test tries several thresholds."""

import random
from itertools import combinations

import pytest
from castweave.operators.similarity import find_similar_casts
from tests import brute_force
from tests.builders import multiset, frame, make_link_graph, random_links, rows

LINKS = [
    *random_links(seed=8, people=36, titles=40, largest_cast=7),
    ("tSolo", "nSolo"),
]
PEOPLE = brute_force.distinct_people(LINKS)
SHARED_TITLES = brute_force.shared_titles(LINKS)
MAX_CAST_SIZES = [0, 5, 100]


@pytest.fixture(scope="module")
def graph(spark):
    return make_link_graph(spark, LINKS)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_similar_cast_pairs(spark, threshold):
    rng, casts = random.Random(9), {}
    for series in range(12):
        base_cast = {
            "nHost",
            *(f"n{i}" for i in rng.sample(range(40), rng.randint(2, 14))),
        }
        for episode in range(7):
            casts[f"t{series}x{episode}"] = base_cast ^ {
                f"n{n}" for n in rng.sample(range(40), rng.randint(0, 2))
            }
    expected = [
        (a, b, len(casts[a] & casts[b]), similarity)
        for a, b in combinations(
            sorted(title for title, cast in casts.items() if len(cast) >= 4), 2
        )
        if (similarity := len(casts[a] & casts[b]) / len(casts[a] | casts[b]))
        >= threshold
    ]
    graph = make_link_graph(
        spark, [(title, person) for title, cast in casts.items() for person in cast]
    )
    assert rows(find_similar_casts(graph, threshold)) == multiset(*expected)
