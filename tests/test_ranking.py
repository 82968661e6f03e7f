from collections import Counter

import pytest

from castweave.operators import ranking
from tests import brute_force
from tests.builders import make_link_graph, random_links

LINKS = random_links(seed=4, people=600, titles=900)
PEOPLE = brute_force.distinct_people(LINKS)


def reference_pagerank(restart_probs, iterations):
    degrees, scores = (
        Counter(vertex for link in LINKS for vertex in link),
        restart_probs,
    )
    for _ in range(iterations):
        contributions = Counter()
        for title, person in LINKS:
            contributions[title] += scores.get(person, 0) / degrees[person]
        for title, person in LINKS:
            contributions[person] += contributions[title] / degrees[title]
        scores = {
            person: 0.15 * restart_probs.get(person, 0) + 0.85 * contributions[person]
            for person in PEOPLE
        }
    return {person: score for person, score in scores.items() if score}


def test_pagerank_exchanges_messages_per_block_not_per_person(spark, saved_rows):
    scores = dict(
        ranking.pagerank(make_link_graph(spark, LINKS), iterations=5).collect()
    )
    assert scores == pytest.approx(
        reference_pagerank(dict.fromkeys(PEOPLE, 1 / len(PEOPLE)), 5), rel=1e-9
    )
    assert saved_rows[-1] <= 16


def test_personalized_pagerank_exchanges_messages_per_block_and_keeps_all_positive_scores(
    spark, saved_rows
):
    scores = dict(
        ranking.personalized_pagerank(
            make_link_graph(spark, LINKS), "n1", iterations=5
        ).collect()
    )
    assert scores == pytest.approx(reference_pagerank({"n1": 1}, 5), rel=1e-9)
    assert saved_rows[-1] <= 16
