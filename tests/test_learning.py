"""Held-out accuracy on built and sample tables, and small cases for what must never leak or break."""

import random
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64
from castweave.learning.communities import detect_communities
from castweave.learning.duplicates import link_duplicate_people, remap_duplicate_credits
from castweave.learning.genres import predict_genres
from castweave.learning.ratings import predict_ratings
from castweave.operators.catalog import Catalog
from castweave.queries import learning
from tests import brute_force
from tests.builders import (
    multiset,
    cast_links,
    catalog,
    make_synthetic_catalog,
    make_link_graph,
    rows,
    table,
    chain_links,
    write_tables,
)


@pytest.fixture(scope="module", params=["built world", "sample tables"])
def tables(request, spark, tmp_path_factory, medium_tables):
    if request.param == "sample tables":
        return medium_tables
    synthetic_catalog, ratings_df = make_synthetic_catalog(spark, seed=12)
    return write_tables(
        tmp_path_factory.mktemp("world"), synthetic_catalog, ratings=ratings_df
    )


@pytest.fixture(scope="module")
def sample(spark, tables):
    return Catalog.read(spark, tables)


@pytest.fixture(scope="module")
def links(sample):
    return [
        tuple(row) for row in sample.links.select("title_id", "person_id").collect()
    ]


@pytest.fixture(scope="module")
def studio(spark):
    """Return a catalog with two older titles that share a person, and three recent titles."""
    title_rows = [
        ("t1", "1990", "Drama,Noir"),
        ("t2", "20??", "Noir"),
        ("t3", "2019", "Opera"),
        ("t4", "2020", None),
        ("tUncredited", "2021", "\\N"),
    ]
    titles_df = table(
        spark,
        "titles",
        [dict(zip(("title_id", "start_year", "genres"), row)) for row in title_rows],
    )
    return replace(
        catalog(spark, cast_links(t1="nA nB", t2="nB nC", t3="nA nC nD", t4="nD")),
        titles=titles_df,
    )


@pytest.mark.parametrize(
    ("known", "expected"), [({"t3": "9.0"}, 5.5), ({"t1": "4.0", "t3": "9.0"}, 4.0)]
)
def test_recent_title_ratings_do_not_leak_into_training(spark, studio, known, expected):
    ratings_df = table(
        spark,
        "ratings",
        [
            {"title_id": title, "average_rating": Decimal(r)}
            for title, r in known.items()
        ],
    )
    predicted = dict(predict_ratings(studio, ratings_df).collect())
    assert predicted == pytest.approx(
        dict.fromkeys(["t3", "t4", "tUncredited"], expected)
    )


def test_genre_prediction_avoids_join_fanout_on_title_type(
    spark, no_broadcasts, saved_rows
):
    title_rows = [
        {
            "title_id": f"t{i}",
            "title_type": "movie",
            "start_year": str(2018 + i % 2),
            "genres": f"G{i % 40},G0",
        }
        for i in range(400)
    ]
    input_catalog = replace(
        catalog(spark, []), titles=table(spark, "titles", title_rows)
    )
    saved_rows.clear()
    assert rows(predict_genres(input_catalog).select("predicted_genre")) == multiset(
        *[("G0",)] * 200
    )
    assert max(saved_rows) == 2


def test_communities_have_high_modularity_and_stay_within_components(
    spark, tables, links
):
    assignments = learning.community_detection(spark, tables).collect()
    community_by_vertex = {row.id: row.community_id for row in assignments}
    members = brute_force.directed_adjacency(
        (label, vertex) for vertex, label in community_by_vertex.items()
    )
    assert community_by_vertex.keys() == {vertex for link in links for vertex in link}
    assert all(label == min(group) for label, group in members.items())
    assert all(
        row.community_size == len(members[row.community_id]) for row in assignments
    )

    volumes = Counter(community_by_vertex[vertex] for link in links for vertex in link)
    internal_link_count = sum(
        community_by_vertex[title] == community_by_vertex[person]
        for title, person in links
    )
    assert (
        internal_link_count / len(links)
        - sum((volume / 2 / len(links)) ** 2 for volume in volumes.values())
        >= 0.7
    )
    components = brute_force.groups(links, brute_force.distinct_people(links))
    component_communities = [
        {community_by_vertex[person] for person in component}
        for component in components
    ]
    assert sum(map(len, component_communities)) == len(
        set().union(*component_communities)
    )


def test_hub_person_does_not_merge_communities(spark):
    community_links = [
        (f"t{s}{title}", f"n{s}{person}")
        for s in "ABC"
        for title in range(5)
        for person in range(4)
    ]
    hub_links = sorted({(title, "nHost") for title, _ in community_links})
    assignments = (
        detect_communities(make_link_graph(spark, community_links + hub_links))
        .filter("id != 'nHost'")
        .collect()
    )
    assert {(row.id[1], row.community_id) for row in assignments} == {
        ("A", "nA0"),
        ("B", "nB0"),
        ("C", "nC0"),
    }


def test_links_duplicate_people_and_remaps_their_credits(sample):
    # Synthetic duplicates: about one in ten people gets a second record with roughly half of their titles.
    is_duplicated = xxhash64("person_id") % 10 == 0
    duplicate_id = concat("person_id", lit("b"))
    reassigned_id = when(
        is_duplicated & (xxhash64("title_id") % 2 == 0), duplicate_id
    ).otherwise(col("person_id"))
    people_df = sample.people.unionByName(
        sample.people.filter(is_duplicated).withColumn("person_id", duplicate_id)
    )
    dirty_catalog = Catalog(
        sample.titles, sample.links.withColumn("person_id", reassigned_id), people_df
    )

    verdicts_df = link_duplicate_people(dirty_catalog)
    linked_pairs = {
        tuple(sorted(row[:2]))
        for row in verdicts_df.filter("verdict = 'same_person'").collect()
    }
    title_counts = Counter(row.person_id for row in dirty_catalog.credits.collect())
    detectable_pairs = {
        (person, f"{person}b")
        for person in title_counts
        if min(title_counts[person], title_counts[f"{person}b"]) >= 2
    }
    assert sum(
        right_id == f"{left_id}b" for left_id, right_id in linked_pairs
    ) >= 0.95 * len(linked_pairs)
    assert len(linked_pairs & detectable_pairs) >= 0.7 * len(detectable_pairs)
    assert remap_duplicate_credits(dirty_catalog.credits, verdicts_df).select(
        "person_id"
    ).distinct().count() == len(title_counts) - len(linked_pairs)


def test_same_name_people_with_different_life_dates_or_shared_title_are_not_linked(
    spark,
):
    people_rows = [
        ("n1", "Ada", "1950"),
        ("n2", "Ada", "1951"),
        ("n3", "Bo", "1960"),
        ("n4", "Bo", "1960"),
        ("nC", "Cy"),
    ]
    people_df = table(
        spark,
        "people",
        [
            dict(zip(("person_id", "primary_name", "birth_year"), row))
            for row in people_rows
        ],
    )
    input_catalog = replace(
        catalog(spark, cast_links(t1="n1 nC", t2="n2 nC", t3="n3 n4 nC")),
        people=people_df,
    )
    assert rows(
        link_duplicate_people(input_catalog).select(
            "primary_name", "verdict", "confidence"
        )
    ) == multiset(
        ("Ada", "different_life_dates", 0.0), ("Bo", "credited_together", 0.0)
    )


def test_catalog_without_duplicates_has_no_matches(sample):
    # Synthetic name collisions: each person shares a name with about four unrelated people.
    shared_name = concat(
        lit("Name "), pmod(xxhash64("person_id"), lit(sample.people.count() // 5))
    )
    verdicts_df = link_duplicate_people(
        replace(sample, people=sample.people.withColumn("primary_name", shared_name))
    )
    assert {row.verdict for row in verdicts_df.filter("confidence > 0").collect()} == {
        "weak_evidence"
    }


def test_links_last_two_of_three_same_name_people_regardless_of_cast_size_threshold(
    spark,
):
    professions = {"n1": "editor", "n2": "actor", "n3": "actor"}
    shared_cast = [f"nMember{i}" for i in range(39)]
    links = [
        (f"t{candidate_id}", person)
        for candidate_id in professions
        for person in (candidate_id, *shared_cast)
    ]
    links += cast_links(tn3="nExtra") + chain_links(2_000, "Unrelated")
    candidates = [
        {"person_id": candidate_id, "primary_name": "Ada", "professions": profession}
        for candidate_id, profession in professions.items()
    ]
    other_ids = brute_force.distinct_people(links) - professions.keys()
    people_df = table(
        spark, "people", [*candidates, *({"person_id": person} for person in other_ids)]
    )
    input_catalog = replace(catalog(spark, links), people=people_df)
    verdicts = [
        rows(link_duplicate_people(input_catalog, largest_cast=size))
        for size in (32, 40, 100)
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert [(*row[:2], row[3]) for row in verdicts[0] if row[-1] == "same_person"] == [
        ("n2", "n3", 39)
    ]
