import pytest

from castweave.operators import resolution
from tests.builders import multiset, cast_links, catalog, frame, requests, rows

NAMES = {
    "n9": "Ada Vale",
    "n10": "Ada Vale",
    "n11": "Ada Vale",
    "n2": "ΟΔΟΣ  É",
    "n3": "Bo😀",
    "n4": "\\N",
    "nIdle": "Cy",
    "t1": "Dusk",
    "t2": "Dusk",
    "t3": "Dawn",
    "t4": "",
}


@pytest.fixture(scope="module")
def town(spark):
    return catalog(
        spark,
        cast_links(t1="n9 n2 n3 n4", t2="n9 n10", t3="n9", t4="n10", t5="n9", t6="n11"),
        NAMES,
    )


@pytest.fixture(scope="module")
def named(town):
    return resolution.join_link_names(town.links, town.names)


def make_source_requests(spark, *sources):
    return requests(spark, *((*source, None, None) for source in sources))


def collect_source_sides(result_df):
    return [
        tuple(row)[2:]
        for row in result_df.filter("side = 'source'")
        .orderBy("request_id", "person_id")
        .collect()
    ]


def test_exact_resolution(spark, town):
    requests_df = make_source_requests(
        spark,
        ("Ada Vale", "Dusk"),
        ("Ada Vale", "Dawn"),
        ("Ada Vale", ""),
        ("Cy", "Dusk"),
        ("\\N", "Dusk"),
    )
    assert collect_source_sides(
        resolution.get_resolution_status(town.links, town.names, requests_df)
    ) == [
        ("ambiguous", 2, "n10"),
        ("resolved", 1, "n9"),
        ("wrong_title", 0, None),
        ("wrong_title", 0, None),
        ("unknown_name", 0, None),
    ]


def test_lenient_resolution_uses_first_matching_rule(spark, town):
    resolvable = [(" οδος é", "DUSK "), ("dusk", "ada  vale")]
    unresolvable = [("οδος e", "Dusk"), ("\\n", "dusk")]
    requests_df = make_source_requests(
        spark, ("Ada Vale", "Dawn"), *resolvable, *unresolvable
    )
    assert collect_source_sides(
        resolution.resolve_leniently(town.links, town.names, requests_df)
    ) == [
        ("exact", 1, "n9"),
        ("folded", 1, "n2"),
        ("swapped", 2, "n10"),
        ("none", 0, None),
        ("none", 0, None),
    ]


def test_suggestions_have_code_point_edit_distance_of_one(spark, named):
    one_edit = ["Bo", "o😀", "Bo😀 ", "bo😀", "Boé"]
    zero_or_two_edits = ["Bo😀", "oB😀", "B", "\\"]
    requests_df = make_source_requests(
        spark,
        *((name, "Dusk") for name in one_edit + zero_or_two_edits),
        ("Bo", "Dawn"),
    )
    suggestions_df = resolution.suggest_names(named, requests_df).select(
        "request_id", "suggested_name"
    )
    assert rows(suggestions_df) == multiset(
        *((i + 1, "Bo😀") for i in range(len(one_edit)))
    )


def test_titles_with_same_name_produce_one_ambiguous_lookup(named):
    assert rows(resolution.find_ambiguous_lookups(named)) == multiset(
        ("Ada Vale", "Dusk", 2, 2, "n10")
    )


def test_identifying_title_is_most_voted_unambiguous_title(spark, named):
    ratings_df = frame(
        spark, [("t1", 900), ("t5", 7)], "title_id string, num_votes int"
    )
    identifying_titles_df = (
        resolution.find_identifying_titles(named, ratings_df)
        .filter("namesake_count = 2")
        .select("person_id", "title_id")
    )
    assert rows(identifying_titles_df) == multiset(
        ("n9", "t5"), ("n10", None), ("n11", "t6")
    )


def test_every_single_edit_preserves_one_of_two_half_name_keys(spark):
    names = ["A", "Bo", "Cy😀", "Dana", "Ada Vale"]
    typos = {
        (name[:pos] + inserted + name[pos + num_deleted :], name)
        for name in names
        for pos in range(len(name) + 1)
        for inserted, num_deleted in [("x", 0), ("x", 1), ("", 1)]
    }
    typos = sorted(typo for typo in typos if typo[0] not in ("", typo[1]))
    named_links_df = frame(
        spark,
        [(name, name, f"n{name}") for name in names],
        "name string, title string, person_id string",
    )
    suggestions_df = resolution.suggest_names(
        named_links_df, requests(spark, *((*typo, None, None) for typo in typos))
    )
    assert rows(suggestions_df.select("request_id", "suggested_name")) == multiset(
        *enumerate((name for _, name in typos), start=1)
    )
    assert named_links_df.select(
        resolution._half_name_keys("array(length(name))")
    ).count() == 2 * len(names)
