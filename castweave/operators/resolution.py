"""Resolve the names in a request to person ids.

Names are not unique, so each side of a request gives a name and the name of one of the person's
titles. Matching runs once per distinct (name, title) lookup key, however many requests use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    get,
    inline,
    levenshtein,
    lit,
    struct,
    when,
)

from castweave.functions.adjacency import PERSON, TITLE
from castweave.functions.text import folded, known
from castweave.plans.filters import BloomFilter, prefiltered_join
from castweave.plans.skew import prepare_lookup_table
from castweave.plans.snapshots import Snapshot, snapshot

SIDES = ("source", "target")
_LOOKUP_KEY = ["name", "title"]


def join_link_names(links: DataFrame, names: DataFrame) -> DataFrame:
    """Add the person's `name` and the title's name as `title` to each link; either may be null."""
    people = names.filter(col("kind") == PERSON).selectExpr("id AS person_id", "name")
    titles = names.filter(col("kind") == TITLE).selectExpr(
        "id AS title_id", "name AS title"
    )
    return links.join(people, "person_id").join(titles, "title_id")


def explode_request_sides(requests: DataFrame) -> DataFrame:
    """Return two rows per request: `request_id`, `side`, `name` and `title`, with missing text as null."""
    sides = [
        struct(
            lit(side).alias("side"),
            *(known(f"{side}_{column}").alias(column) for column in _LOOKUP_KEY),
        )
        for side in SIDES
    ]
    return requests.select("request_id", inline(array(*sides)))


def get_requested_links(
    links: DataFrame, names: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the `join_link_names` rows that match a request, filtering out other people and titles before shuffling."""
    key_columns = (col(column).cast("string") for column in _LOOKUP_KEY)
    lookup_keys = snapshot(
        explode_request_sides(requests).select(*key_columns).dropna().distinct()
    )

    def get_requested_entities(kind: str, column: str) -> Snapshot:
        id_col = col("id").cast(links.schema[f"{kind}_id"].dataType).alias(f"{kind}_id")
        entities = names.filter(col("kind") == kind).select(
            id_col, col("name").cast("string").alias(column)
        )
        return snapshot(prefiltered_join(entities, lookup_keys, [column], "semi"))

    people = get_requested_entities(PERSON, "name")
    titles = get_requested_entities(TITLE, "title")
    if not (people.is_small and titles.is_small):
        links = BloomFilter(titles, "title_id").passing(links)
    named_links = prefiltered_join(links, people, ["person_id"]).join(
        titles.for_join(), "title_id"
    )
    return prefiltered_join(named_links, lookup_keys, _LOOKUP_KEY, "semi")


def _match_links(named_links: DataFrame, sides: DataFrame) -> DataFrame:
    """Return the named links that match a lookup key in `sides`."""
    lookup_keys = prepare_lookup_table(sides.select(_LOOKUP_KEY).dropna().distinct())
    # The single-column semi joins are implied by the final one, but can be pushed below the link joins.
    for column in _LOOKUP_KEY:
        named_links = named_links.join(lookup_keys.select(column), column, "semi")
    return named_links.join(lookup_keys, _LOOKUP_KEY, "semi")


def _aggregate_candidates(matches: DataFrame) -> DataFrame:
    """Return the `candidate_count` and the smallest candidate `person_id` for each lookup key."""
    candidates = matches.select(*_LOOKUP_KEY, "person_id").distinct()
    aggregates = count("*").alias("candidate_count"), F.min("person_id").alias(
        "person_id"
    )
    return prepare_lookup_table(candidates.groupBy(_LOOKUP_KEY).agg(*aggregates))


def find_person_candidates(named_links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every candidate for each side, with their matching title count and smallest matching `title_id`."""
    sides = explode_request_sides(requests)
    candidates = (
        _match_links(named_links, sides)
        .groupBy(*_LOOKUP_KEY, "person_id")
        .agg(count("*").alias("title_count"), F.min("title_id").alias("title_id"))
    )
    return sides.join(prepare_lookup_table(candidates), _LOOKUP_KEY).drop(*_LOOKUP_KEY)


def resolve_sides(named_links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the request sides with their `candidate_count` and smallest candidate `person_id`, if any."""
    sides = explode_request_sides(requests)
    return sides.join(
        _aggregate_candidates(_match_links(named_links, sides)), _LOOKUP_KEY, "left"
    ).fillna({"candidate_count": 0})


def resolve_requests(named_links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request: `request_id`, `source_id` and `target_id`, with null for an unmatched side."""
    return _join_resolved_ids(
        _match_links(named_links, explode_request_sides(requests)), requests
    )


def resolve_by_links(
    links: DataFrame, names: DataFrame, requests: DataFrame
) -> DataFrame:
    """Like `resolve_requests`, but join names only to the links that may match a request."""
    return _join_resolved_ids(get_requested_links(links, names, requests), requests)


def _join_resolved_ids(matches: DataFrame, requests: DataFrame) -> DataFrame:
    resolved_ids = prepare_lookup_table(
        matches.groupBy(_LOOKUP_KEY).agg(F.min("person_id").alias("id"))
    )
    for side in SIDES:
        join_keys = [f"{side}_{column}" for column in _LOOKUP_KEY]
        requests = requests.join(
            resolved_ids.toDF(*join_keys, f"{side}_id"), join_keys, "left"
        )
    return requests.select("request_id", "source_id", "target_id")


def get_resolution_status(
    links: DataFrame, names: DataFrame, requests: DataFrame
) -> DataFrame:
    """Classify each side as resolved, ambiguous, wrong_title (only the name matches) or unknown_name."""
    person_names = (
        names.filter(col("kind") == PERSON)
        .selectExpr("name", "true AS is_borne")
        .distinct()
    )
    status = (
        when(col("candidate_count") == 1, "resolved")
        .when(col("candidate_count") > 1, "ambiguous")
        .when(col("is_borne"), "wrong_title")
        .otherwise("unknown_name")
    )
    sides = resolve_sides(join_link_names(links, names), requests).join(
        prepare_lookup_table(person_names), "name", "left"
    )
    return sides.select(
        "request_id", "side", status.alias("status"), "candidate_count", "person_id"
    )


def resolve_leniently(
    links: DataFrame, names: DataFrame, requests: DataFrame
) -> DataFrame:
    """Resolve each side with the first rule that matches, and record that rule in `matched_by`.

    The rules are exact, folded (ignoring case and extra spaces) and swapped (folded, with name and
    title exchanged).
    """
    sides = explode_request_sides(requests)
    normalized_keys = array(
        *(
            struct(
                lit(rule).alias("rule"),
                folded(name).alias("name"),
                folded(title).alias("title"),
            )
            for rule, (name, title) in enumerate(
                [("name", "title"), ("title", "name")], start=1
            )
        )
    )
    normalized_sides = sides.select("request_id", "side", inline(normalized_keys))
    normalized_links = join_link_names(links, names.withColumn("name", folded("name")))
    lenient_matches = normalized_sides.join(
        _aggregate_candidates(_match_links(normalized_links, normalized_sides)),
        _LOOKUP_KEY,
    )
    # Keep sides without an exact match under the lowest-priority fallback rule, "none".
    exact_matches = resolve_sides(join_link_names(links, names), requests)
    exact_matches = exact_matches.withColumn(
        "rule", expr("if(candidate_count > 0, 0, 3)")
    )
    return (
        exact_matches.unionByName(lenient_matches)
        .groupBy("request_id", "side")
        .agg(F.min(struct("rule", "candidate_count", "person_id")).alias("best"))
        .select(
            "request_id",
            "side",
            get(lit(["exact", "folded", "swapped", "none"]), "best.rule").alias(
                "matched_by"
            ),
            "best.candidate_count",
            "best.person_id",
        )
    )


def _deletion_keys(name_col: str) -> Column:
    """Return hashes of the name and of each single-character deletion. Names one edit apart share a hash."""
    deletion_hash = (
        f"xxhash64(concat(left({name_col}, at - 1), substring({name_col}, at + 1)))"
    )
    return expr(
        f"explode(array_distinct(transform(sequence(1, length({name_col}) + 1), at -> {deletion_hash})))"
    )


def _half_name_keys(lengths_sql: str) -> Column:
    """Return blocking keys that hash the title with the name's prefix or suffix, sized to half of each given length.

    A single edit leaves one half of a name unchanged, so two keys per name are enough to prefilter
    the names worth generating deletion keys for.
    """
    prefix = "left(name, whole div 2)"
    suffix = "right(name, whole - whole div 2)"
    keys = f"array(xxhash64(title, whole, 0, {prefix}), xxhash64(title, whole, 1, {suffix}))"
    return expr(f"explode(flatten(transform({lengths_sql}, whole -> {keys})))")


def suggest_names(named_links: DataFrame, requests: DataFrame) -> DataFrame:
    """For unmatched sides, suggest people in the given title whose name is at edit distance 1.

    Names are joined on blocking keys, so a lookup is never compared with a title's entire cast.
    """
    sides = explode_request_sides(requests).dropna()
    requested_titles = prepare_lookup_table(sides.select("title").distinct())
    requested_title_links = named_links.join(requested_titles, "title", "semi")
    cast_members = snapshot(
        requested_title_links.select(*_LOOKUP_KEY, "person_id").dropna().distinct()
    ).frame
    unmatched = snapshot(
        sides.select(_LOOKUP_KEY).distinct().join(cast_members, _LOOKUP_KEY, "anti")
    ).frame
    blocking_keys = prepare_lookup_table(
        unmatched.select(
            _half_name_keys("sequence(length(name) - 1, length(name) + 1)").alias(
                "half"
            )
        )
    )
    candidates = cast_members.join(
        prepare_lookup_table(unmatched.select("title").distinct()), "title", "semi"
    )
    candidates = candidates.withColumn(
        "half", _half_name_keys("array(length(name))")
    ).join(blocking_keys, "half", "semi")
    candidates = candidates.drop("half").withColumnRenamed("name", "suggested_name")
    suggestions = (
        unmatched.withColumn("key", _deletion_keys("name"))
        .join(
            candidates.withColumn("key", _deletion_keys("suggested_name")).hint(
                "merge"
            ),
            ["title", "key"],
        )
        .filter(levenshtein("name", "suggested_name") == 1)
        .drop("key")
        .distinct()
    )
    return sides.join(suggestions, _LOOKUP_KEY).select(
        "request_id", "side", "person_id", "suggested_name"
    )


def find_ambiguous_lookups(named_links: DataFrame) -> DataFrame:
    """Return every (name, title) pair that matches several people, with the id it would resolve to."""
    return (
        named_links.dropna(subset=_LOOKUP_KEY)
        .groupBy(col("name").alias("primary_name"), col("title").alias("primary_title"))
        .agg(
            count_distinct("person_id").alias("candidate_count"),
            count_distinct("title_id").alias("title_count"),
            F.min("person_id").alias("chosen_id"),
        )
        .filter("candidate_count > 1")
    )


def find_identifying_titles(named_links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each named person's most-voted title for which the (name, title) lookup is unambiguous."""
    named_links = snapshot(named_links.dropna(subset="name")).frame
    titled_links = named_links.dropna(subset="title")
    ambiguous_keys = (
        titled_links.groupBy(_LOOKUP_KEY)
        .agg(count_distinct("person_id").alias("people"))
        .filter("people > 1")
    )
    best_titles = (
        titled_links.join(prepare_lookup_table(ambiguous_keys), _LOOKUP_KEY, "anti")
        .join(ratings, "title_id", "left")
        .groupBy("person_id")
        .agg(expr("min(struct(-coalesce(num_votes, 0L), title_id, title)) AS best"))
    )
    people = named_links.select("person_id", "name").distinct()
    namesake_counts = people.groupBy("name").agg(expr("count(1) - 1 AS namesake_count"))
    return (
        people.join(prepare_lookup_table(namesake_counts), "name")
        .join(best_titles, "person_id", "left")
        .select("person_id", "name", "namesake_count", "best.title_id", "best.title")
        .withColumnsRenamed({"name": "primary_name", "title": "primary_title"})
    )
