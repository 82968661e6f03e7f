"""Detect duplicate person records: people with the same name whose careers appear to belong to one person.

Match weights are summed as log-odds, following the record linkage model of Fellegi and Sunter (1969).
The weight needed for a match depends on the duplicate rate, which is estimated from the catalog.
Blocking avoids comparing all pairs of namesakes: only those with a shared collaborator, in a cast
of any size, are compared. Candidates are pruned when the collaborator is so prolific, or the name
so common, that even the best-case match weight would be negative, so pruning loses no matches.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    rint,
    shiftright,
    size,
    struct,
    when,
)

from castweave.functions.text import parse_comma_separated, parse_year, is_present
from castweave.operators.catalog import Catalog
from castweave.operators.collaboration import (
    PEOPLE_PAIR,
    Collaborations,
    mutual_collaborators,
)
from castweave.operators.graph import LinkGraph
from castweave.operators.numbering import assign_dense_ids
from castweave.plans.skew import grid_join, prepare_lookup_table
from castweave.plans.snapshots import Snapshot, snapshot, union_all

# Each feature's contribution to the log-odds that two namesakes are the same person.
SAME_BIRTH_YEAR_WEIGHT = 4.0
SHARED_PROFESSION_WEIGHT = 1.0
NO_SHARED_PROFESSION_WEIGHT = -4.0
ADJACENT_CAREERS_WEIGHT = 0.7
CAREER_GAP_YEAR_WEIGHT = -0.15

SAME_PERSON = "same_person"

# Match weights are clamped to this magnitude, beyond which the outcome is effectively certain.
_MAX_MATCH_WEIGHT = 25
_EM_ITERATIONS = 50

# A ranked id packs the person's dense id into this many low bits, and their co-credit count into the high bits.
_RANK_SHIFT_BITS = 32


def link_duplicate_people(
    catalog: Catalog, min_confidence: float = 0.5, largest_cast: int | None = None
) -> DataFrame:
    """Return one row per compared pair of namesakes, with its features, `confidence` and `verdict`.

    `person_id` is the record with more titles, into which `namesake_id` should be merged if the
    verdict is same_person. Otherwise the verdict is the first that applies of different_life_dates,
    credited_together, weak_evidence and has_better_match. Only mutual best matches are linked,
    so different people are never merged transitively. `largest_cast` sets the threshold between
    ordinary and large casts and does not affect the results.
    """
    graph = catalog.graph(catalog.years)
    profiles = snapshot(_build_namesake_profiles(catalog, graph))
    left_profiles, right_profiles = (
        profiles.for_join().select(col("person_id").alias(key), struct("*").alias(side))
        for key, side in zip(PEOPLE_PAIR, ("one", "two"), strict=True)
    )
    features = {
        "same_birth_year": expr("one.born = two.born"),
        "shared_profession": expr("arrays_overlap(one.trades, two.trades)"),
        "idle_years": expr(
            "greatest(one.first_year - two.last_year, two.first_year - one.last_year, 0)"
        ),
        "veto": when(
            expr("one.born != two.born OR one.died != two.died"), "different_life_dates"
        ).when(col("shared_titles") > 0, "credited_together"),
    }
    scored_pairs = snapshot(
        _find_shared_collaborators(graph, profiles.frame, largest_cast)
        .join(left_profiles, "person_id")
        .join(right_profiles, "other_id")
        .filter("one.primary_name = two.primary_name")
        .withColumns(features)
        .filter(
            _could_match(col("share"), col("one.namesakes"), col("same_birth_year"))
        )
        .withColumn("evidence", when(isnull("veto"), _compute_match_weight()))
    ).frame
    posterior_odds = _estimate_prior_odds(scored_pairs, profiles.rows) * exp("evidence")
    scored_pairs = scored_pairs.withColumn(
        "confidence", coalesce(posterior_odds / (1 + posterior_odds), lit(0.0))
    )
    is_confident = col("confidence") >= min_confidence
    verdict = (
        when(~is_confident, "weak_evidence")
        .when(col("mutual"), SAME_PERSON)
        .otherwise("has_better_match")
    )
    flagged_pairs = scored_pairs.join(
        _select_best_matches(scored_pairs.filter(is_confident)), PEOPLE_PAIR, "left"
    )
    return flagged_pairs.select(
        expr("if(one.titles >= two.titles, person_id, other_id) AS person_id"),
        expr("if(one.titles >= two.titles, other_id, person_id) AS namesake_id"),
        "one.primary_name",
        "shared_collaborators",
        "same_birth_year",
        "shared_profession",
        "idle_years",
        "confidence",
        coalesce("veto", verdict).alias("verdict"),
    )


def remap_duplicate_credits(credits: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the credits with each duplicate person id replaced by its canonical id."""
    matches = verdicts.filter(col("verdict") == SAME_PERSON)
    id_mapping = matches.selectExpr("namesake_id AS person_id", "person_id AS main_id")
    remapped_credits = credits.join(id_mapping, "person_id", "left").withColumn(
        "person_id", coalesce("main_id", "person_id")
    )
    return remapped_credits.select(credits.columns)


def _build_namesake_profiles(catalog: Catalog, graph: LinkGraph) -> DataFrame:
    named_people = catalog.people.filter(is_present("primary_name"))
    shared_names = named_people.groupBy("primary_name").count().filter("count > 1")
    career_stats = graph.links.groupBy("person_id").agg(
        count("*").alias("titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    professions = parse_comma_separated("professions")
    person_attributes = named_people.join(
        prepare_lookup_table(shared_names), "primary_name"
    ).select(
        "person_id",
        "primary_name",
        expr("count - 1 AS namesakes"),
        parse_year("birth_year").alias("born"),
        parse_year("death_year").alias("died"),
        when(size(professions) > 0, professions).alias("trades"),
    )
    return person_attributes.join(career_stats, "person_id")


def _could_match(
    collaborator_share: Column, namesake_count: Column, same_birth_year: Column
) -> Column:
    """Check whether the upper bound of `_compute_match_weight` is non-negative.

    `collaborator_share` is the fraction of all people that the least prolific shared collaborator has worked with.
    """
    max_feature_weight = (
        SHARED_PROFESSION_WEIGHT
        + ADJACENT_CAREERS_WEIGHT
        + when(same_birth_year, SAME_BIRTH_YEAR_WEIGHT).otherwise(0.0)
    )
    return ln(collaborator_share * namesake_count) <= max_feature_weight


def _find_shared_collaborators(
    graph: LinkGraph, profiles: DataFrame, largest_cast: int | None
) -> DataFrame:
    """Return namesake pairs with `shared_collaborators`.

    Each row includes the least prolific shared collaborator's `share` and both people's collaborator counts.
    """
    links_with_cast_size = graph.links.join(
        prepare_lookup_table(graph.cast_sizes()), "title_id"
    )
    co_credit_counts = snapshot(
        links_with_cast_size.groupBy("person_id").agg(
            expr("sum(cast_size - 1) AS meetings")
        )
    )
    indexed_people = assign_dense_ids(co_credit_counts.frame, ["person_id"], "place")
    num_people = max(co_credit_counts.rows, 1)
    # With the co-credit count in the high bits, the shared collaborator with the smallest id is the least prolific.
    ranked_id_expr = f"shiftleft(least(meetings, {num_people}L), {_RANK_SHIFT_BITS}) + place AS ranked_id"
    id_mapping = indexed_people.for_join().selectExpr("person_id", ranked_id_expr)

    def to_ranked_ids(df: DataFrame) -> DataFrame:
        return (
            df.join(id_mapping, "person_id")
            .drop("person_id")
            .withColumnRenamed("ranked_id", "person_id")
        )

    ranked_graph = LinkGraph(to_ranked_ids(graph.links.select("person_id", "title_id")))
    namesakes = to_ranked_ids(
        profiles.selectExpr(
            "person_id", "xxhash64(primary_name) AS name", "namesakes", "born"
        )
    )
    all_collaborations = Collaborations.of(ranked_graph, largest_cast=largest_cast)
    candidate_pairs = snapshot(
        _generate_candidate_pairs(all_collaborations, snapshot(namesakes), num_people)
    ).frame
    candidate_ids = prepare_lookup_table(
        candidate_pairs.selectExpr(
            "explode(array(source_id, target_id)) AS person_id"
        ).distinct()
    )
    candidate_collaborations = replace(
        all_collaborations,
        own=all_collaborations.ordinary.join(candidate_ids, "person_id", "semi"),
    )
    collaborator_counts = prepare_lookup_table(
        candidate_collaborations.counts()
        .withColumnRenamed("person_id", "ranked_id")
        .join(id_mapping, "ranked_id")
    )
    return (
        mutual_collaborators(
            ranked_graph, candidate_pairs, largest_cast, candidate_collaborations
        )
        .filter("mutual_count > 0")
        .join(
            collaborator_counts.toDF("source_id", "one_circle", "person_id"),
            "source_id",
        )
        .join(
            collaborator_counts.toDF("target_id", "other_circle", "other_id"),
            "target_id",
        )
        .select(
            *PEOPLE_PAIR,
            "shared_titles",
            col("mutual_count").alias("shared_collaborators"),
            _decode_collaborator_share("first_mutual_id", num_people).alias("share"),
            "one_circle",
            "other_circle",
        )
    )


def _decode_collaborator_share(ranked_id_col: str, num_people: int) -> Column:
    return shiftright(ranked_id_col, _RANK_SHIFT_BITS) / num_people


def _generate_candidate_pairs(
    collaborations: Collaborations, namesakes: Snapshot, num_people: int
) -> DataFrame:
    """Return namesake pairs that share a collaborator or troupe rare enough to support a match.

    A troupe is a group of people credited on the same large-cast titles. Most blocks contain only
    one person; their rows are shuffled once, with a hashed blocking key, and never materialised.
    """
    troupe_min_ids = (
        collaborations.members.groupBy("troupe")
        .agg(F.min("person_id"))
        .toDF("other_troupe", "other_id")
    )
    namesake_troupes = grid_join(
        collaborations.members.join(namesakes.for_join(), "person_id"),
        collaborations.troupe_pairs,
        "troupe",
    )
    troupe_contacts = namesake_troupes.join(
        prepare_lookup_table(troupe_min_ids), "other_troupe"
    )
    namesake_links = snapshot(
        collaborations.ordinary.join(namesakes.for_join(), "person_id")
    ).frame
    links_with_troupe = collaborations.ordinary.join(
        collaborations.saved_members.for_join(), "person_id", "left"
    )
    direct_contacts = replace(
        collaborations, own=namesake_links, ordinary=links_with_troupe
    ).meetings()
    common_cols = *namesakes.frame.columns, "other_id"
    contacts = union_all(
        [
            troupe_contacts.selectExpr(
                *common_cols,
                "NULL AS contact",
                "other_troupe AS troupe",
                "true AS wholly",
            ),
            direct_contacts.selectExpr(
                *common_cols,
                "stack(2, other_id, NULL, true, NULL, troupe, false) AS (contact, troupe, wholly)",
            ),
        ]
    )
    block_window = Window.partitionBy("block")
    blocks = snapshot(
        contacts.filter("contact IS NOT NULL OR troupe IS NOT NULL")
        .withColumn("cohort", expr("explode(array_distinct(array(NULL, born)))"))
        .filter(
            _could_match(
                _decode_collaborator_share("other_id", num_people),
                col("namesakes"),
                col("cohort").isNotNull(),
            )
        )
        .selectExpr(
            "xxhash64(name, contact, troupe, cohort) AS block", "person_id", "wholly"
        )
        .withColumn(
            "is_shared",
            F.min("person_id").over(block_window)
            != F.max("person_id").over(block_window),
        )
        .filter("is_shared")
        .drop("is_shared")
        .distinct()
    ).frame
    # Require `wholly` on one side: two people who each worked with only part of a troupe may share no collaborator.
    block_members = blocks.selectExpr("block", "person_id AS other_id").distinct()
    pairs = grid_join(blocks.filter("wholly").drop("wholly"), block_members, "block")
    is_ordered_expr = (
        f"person_id % {1 << _RANK_SHIFT_BITS} < other_id % {1 << _RANK_SHIFT_BITS}"
    )
    return (
        pairs.filter("person_id != other_id")
        .selectExpr(
            f"if({is_ordered_expr}, array(person_id, other_id), array(other_id, person_id)) AS pair"
        )
        .selectExpr("pair[0] AS source_id", "pair[1] AS target_id")
        .distinct()
    )


def _compute_match_weight() -> Column:
    # Weight by the rarity of the least prolific shared collaborator, discounted when the collaborator sets overlap little.
    overlap = F.pow("shared_collaborators", 2) / col("one_circle") / col("other_circle")
    collaborator_weight = ln(overlap / col("share"))
    birth_year_weight = when(col("same_birth_year"), SAME_BIRTH_YEAR_WEIGHT).otherwise(
        0.0
    )
    shares_profession = col("shared_profession")
    profession_weight = when(shares_profession, SHARED_PROFESSION_WEIGHT).when(
        ~shares_profession, NO_SHARED_PROFESSION_WEIGHT
    )
    career_weight = ADJACENT_CAREERS_WEIGHT + CAREER_GAP_YEAR_WEIGHT * col("idle_years")
    # Adjust for name frequency: the more namesakes a person has, the less likely each is to be their duplicate.
    total_weight = (
        collaborator_weight
        + birth_year_weight
        + profession_weight.otherwise(0.0)
        + career_weight
        - ln("one.namesakes")
    )
    return greatest(
        least(total_weight, lit(_MAX_MATCH_WEIGHT)), lit(-_MAX_MATCH_WEIGHT)
    )


def _estimate_prior_odds(scored_pairs: DataFrame, num_profiles: int) -> float:
    """Estimate the prior odds that a person with a namesake has a duplicate by expectation-maximisation, capped at 1.

    Only a histogram of match weights in bins of 0.1 is collected to the driver, a few hundred rows at most.
    """
    binned_weights = scored_pairs.select(
        rint(col("evidence") * 10).alias("tenths")
    ).dropna()
    histogram = {
        math.exp(row.tenths / 10): row["count"]
        for row in binned_weights.groupBy("tenths").count().collect()
    }
    odds = 1.0
    for _ in range(_EM_ITERATIONS):
        expected_duplicates = 2 * sum(
            num_pairs * odds * ratio / (1 + odds * ratio)
            for ratio, num_pairs in sorted(histogram.items())
        )
        odds = min(
            expected_duplicates / max(num_profiles - expected_duplicates, 1), 1.0
        )
    return odds


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return pairs that are the best match for at least one of their ids, flagged `mutual` if best for both."""
    match = struct("evidence", *PEOPLE_PAIR).alias("match")
    matches_by_id = matches.select(explode(array(*PEOPLE_PAIR)).alias("id"), match)
    best_matches = (
        matches_by_id.groupBy("id").agg(F.max("match").alias("match")).select("match.*")
    )
    return best_matches.groupBy(PEOPLE_PAIR).agg(expr("count(1) = 2 AS mutual"))
