"""Find titles with near-duplicate casts using an exact set similarity join.

Identical casts are deduplicated first. With each cast's people ordered by ascending frequency, two
casts can only be similar if their prefixes overlap (the prefix filter of Xiao et al., 2008). This
avoids comparing all titles of a person, and hubs rarely generate candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from castweave.functions.sets import set_fingerprint
from castweave.operators.graph import LinkGraph
from castweave.plans.skew import grid_join, prepare_lookup_table
from castweave.plans.snapshots import snapshot

# People are ordered by frequency tier: four per doubling of their cast count, each split into hash buckets.
_TIERS_PER_DOUBLING = 4
_TIER_BUCKETS = 64


def find_similar_casts(
    graph: LinkGraph, min_similarity: float = 0.8, min_cast_size: int = 4
) -> DataFrame:
    """Return title pairs whose casts have a Jaccard `similarity` of at least `min_similarity`, with `shared_people`."""
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    fingerprints = graph.links.groupBy("title_id").agg(
        F.count("*").alias("size"), set_fingerprint("person_id").alias("people")
    )
    titles = snapshot(fingerprints.filter(col("size") >= min_cast_size)).frame
    # Each distinct cast is identified by its smallest title id.
    casts = snapshot(
        titles.groupBy("people", "size").agg(
            F.min("title_id").alias("cast"), F.count("*").alias("titles")
        )
    ).frame
    members = snapshot(
        graph.links.selectExpr("title_id AS cast", "person_id").join(
            casts.select("cast", "size"), "cast"
        )
    ).frame

    identical_pairs = casts.filter("titles > 1").selectExpr(
        "cast", "cast AS other_cast", "size AS shared_people", "1D AS similarity"
    )
    cast_pairs = snapshot(
        _verify_candidate_pairs(
            _generate_candidate_pairs(members, threshold), members, threshold
        ).unionByName(identical_pairs)
    ).frame
    cast_titles = titles.join(casts, ["people", "size"]).select("cast", "title_id")
    title_cast_pairs = snapshot(cast_pairs.join(cast_titles, "cast")).frame
    return (
        grid_join(
            title_cast_pairs,
            cast_titles.toDF("other_cast", "other_title"),
            "other_cast",
        )
        .filter("cast != other_cast OR title_id < other_title")
        .selectExpr(
            "least(title_id, other_title) AS title_a",
            "greatest(title_id, other_title) AS title_b",
            "shared_people",
            "similarity",
        )
    )


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`cast`, `other_cast`) pairs that pass the prefix and size filters, where `other_cast` is no smaller.

    People are ranked by tier rather than individually, so no window partition holds a whole cast.
    A tier that starts inside the prefix is included in full, which can only add candidates.
    """
    tier_sql = f"floor(log2(count) * {_TIERS_PER_DOUBLING}) * {_TIER_BUCKETS} + pmod(xxhash64(person_id), {_TIER_BUCKETS})"
    frequencies = prepare_lookup_table(members.groupBy("person_id").count())
    tiered_members = members.join(frequencies, "person_id").withColumn(
        "tier", expr(tier_sql)
    )
    suffix_window = Window.partitionBy("cast").orderBy(desc("tier"))
    tiers = tiered_members.groupBy("cast", "tier").agg(F.count("*").alias("people"))
    tiers = tiers.select(
        "cast", "tier", F.sum("people").over(suffix_window).alias("left")
    )
    suffix_size, size = col("left"), col("size")
    shared_people = tiered_members.filter("count > 1").join(tiers, ["cast", "tier"])
    prefixes = snapshot(
        shared_people.filter(_meets_ratio(suffix_size, threshold, size))
    ).frame
    # The smaller cast of a pair must share a larger fraction of its members, so its prefix is shorter.
    smaller_prefixes = prefixes.filter(
        _meets_ratio(suffix_size, 2 * threshold / (1 + threshold), size)
    ).select("person_id", "cast", "size")
    larger_prefixes = prefixes.selectExpr(
        "person_id", "cast AS other_cast", "size AS other_size"
    )
    return (
        grid_join(smaller_prefixes, larger_prefixes, "person_id")
        .filter("size < other_size OR (size = other_size AND cast < other_cast)")
        .filter(_meets_ratio(size, threshold, col("other_size")))
        .drop("person_id")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = col("shared_people")
    union_size = expr("size + other_size - shared_people")
    return (
        candidates.join(members.drop("size"), "cast")
        .join(
            members.selectExpr("cast AS other_cast", "person_id"),
            ["other_cast", "person_id"],
        )
        .groupBy("cast", "other_cast", "size", "other_size")
        .agg(F.count("*").alias("shared_people"))
        .filter(_meets_ratio(intersection_size, threshold, union_size))
        .select(
            "cast",
            "other_cast",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )
