"""Predict a recent title's genre by weighted voting over the genres its credited people have worked in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, struct

from castweave.functions.text import parse_comma_separated
from castweave.learning.split import FIRST_RECENT_YEAR, is_recent
from castweave.operators.catalog import Catalog
from castweave.plans.skew import prepare_lookup_table
from castweave.plans.snapshots import snapshot

# Smoothing pseudo-count added to each voter's title count, so that a single title carries less weight.
PRIOR_TITLES = 1

# The title type and the overall catalog also vote, with small weights, as a fallback when people give no signal.
TYPE_WEIGHT = 0.05
CATALOG_WEIGHT = 0.001


def predict_genres(
    catalog: Catalog, first_recent_year: int = FIRST_RECENT_YEAR
) -> DataFrame:
    """Return a `predicted_genre` for every recent title; null only if no earlier title has a genre.

    Each voter (a person, a title type or the whole catalog) votes for a genre in proportion to
    the fraction of its earlier titles that have it.
    """
    is_recent_title = is_recent(first_recent_year)
    title_types = catalog.titles.selectExpr("title_id", "struct(title_type) AS type")
    fallback_voters = (
        title_types.select("type")
        .distinct()
        .selectExpr(
            "type",
            f"stack(2, concat('type=', type.title_type), {TYPE_WEIGHT}D, 'catalog=', {CATALOG_WEIGHT}D) AS (voter, weight)",
        )
    )
    person_voters = snapshot(
        catalog.links.selectExpr("title_id", "person_id AS voter", "1D AS weight")
    ).frame

    train_titles = catalog.titles.filter(~is_recent_title).selectExpr(
        "title_id", "struct(title_type) AS type", "genres"
    )
    train_titles = train_titles.withColumn(
        "genres", parse_comma_separated("genres")
    ).filter("size(genres) > 0")
    # The extra null genre counts all titles. Pre-aggregate by type before joining to avoid hot keys.
    train_labels = train_titles.selectExpr(
        "title_id",
        "type",
        "explode(array_append(genres, NULL)) AS genre",
        "1L AS count",
    )
    type_genre_counts = train_labels.groupBy("type", "genre").count()
    type_votes = _compute_genre_votes(
        fallback_voters, type_genre_counts.join(fallback_voters, "type")
    )
    votes_by_type = type_votes.groupBy("type").agg(
        collect_list(struct("genre", "vote")).alias("ballot")
    )

    target_titles = catalog.titles.filter(is_recent_title).selectExpr(
        "title_id", "struct(title_type) AS type"
    )
    person_votes = _compute_genre_votes(
        person_voters.join(target_titles, "title_id", "semi"),
        train_labels.join(person_voters, "title_id"),
    )
    predictions = (
        person_votes.select("title_id", "genre", "vote")
        .union(
            target_titles.join(prepare_lookup_table(votes_by_type), "type").select(
                "title_id", inline("ballot")
            )
        )
        .groupBy("title_id", "genre")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("title_id")
        .agg(expr("min_by(genre, struct(-votes, genre)) AS predicted_genre"))
    )
    return target_titles.select("title_id").join(predictions, "title_id", "left")


def _compute_genre_votes(voters: DataFrame, train_labels: DataFrame) -> DataFrame:
    """Return `voters` with a `vote` for each `genre`. Genres are joined as one array per voter and exploded afterwards."""
    genre_counts = train_labels.groupBy("voter", "genre").agg(
        F.sum("count").alias("count")
    )
    voter_stats = genre_counts.groupBy("voter").agg(
        F.max("count").alias("titles"),
        expr(
            "collect_list(struct(genre, count)) FILTER (WHERE genre IS NOT NULL) AS genres"
        ),
    )
    # Votes are summed as decimals so that ties do not depend on row order.
    vote = expr(f"CAST(weight * count / (titles + {PRIOR_TITLES}) AS decimal(16, 15))")
    return (
        voters.join(prepare_lookup_table(voter_stats), "voter")
        .select("*", inline("genres"))
        .withColumn("vote", vote)
    )
