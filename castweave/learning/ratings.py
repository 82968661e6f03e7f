"""Predict a recent title's rating from the historical ratings of its cast, crew and similar titles.

Each feature of a title (a person, a genre, its type, ...) is target-encoded by how far earlier
titles with that feature were rated above the global mean. A linear regression then learns the
weight of each feature family. The encoding is leave-one-out: a title's own rating is excluded from
its scores, so that training sees the same kind of input as prediction.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    when,
)

from castweave.functions.text import parse_comma_separated
from castweave.learning.split import FIRST_RECENT_YEAR, is_recent
from castweave.operators.catalog import ACTING_CATEGORIES, Catalog
from castweave.operators.degrees import BEST_RATING, WORST_RATING
from castweave.plans.skew import prepare_lookup_table
from castweave.plans.snapshots import snapshot, union_all

# Smoothing: shrink each feature's score towards zero as if it had this many extra titles of average rating.
PRIOR_TITLES = 3

_FEATURE_FAMILIES = ["director", "writer", "acting", "crew", "genre", "type", "length"]


def predict_ratings(
    catalog: Catalog, ratings: DataFrame, first_recent_year: int = FIRST_RECENT_YEAR
) -> DataFrame:
    """Return a `predicted_rating` for every recent title. The ratings of recent titles are never used."""
    titles = catalog.titles.select(
        "title_id", is_recent(first_recent_year).alias("recent")
    )
    title_ratings = ratings.selectExpr("title_id", "double(average_rating) AS rating")
    historical_ratings = title_ratings.join(
        titles.filter("NOT recent"), "title_id", "semi"
    )
    labels = snapshot(historical_ratings.dropna(), mean=avg("rating"))
    if not labels.rows:
        midpoint = lit((WORST_RATING + BEST_RATING) / 2)
        return titles.filter("recent").select(
            "title_id", midpoint.alias("predicted_rating")
        )

    examples = titles.join(labels.for_join(), "title_id", "left").filter(
        "recent OR rating IS NOT NULL"
    )
    scores = _aggregate_family_scores(
        _extract_title_features(catalog).join(examples, "title_id"),
        labels.facts["mean"],
    )
    scored = examples.join(scores, "title_id", "left")
    feature_cols = [
        column for column in scored.columns if column not in examples.columns
    ]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    dataset = assembler.transform(snapshot(scored.fillna(0.0, feature_cols)).frame)
    model = LinearRegression(labelCol="rating", regParam=1e-3, solver="normal").fit(
        dataset.filter("NOT recent")
    )
    clipped = least(greatest("prediction", lit(WORST_RATING)), lit(BEST_RATING))
    return model.transform(dataset.filter("recent")).select(
        "title_id", clipped.alias("predicted_rating")
    )


def _extract_title_features(catalog: Catalog) -> DataFrame:
    """Return one row per `title_id` and categorical feature (`trait`), with the feature's `family`."""
    category = col("category")
    family = when(category.isin("director", "writer"), category).when(
        category.isin(*ACTING_CATEGORIES), "acting"
    )
    top_family = min_by(family, array_position(lit(_FEATURE_FAMILIES), family))
    roles = catalog.credits.groupBy("title_id", "person_id").agg(
        coalesce(top_family, lit("crew")).alias("family")
    )
    runtime_bucket = floor(2 * log2(col("runtime_minutes").try_cast("int"))).cast(
        "string"
    )
    metadata = {
        "genre": explode(parse_comma_separated("genres")),
        "type": col("title_type"),
        "length": runtime_bucket,
    }
    metadata_dfs = [
        catalog.titles.select(
            "title_id", lit(name).alias("family"), value.alias("value")
        )
        for name, value in metadata.items()
    ]
    person_features = catalog.with_known_ids(roles).selectExpr(
        "title_id", "family", "person_id AS trait"
    )
    metadata_features = (
        union_all(metadata_dfs)
        .dropna()
        .selectExpr("title_id", "family", "concat(family, '=', value) AS trait")
    )
    return person_features.unionByName(metadata_features)


def _aggregate_family_scores(features: DataFrame, global_mean: float) -> DataFrame:
    """Return the mean and sum of the leave-one-out feature scores for each title and family."""
    features = snapshot(
        features.select(
            "title_id", "family", "trait", (col("rating") - global_mean).alias("excess")
        )
    ).frame
    feature_stats = features.groupBy("trait").agg(
        F.sum("excess").alias("total"), count("excess").alias("titles")
    )
    score = expr(
        f"(coalesce(total, 0) - coalesce(excess, 0)) / (titles - int(excess IS NOT NULL) + {PRIOR_TITLES})"
    )
    aggregations = [
        agg_func(when(col("family") == family, score)).alias(
            f"{family}_{agg_func.__name__}"
        )
        for family in _FEATURE_FAMILIES
        for agg_func in (avg, F.sum)
    ]
    return (
        features.join(prepare_lookup_table(feature_stats), "trait")
        .groupBy("title_id")
        .agg(*aggregations)
    )
