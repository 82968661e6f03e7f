"""Machine learning queries over the credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from castweave.learning.communities import detect_communities
from castweave.learning.genres import predict_genres
from castweave.learning.ratings import predict_ratings
from castweave.operators.catalog import Catalog
from castweave.sources.tables import read_table


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual rating of each recent title."""
    ratings = read_table(spark, folder, "ratings")
    actual_ratings = ratings.selectExpr("title_id", "average_rating AS actual_rating")
    return predict_ratings(Catalog.read(spark, folder), ratings).join(
        actual_ratings, "title_id", "left"
    )


def genre_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely genre of each recent title, for imputing missing genres."""
    return predict_genres(Catalog.read(spark, folder))


def community_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities: groups of people and titles that are linked mostly to each other."""
    return detect_communities(Catalog.read(spark, folder).graph())
