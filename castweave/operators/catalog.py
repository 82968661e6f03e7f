"""The catalog tables: titles, people, and the credits that link them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from castweave.functions.adjacency import PERSON, TITLE
from castweave.functions.text import (
    parse_comma_separated,
    parse_year,
    is_present,
    known,
)
from castweave.operators.graph import LinkGraph, repartition_links
from castweave.sources.tables import read_table

ACTING_CATEGORIES = ("actor", "actress")
FEATURE_FILM = "movie"


def project_titles(titles: DataFrame) -> DataFrame:
    """Project titles to `id` and `name`. Missing names become null."""
    return titles.select(
        col("title_id").alias("id"), known("primary_title").alias("name")
    )


def project_people(people: DataFrame) -> DataFrame:
    """Project people to `id` and `name`. Missing names become null."""
    return people.select(
        col("person_id").alias("id"), known("primary_name").alias("name")
    )


def project_credits(credits: DataFrame) -> DataFrame:
    """Select `title_id` and `person_id` from the credits that have both, keeping duplicates."""
    return credits.filter(is_present("title_id") & is_present("person_id")).select(
        "title_id", "person_id"
    )


def explode_crew_pairs(title_crews: DataFrame) -> DataFrame:
    """Explode the crew lists into one row per title, person and role. `directs` is true for directors, false for writers."""
    crews = title_crews.filter(is_present("title_id"))
    directors, writers = (
        crews.select(
            "title_id",
            explode(parse_comma_separated(crew_col)).alias("person_id"),
            lit(is_director).alias("directs"),
        )
        for crew_col, is_director in (("directors", True), ("writers", False))
    )
    return directors.unionByName(writers)


def merge_crew_credits(credits: DataFrame, title_crews: DataFrame) -> DataFrame:
    """Merge credits and crew lists into one row per title-person pair, recording which sources contain it."""
    pairs = project_credits(credits).unionByName(
        explode_crew_pairs(title_crews), allowMissingColumns=True
    )
    return pairs.groupBy("title_id", "person_id").agg(
        expr("count_if(directs IS NULL) AS credit_rows"),
        expr("bool_or(directs IS TRUE) AS listed_director"),
        expr("bool_or(directs IS FALSE) AS listed_writer"),
    )


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables, with unique ids in `titles` and `people`."""

    titles: DataFrame
    credits: DataFrame
    people: DataFrame

    @staticmethod
    def read(spark: SparkSession, base_path: str) -> Catalog:
        return Catalog(
            *(
                read_table(spark, base_path, name)
                for name in ("titles", "credits", "people")
            )
        )

    @property
    def names(self) -> DataFrame:
        """The `id`, `name` and `kind` of every title and person."""
        titles = project_titles(self.titles).withColumn("kind", lit(TITLE))
        return titles.unionByName(
            project_people(self.people).withColumn("kind", lit(PERSON))
        )

    @property
    def pairs(self) -> DataFrame:
        """The distinct title-person pairs in the credits, including those with unknown ids."""
        return project_credits(self.credits).distinct()

    @property
    def links(self) -> DataFrame:
        """The distinct pairs whose title and person both exist, so unknown ids never create connections."""
        return self.with_known_ids(project_credits(self.credits)).distinct()

    @property
    def years(self) -> DataFrame:
        """Every `title_id` with its `year`, which is null if unknown."""
        return self.titles.select("title_id", parse_year("start_year").alias("year"))

    def spread_links(self) -> DataFrame:
        """Return `links` with an extra shuffle, so that no task holds a join and an aggregation in memory at once."""
        return repartition_links(
            self.with_known_ids(project_credits(self.credits)), self.credits.count()
        ).distinct()

    def graph(self, title_attributes: DataFrame | None = None) -> LinkGraph:
        """Build the link graph. If `title_attributes` is given, keep only its titles and add its columns to the links."""
        if title_attributes is None:
            return LinkGraph(self.links)
        known_person_credits = project_credits(self.credits).join(
            self.people, "person_id", "semi"
        )
        return LinkGraph(known_person_credits.join(title_attributes, "title_id"))

    def with_known_ids(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.people, "person_id", "semi").join(
            self.titles, "title_id", "semi"
        )

    def person(self, person_id: str) -> DataFrame:
        """Return the source vertex for a search: one row with this `id`, or no rows if the person does not exist."""
        return self.people.filter(col("person_id") == person_id).selectExpr(
            "person_id AS id"
        )

    def title(self, title_id: str) -> DataFrame:
        return self.titles.filter(col("title_id") == title_id).selectExpr(
            "title_id AS id"
        )

    def acting_in_films(self) -> Catalog:
        """Return the catalog filtered to acting roles in feature films."""
        films = self.titles.filter(col("title_type") == FEATURE_FILM)
        return replace(
            self,
            titles=films,
            credits=self.credits.filter(col("category").isin(*ACTING_CATEGORIES)),
        )

    def with_crews(self, title_crews: DataFrame) -> Catalog:
        """Return the catalog with the directors and writers from `title_crews` appended to its credits."""
        crew_credits = explode_crew_pairs(title_crews).drop("directs")
        return replace(
            self,
            credits=self.credits.unionByName(crew_credits, allowMissingColumns=True),
        )
