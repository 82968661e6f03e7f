"""Queries for graph structure and per-person centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castweave.operators import cohesion, ranking
from castweave.operators.betweenness import betweenness
from castweave.operators.catalog import Catalog
from castweave.operators.components import label_person_components
from castweave.operators.graph import LinkGraph
from castweave.queries.defaults import SOURCE_ID
from castweave.sources.tables import read_table


def _load_graph(spark: SparkSession, folder: str) -> LinkGraph:
    return Catalog.read(spark, folder).graph()


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each person with their connected component, so unreachable pairs can be detected without a search."""
    catalog = Catalog.read(spark, folder)
    return label_person_components(catalog.graph(), catalog.people.select("person_id"))


def cut_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find articulation points: people whose removal would disconnect other people from each other."""
    return cohesion.cut_people(_load_graph(spark, folder))


def dense_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dense core that remains after pruning low-degree people and titles."""
    return cohesion.dense_core(_load_graph(spark, folder))


def person_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating statistics for each person's titles, along with their top-rated title."""
    return ranking.compute_rating_profiles(
        _load_graph(spark, folder).links, read_table(spark, folder, "ratings")
    )


def person_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's PageRank, which gives more weight to working with well-connected people."""
    return ranking.pagerank(_load_graph(spark, folder))


def source_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank from the source, measuring connection strength rather than just distance."""
    return ranking.personalized_pagerank(_load_graph(spark, folder), SOURCE_ID)


def betweenness_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate betweenness centrality: the fraction of all shortest paths that pass through each person."""
    return betweenness(_load_graph(spark, folder))
