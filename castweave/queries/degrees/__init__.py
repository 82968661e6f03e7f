"""Degrees of separation and shortest paths from a single source, or from the hubs, to all other people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from castweave.jobs.degree_table import publish_degree_table
from castweave.operators import chains, degrees
from castweave.operators.catalog import Catalog
from castweave.queries.defaults import SOURCE_ID, create_output_folder
from castweave.sources.tables import read_table


def _load_catalog_and_source(
    spark: SparkSession, folder: str
) -> tuple[Catalog, DataFrame]:
    catalog = Catalog.read(spark, folder)
    return catalog, catalog.person(SOURCE_ID)


def resumable_degree_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's degrees of separation and next hop towards the source, using a resumable job."""
    return publish_degree_table(
        Catalog.read(spark, folder),
        SOURCE_ID,
        create_output_folder(spark, "degree-table"),
    )


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count people by degrees of separation, distinguishing those beyond six degrees from the unreachable."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return degrees.degree_histogram(catalog.graph(), source, catalog.people)


def shortest_chain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the shortest paths to each person, as a measure of connection strength."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return chains.count_shortest_chains(catalog.graph(), source)


def chain_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's Brandes dependency score over all shortest paths from the source."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return chains.compute_brandes_dependencies(catalog.graph(), source)


def rating_weighted_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weighted shortest-path distance to each person, where higher-rated titles cost less."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return degrees.rating_weighted_distance(
        catalog.spread_links(), read_table(spark, folder, "ratings"), source
    )


def films_only_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute degrees of separation using only acting roles in feature films."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return degrees.degree_table(catalog.acting_in_films().graph(), source).drop(
        "via_person_id"
    )


def degrees_with_crews(spark: SparkSession, folder: str) -> DataFrame:
    """Compare degrees of separation before and after adding the director and writer lists as credits."""
    catalog, source = _load_catalog_and_source(spark, folder)
    catalog_with_crews = catalog.with_crews(read_table(spark, folder, "title_crews"))
    comparison = degrees.compare_degrees(
        catalog.links, catalog_with_crews.links, source
    )
    return comparison.selectExpr(
        "person_id", "degrees_after AS degrees", "degrees_before"
    )


def degrees_without_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare degrees of separation with and without the ten most credited people."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return degrees.degrees_without_hubs(catalog.graph(), source)


def first_connected_year(spark: SparkSession, folder: str) -> DataFrame:
    """Find the year in which each person first came within six degrees of the source."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return degrees.first_connected_year(catalog.graph(catalog.years.dropna()), source)


def chronological_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute degrees of separation over time-respecting paths, to show whom the source could have influenced."""
    catalog, source = _load_catalog_and_source(spark, folder)
    return degrees.chronological_degrees(catalog.graph(catalog.years.dropna()), source)


def nearest_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Find each person's nearest hub among the hundred most credited people."""
    return degrees.find_nearest_hub(Catalog.read(spark, folder).graph())


def centre_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the twenty most credited people by closeness, measured as average degrees of separation."""
    return degrees.rank_by_closeness(Catalog.read(spark, folder).graph())


def parts_through_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute degrees of separation on another bipartite graph: parts connected through shared orders."""
    graph = Catalog(
        titles=read_table(spark, folder, "orders").selectExpr("o_orderkey AS title_id"),
        credits=read_table(spark, folder, "lineitem").selectExpr(
            "l_orderkey AS title_id", "l_partkey AS person_id"
        ),
        people=read_table(spark, folder, "part").selectExpr("p_partkey AS person_id"),
    ).graph()
    source_part = graph.links.agg(F.min("person_id").alias("id")).dropna()
    return degrees.degree_table(graph, source_part).toDF(
        "partkey", "degrees", "via_orderkey", "via_partkey"
    )
