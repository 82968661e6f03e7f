"""Entity resolution queries that match names to people in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castweave.learning.duplicates import link_duplicate_people
from castweave.operators import resolution
from castweave.operators.catalog import Catalog
from castweave.plans.snapshots import snapshot
from castweave.sources.tables import read_table


def _load_named_links(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog.read(spark, folder)
    return resolution.join_link_names(catalog.pairs, catalog.names)


def resolve_person(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the source and target of each request to ids, flagging ambiguous or unknown people."""
    catalog = Catalog.read(spark, folder)
    return resolution.get_resolution_status(
        catalog.pairs, catalog.names, read_table(spark, folder, "requests")
    )


def lenient_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of every request resolved despite wrong case, stray spaces, or swapped name and title."""
    catalog = Catalog.read(spark, folder)
    pairs = snapshot(catalog.pairs).frame
    return resolution.resolve_leniently(
        pairs, catalog.names, read_table(spark, folder, "requests")
    )


def name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest people for requests where the title matches but the name has a single typo."""
    return resolution.suggest_names(
        _load_named_links(spark, folder), read_table(spark, folder, "requests")
    )


def namesake_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Find (name, title) pairs that match multiple people and could resolve to the wrong one."""
    return resolution.find_ambiguous_lookups(_load_named_links(spark, folder))


def identifying_title(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best-known title that disambiguates each person from others with the same name, for use in requests."""
    return resolution.find_identifying_titles(
        _load_named_links(spark, folder), read_table(spark, folder, "ratings")
    )


def duplicate_person_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-name ids that are duplicates of one person, with match evidence, so broken paths can be repaired."""
    return link_duplicate_people(Catalog.read(spark, folder))
