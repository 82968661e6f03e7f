"""Queries on collaborations between people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castweave.operators import similarity
from castweave.operators.catalog import Catalog, project_people
from castweave.operators.resolution import join_link_names, resolve_requests
from castweave.operators.triangles import clustering
from castweave.plans.snapshots import snapshot
from castweave.queries.defaults import create_output_folder
from castweave.sources.files import publish_table
from castweave.sources.tables import read_table


def similar_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles with nearly identical casts, such as episodes and re-releases."""
    return similarity.find_similar_casts(Catalog.read(spark, folder).graph())
