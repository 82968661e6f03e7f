"""Resumable job that computes every person's degrees of separation from a single source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from castweave.operators.catalog import Catalog
from castweave.operators.degrees import (
    NEXT_STEP_AGGS,
    build_next_step_seeds,
    build_next_step_table,
)
from castweave.operators.graph import LinkGraph
from castweave.operators.traversal import (
    MAX_DEGREES,
    breadth_first_search,
    degrees_to_max_hops,
)
from castweave.plans.snapshots import Snapshot, snapshot_from_saved
from castweave.sources.files import exists, publish_once, publish_table


def publish_degree_table(
    catalog: Catalog, source_id: str, folder: str, max_degrees: int = MAX_DEGREES
) -> DataFrame:
    """Save and return `folder/degrees`: one row per person, with their degrees and next step if reachable.

    The links and each completed BFS level are checkpointed in `folder/progress`. A rerun on the
    same folder resumes after the last completed level, using the links saved by the first run.
    """
    spark = catalog.people.sparkSession
    output_path = f"{folder}/degrees"
    params_df = spark.sql(
        "SELECT :source AS source_id, :limit AS max_degrees",
        {"source": source_id, "limit": max_degrees},
    )
    saved_params = publish_once(params_df, f"{folder}/progress/task").first()
    if tuple(saved_params) != (source_id, max_degrees):
        raise ValueError(
            f"{folder} belongs to a search of {saved_params.max_degrees} degrees from {saved_params.source_id}"
        )
    if exists(spark, output_path):
        return spark.read.parquet(output_path)

    def checkpoint_level(level: DataFrame, hops: int) -> Snapshot:
        return snapshot_from_saved(
            publish_once(level, f"{folder}/progress/level-{hops:02d}")
        )

    graph = LinkGraph(publish_once(catalog.links, f"{folder}/progress/links"))
    seeds = build_next_step_seeds(catalog.person(source_id))
    next_steps = build_next_step_table(
        breadth_first_search(
            graph,
            seeds,
            degrees_to_max_hops(max_degrees),
            NEXT_STEP_AGGS,
            checkpoint_level,
        )
    )
    return publish_table(
        catalog.people.select("person_id").join(next_steps, "person_id", "left"),
        output_path,
    )
