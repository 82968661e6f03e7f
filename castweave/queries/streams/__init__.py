"""Queries that run each streaming job until it has processed its entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from castweave.operators.catalog import Catalog
from castweave.queries.defaults import SOURCE_ID, create_output_folder
from castweave.sources.tables import read_table, stream_table
from castweave.streaming.credit_feed import (
    ChangeActivity,
    CreditUpsert,
    DegreeUpdates,
    NewCollaborations,
)
from castweave.streaming.deliveries import DeliveryIngest
from castweave.streaming.requests import RequestAnswers, RequestTrends


def stream_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all deliveries, storing valid records and quarantining invalid lines, and return per-file counts."""
    return DeliveryIngest(spark, create_output_folder(spark, "deliveries")).catch_up(
        stream_table(spark, folder, "dump_lines")
    )


def stream_credit_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credited pairs after upserting all changes, including late, duplicate and out-of-order events."""
    job = CreditUpsert(
        spark,
        create_output_folder(spark, "credits"),
        read_table(spark, folder, "credits"),
    )
    return job.catch_up(stream_table(spark, folder, "credit_changes"))


def stream_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the change feed by hour, deduplicating redelivered events."""
    job = ChangeActivity(spark, create_output_folder(spark, "activity"))
    return job.catch_up(stream_table(spark, folder, "credit_changes"))


def stream_new_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of people who become first-time collaborators through an added credit."""
    job = NewCollaborations(
        spark, create_output_folder(spark, "introductions"), Catalog.read(spark, folder)
    )
    return job.catch_up(stream_table(spark, folder, "credit_changes"))


def stream_degree_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return people whose degrees of separation from the source changed as credits were added and removed."""
    job = DegreeUpdates(
        spark,
        create_output_folder(spark, "degrees"),
        Catalog.read(spark, folder),
        SOURCE_ID,
    )
    return job.catch_up(stream_table(spark, folder, "credit_changes"))


def stream_request_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most requested targets per day, to decide which answers to precompute."""
    return RequestTrends(spark, create_output_folder(spark, "trends")).catch_up(
        stream_table(spark, folder, "requests")
    )
