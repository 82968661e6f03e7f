"""Corpus table schemas, document keys, and materialization helpers."""

from __future__ import annotations

import time
from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from castweave.plans.snapshots import Snapshot, table_snapshot, temporary_steps

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOC_KEY = "doc_key struct<doc_id: long, text_hash: long>"

_CLEANER_WAIT_SECONDS = 0.15


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def doc_key() -> Column:
    """Return the key used to join results back to input rows.

    The key is never null, and distinguishes rows with a duplicate or null id if their texts differ.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_key` and `text`, replacing null texts with empty strings."""
    return documents.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))


def heavy_step(frame: DataFrame) -> Snapshot:
    """Materialize a DataFrame with a corpus-sized shuffle, then trigger cleanup of its shuffle files.

    Spark deletes shuffle files only after garbage collection finds them unreferenced. Without a
    forced GC, that may be long after the next large shuffle has used the same amount of disk again.
    """
    materialized = table_snapshot(frame)
    collect_garbage = frame.sparkSession._jvm.System.gc
    collect_garbage()
    # The first GC only frees objects that still referenced the plan, so let their cleaners run before the second.
    time.sleep(_CLEANER_WAIT_SECONDS)
    collect_garbage()
    return materialized


def materialize_and_clean_up(
    compute: Callable[..., DataFrame], *args: object
) -> Snapshot:
    """Materialize the result of `compute` and delete the intermediate snapshots it created."""
    outer_context = copy_context()
    with temporary_steps():
        return outer_context.run(heavy_step, compute(*args))
