"""Default search parameters and output locations for the predefined queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from castweave.plans.snapshots import create_scratch_folder

# Catalog defaults: the search source, a distant target person, and two titles that are far apart.
SOURCE_ID = "nx0000002"
TARGET_ID = "nx0000016"
START_TITLE_ID = "tx0000001"
END_TITLE_ID = "tx0000006"

# Saved graph defaults: the source id, and the source and a distant target as (name, title) pairs.
SAVED_SOURCE_ID = "ny0000002"
SAVED_SOURCE = ("Doravel Kintrosse", "The Bells of Karrowmere")
SAVED_TARGET = ("Sarneth Yulvarro", "Smoke at Ildrasay")


def create_output_folder(spark: SparkSession, label: str) -> str:
    return create_scratch_folder(spark, label).path
