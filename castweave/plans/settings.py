"""Read-only access to the Spark settings the library uses. See `castweave.session` for recommended values."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Spark compares its broadcast threshold with compressed sizes, whereas snapshot sizes are uncompressed.
_COMPRESSION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in uncompressed bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return (
        _COMPRESSION * int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    )
