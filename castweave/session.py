"""SparkSession setup for the CLI, tests and local experiments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Id rows are narrow and fan out in the next step, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build the same few plans many times, so cache their generated code
    # and skip call site capture for every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs many small tasks, so use small memory pages and a throughput-oriented GC.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

# Streaming state is never evicted, so on a cluster store it in RocksDB, where it need not fit in the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def open_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `cores` local threads, or on the `spark-submit` master if `cores` is None."""
    builder = SparkSession.builder.appName("castweave").config(map=SESSION_SETTINGS)
    if cores is None:
        builder = builder.config(map=CLUSTER_SETTINGS)
    else:
        builder = builder.master(f"local[{cores}]").config(
            map=LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
