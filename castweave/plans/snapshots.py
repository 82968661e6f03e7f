"""Intermediate results materialised in the cluster's shared checkpoint directory.

Iterative jobs checkpoint every step there, which truncates lineage and tolerates executor loss.
Row metrics are collected during the write, so a loop can check for termination, and decide whether
to broadcast a result, without running an extra Spark job.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from castweave.plans.settings import get_broadcast_threshold
from castweave.sources.files import ManagedFolder

_MAX_SIZE_ESTIMATE = 10**1000

_TEMPORARY_STEPS: ContextVar[list[ManagedFolder]] = ContextVar("temporary_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave that unset. It gets a temporary folder,
    which is removed when the process ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="castweave-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a uniquely named folder on shared storage, prefixed with `label` to identify its purpose."""
    return ManagedFolder(spark, get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the intermediate tables written in this block on exit. Write any results elsewhere before then."""
    token = _TEMPORARY_STEPS.set(folders := [])
    try:
        yield
    finally:
        _TEMPORARY_STEPS.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame with upper bounds on its row count (`rows`), uncompressed bytes (`size`) and row size (`widest`).

    For a result of `snapshot`, the bounds are exact measurements and `facts` holds any
    additional metrics that were requested.
    """

    frame: DataFrame
    rows: int
    size: int
    widest: int
    facts: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small else self.frame

    def bounding(self, frame: DataFrame) -> Snapshot:
        """Reuse these bounds for a DataFrame known to be no larger, such as a filtered subset of this one."""
        return Snapshot(frame, self.rows, self.size, self.widest)


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Checkpoint `frame`, computing the aggregate `metrics` during the write."""
    return _save_with_metrics(frame, metrics, _save_as_checkpoint)


def table_snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Like `snapshot`, but write Parquet: slightly more expensive, but allows column pruning on wide rows."""
    return _save_with_metrics(frame, metrics, _save_as_table)


def sorted_checkpoint(frame: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Checkpoint `frame` partitioned and sorted by `keys`, so that joins on them neither shuffle nor sort it."""
    spark = frame.sparkSession
    get_shared_folder(spark)
    # An adaptive plan would not propagate its partitioning to the checkpoint, so use a separate session without AQE.
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    return _move_to_session(
        _move_to_session(frame, non_aqe_session)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .checkpoint(),
        spark,
    )


def _move_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"step_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _save_as_checkpoint(frame: DataFrame) -> DataFrame:
    saved = frame.checkpoint()
    return _save_as_table(saved) if _exceeds_max_size_estimate(saved) else saved


def _exceeds_max_size_estimate(checkpoint: DataFrame) -> bool:
    """Return whether the checkpoint should be rewritten as a table to reset its size estimate to the actual size.

    A checkpoint inherits the size estimate of its plan. An iterative self-join squares that
    estimate at every step, until planning takes longer than execution.
    """
    try:
        return (
            checkpoint._jdf.queryExecution().analyzed().stats().sizeInBytes()
            > _MAX_SIZE_ESTIMATE
        )
    except ValueError:
        # The estimate exceeds Python's digit limit for string-to-int conversion.
        return True


def _save_as_table(frame: DataFrame) -> DataFrame:
    folder = create_scratch_folder(frame.sparkSession, "step")
    _TEMPORARY_STEPS.get([]).append(folder)
    frame.write.parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def _save_with_metrics(
    frame: DataFrame,
    metrics: Mapping[str, Column],
    save: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    spark = frame.sparkSession
    observation = Observation()
    get_shared_folder(spark)
    saved = save(frame.observe(observation, *_build_metric_columns(frame, metrics)))
    return _described(saved, dict(observation.get))


def _described(saved: DataFrame, measured: dict[str, Any]) -> Snapshot:
    return Snapshot(
        saved,
        measured.pop("_rows"),
        measured.pop("_size") or 0,
        measured.pop("_widest") or 0,
        measured,
    )


def snapshot_from_saved(saved: DataFrame, **metrics: Column) -> Snapshot:
    """Compute metrics for a table already on shared storage and wrap it as a snapshot."""
    return _described(
        saved, saved.agg(*_build_metric_columns(saved, metrics)).first().asDict()
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def union_snapshots(parts: Sequence[Snapshot]) -> Snapshot:
    """Union snapshots that have the same columns."""
    total_rows = sum(part.rows for part in parts)
    total_size = sum(part.size for part in parts)
    return Snapshot(
        union_all([part.frame for part in parts]),
        total_rows,
        total_size,
        max(part.widest for part in parts),
    )


def _build_metric_columns(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    row_size = " + ".join(
        _estimate_size_sql(f"`{column.name}`", column.dataType)
        for column in frame.schema
    )
    return [
        expr("count(1) AS _rows"),
        expr(f"sum(8L + {row_size}) AS _size"),
        expr(f"max(8L + {row_size}) AS _widest"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def _estimate_size_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of a value in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({value}), 0)"
        case ArrayType(elementType=StringType()):
            return f"16L * (1 + coalesce(array_size({value}), 0)) + octet_length(concat_ws('', {value}))"
        case ArrayType(elementType=NumericType()):
            return f"16L + 8L * coalesce(array_size({value}), 0)"
        case ArrayType(elementType=element_type):
            return f"16L + coalesce(aggregate({value}, 0L, (total, item) -> total + {_estimate_size_sql('item', element_type)}), 0)"
        case MapType():
            return _estimate_size_sql(f"to_json({value})", StringType())
        case StructType():
            return " + ".join(
                [
                    "16L",
                    *(
                        _estimate_size_sql(
                            f"{value}.`{subfield.name}`", subfield.dataType
                        )
                        for subfield in data_type
                    ),
                ]
            )
        case _:
            return "8L"
