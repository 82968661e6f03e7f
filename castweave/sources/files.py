"""File system operations that DataFrame readers and writers do not provide.

They use Hadoop's `FileSystem` API, so they support any path that Spark can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def ensure_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with `FileExistsError` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} exists already and is not overwritten")


def list_visible_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding the hidden ones that Spark's readers also skip."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` as UTF-8 to a single file at exactly `path`, overwriting any existing file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Skip Hadoop's checksum sidecar file, which goes stale if another tool replaces the file.
        file_system = file_system.getRaw()
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder to write to, and rename it to `path` if the block succeeds.

    Readers see either the complete output at `path` or nothing. A killed run leaves only the
    staging folder behind, which readers and later runs ignore.
    """
    ensure_paths_absent(spark, path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    staging_path = f"{file_system.makeQualified(hadoop_path).getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_hadoop_path = _get_filesystem_and_path(spark, staging_path)
    try:
        yield staging_path
        ensure_paths_absent(spark, path)
        if not file_system.rename(staging_hadoop_path, hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")
    finally:
        file_system.delete(staging_hadoop_path, True)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def publish_once(df: DataFrame, path: str) -> DataFrame:
    """Like `publish_table`, but if the table already exists, return it without computing `df`."""
    spark = df.sparkSession
    if exists(spark, path):
        return spark.read.schema(df.schema).parquet(path)
    return publish_table(df, path)


class ManagedFolder:
    """A folder owned by the current run. It must not exist yet, so `remove` never deletes pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{name}"
        ensure_paths_absent(spark, self.path)

    def remove(self) -> None:
        file_system, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
