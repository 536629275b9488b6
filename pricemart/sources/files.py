"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Snappy does not compress hexadecimal keys or dictionary indices; zstd nearly halves their size.
PARQUET_CODEC = "zstd"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that other applications can resolve it."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system. The target must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"{source} could not be moved to {target}")


def matching_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the base names of the paths matching a glob pattern, in descending order."""
    file_system, path = _resolve(spark, pattern)
    return (
        status.getPath().getName() for status in reversed(file_system.globStatus(path))
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    file_system, path = _resolve(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{file} was created by another writer")


@cache
def _local_scratch_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='pricemart-')}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _local_scratch_folder()
    return f"{shared_dir.rstrip('/')}/pricemart-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> str:
    """Return a ``scratch_path`` for an intermediate result, deleted when the application exits."""
    location = scratch_path(spark, "step")
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{location}/rows"


@contextmanager
def scoped_temporary_path(spark: SparkSession) -> Iterator[str]:
    """Yield a new ``temporary_path`` and delete it when the context exits."""
    location = temporary_path(spark)
    try:
        yield location
    finally:
        file_system, path = _resolve(spark, location)
        file_system.delete(path, True)
