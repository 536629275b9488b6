"""Helpers that control Spark evaluation: materialization, caching, partitioning and concurrency."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.sources.files import scoped_temporary_path, temporary_path

Result = TypeVar("Result")

SMALL_BYTES = 16 * 2**20

# About two million prices in Parquet, which one task can sort or aggregate without spilling.
INPUT_BYTES_PER_TASK = 16 * 2**20
# Spark's default estimate for an input of unknown size exceeds this threshold.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**50

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _input_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is at most ``SMALL_BYTES``, without running a job.

    The estimate uses input file sizes. An input of unknown size is treated as large.
    """
    return sum(_input_sizes(rows)) <= SMALL_BYTES


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from input size, with the session's shuffle partitions as the minimum.

    By default, Spark coalesces partitions by compressed size, so highly compressible data spills.
    """
    total_bytes = sum(
        size for size in _input_sizes(rows) if size <= _UNKNOWN_SIZE_THRESHOLD_BYTES
    )
    return max(
        total_bytes // INPUT_BYTES_PER_TASK,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition an input too small for Spark to split across all cores. Use before expensive work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores, *columns) if is_small(rows) else rows


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame and truncate its lineage by writing it to the shared checkpoint directory.

    The copy survives executor loss. Unlike a checkpoint it supports column pruning, and the
    planner sees its actual size instead of an estimate that grows with every loop iteration.
    """
    spark = rows.sparkSession
    path = temporary_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the copy on exit."""
    with scoped_temporary_path(rows.sparkSession) as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files when each query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless its inputs are small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def pushdown_barrier(column: Column) -> Column:
    """Block filter pushdown through a column without changing its value.

    Otherwise, a filter on a parsed column is pushed below the projection with a copy of the parsing
    expression, which doubles the cost. Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(column))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a single literal from a nested value. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame as a literal in the plan. ``createDataFrame`` would start Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal(rows, f"array<struct<{schema}>>"))
    )
