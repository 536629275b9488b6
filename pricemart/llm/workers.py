"""Shared utilities for Python workers: package distribution, size-limited batches and tokenizer broadcasts."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pricemart.sources.files import write_file_atomically, temporary_path

Tool = TypeVar("Tool")

BATCH_BYTES = 4 * 2**20

_PACKAGE = Path(__file__).parent.parent
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors by distributing it through the shared checkpoint directory.

    Does nothing when running from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
    archive_path = f"{temporary_path(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    write_file_atomically(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_applications.add(sc.applicationId)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by applying ``batch_fn`` to batches of texts.

    Batches are never empty and hold up to about ``BATCH_BYTES``, excluding their first text. If ``text``
    is the only column, ``batch_fn`` may return any number of rows.
    """
    ship_package(df.sparkSession)
    output_schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_bytes(batches):
            columns = [
                *batch.drop_columns("text").columns,
                *batch_fn(batch["text"].cast(pa.string())),
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.withColumn("text", sanitized_text()).mapInArrow(
        process_partition, output_schema
    )


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like ``map_texts``, but ``batch_fn`` receives and replaces all columns and may return any number of rows."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_bytes(batches):
            yield pa.record_batch(batch_fn(batch), schema=arrow_schema)

    return df.withColumn("text", sanitized_text()).mapInArrow(process_partition, schema)


def _limit_batch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BATCH_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str, factory: Callable[[Tokenizer], Tool]
) -> Callable[[], Tool]:
    """Broadcast a ``tokenizers`` file and return a getter that tasks call to obtain ``factory(tokenizer)``.

    Each worker builds the resource once and releases it with the broadcast when it moves on to other work.
    """
    broadcast = spark.sparkContext.broadcast(
        _LazyResource(Path(tokenizer_file).read_text("utf-8"), factory)
    )
    return lambda: broadcast.value.tool


@dataclass
class _LazyResource(Generic[Tool]):
    definition: str
    build: Callable[[Tokenizer], Tool]

    @cached_property
    def tool(self) -> Tool:
        os.environ["TOKENIZERS_PARALLELISM"] = (
            "false"  # Spark already runs a task on every core.
        )
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return self.build(tokenizer)
