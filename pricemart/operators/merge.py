"""Strategies for merging new rows into a stored table. Each is safe to retry after an interruption."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pricemart.operators.evaluation import cached
from pricemart.operators.joins import join_group_aggregates
from pricemart.sources.tables import Table


def merge_partitions(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: int | None = None,
    by_date: bool = False,
) -> list[str]:
    """Overwrite the affected partitions with ``merge_fn(stored, updates)`` and return their names.

    Other partitions are neither read nor written, so cost scales with the change, not the table.
    The initial load, which may be a full history, is written without caching.
    Set ``by_date`` if ``merge_fn`` already partitions its result by date, to avoid another shuffle.
    """
    if not table.exists():
        return table.partitions_of(table.replace(updates, batch_id).read())
    with cached(updates):
        affected_partitions = table.partitions_of(updates)
        if affected_partitions:
            table.replace_partitions(
                merge_fn(table.read(affected_partitions, bookkeeping=True), updates),
                batch_id,
                by_date,
            )
    return affected_partitions


def upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> list[str]:
    """Replace the stored rows that match ``updates`` on ``keys`` and insert new ones. Nothing is deleted.

    A key must always belong to the same partition.
    """

    def merge_by_key(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.join(incoming, list(keys), "left_anti")
            .select(*incoming.columns)
            .unionByName(incoming)
        )

    return merge_partitions(table, updates, merge_by_key)


def filter_not_loaded(table: Table, incoming: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key``, a file number or load time, is not yet in the table.

    The table itself records what was loaded, so there is no separate load log to keep in sync.
    Only the incoming key range is read, which lets Parquet data skipping exclude older files.
    Spark can't skip files on a ``TIMESTAMP_NTZ`` key, so its range isn't worth an extra pass.
    """
    if not table.exists():
        return incoming
    stored = table.read()
    key_type = incoming.schema[key].dataType
    if key_type != TimestampNTZType():
        bounds = incoming.selectExpr(
            f"string(min({key}))", f"string(max({key}))"
        ).first()
        min_key, max_key = (F.lit(bound).cast(key_type) for bound in bounds)
        stored = stored.where(F.col(key).between(min_key, max_key))
    loaded_keys = stored.select(key).distinct()
    return join_group_aggregates(incoming, loaded_keys, [key], "left_anti").select(
        *incoming.columns
    )
