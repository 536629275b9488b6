"""Equi-joins for skewed inputs, where one key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.operators.evaluation import (
    is_small,
    literal_dataframe,
    materialize_if_large,
    estimate_num_partitions,
)

# Target rows per salt for lookup joins (few matches per row) and fan-out joins (many matches per row).
LOOKUP_ROWS_PER_SALT = 500_000
FAN_OUT_ROWS_PER_SALT = 200

# Only the most frequent keys are salted, which bounds what is collected and broadcast. Any other key
# holds less than 1 / _MAX_SALTED_KEYS of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 4096

# Use enough buckets that those without a hot key stay far below the hot-key threshold.
_MIN_BUCKETS = 2**14
_BUCKETS_PER_TASK = 64
_BUCKET_COUNT_COLUMN = "_bucket_rows"


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Perform ``rows.join(other, keys, how)``, salting each hot key of ``rows`` across several tasks.

    Hot keys, including null, are detected by counting. Each gets salts in proportion to its row
    count, with more if the join ``fans_out``, and only its matching rows in ``other`` are
    replicated. This also handles skew that adaptive execution can't: after an aggregation, or when
    only the output is large. ``rows`` is read twice, so it should be cheap or materialized.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the repeated rows of the other side")
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    rows_per_salt = FAN_OUT_ROWS_PER_SALT if fans_out else LOOKUP_ROWS_PER_SALT
    # Small inputs bound the output size of a lookup join, but not of a fan-out join.
    skip_salting = not fans_out and is_small(rows) and is_small(other)
    salt_counts = [] if skip_salting else _count_salts(rows, key_hash, rows_per_salt)
    if not salt_counts:
        return rows.join(other, list(keys), how)

    hot_keys = F.broadcast(
        literal_dataframe(
            rows.sparkSession, salt_counts, "_key_hash bigint, _salts bigint"
        )
    )
    # Hashing the partition ID also spreads exact duplicates, and is stable across task retries.
    row_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
    salted = (
        rows.withColumns({"_key_hash": key_hash, "_salt": row_hash})
        .join(hot_keys, "_key_hash", "left")
        .withColumn("_salt", F.expr("pmod(_salt, coalesce(_salts, 1))"))
        .drop("_key_hash", "_salts")
    )
    replicated = (
        other.withColumn("_key_hash", key_hash)
        .join(hot_keys, "_key_hash", "left")
        .withColumn("_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))"))
        .drop("_key_hash", "_salts")
    )
    if fans_out:
        # Based on input sizes, Spark would otherwise broadcast one side or coalesce the salted partitions.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = salted.repartition(num_partitions, *keys, "_salt").hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _count_salts(rows: DataFrame, key_hash: Column, rows_per_salt: int) -> list[dict]:
    row_count = (
        F.sum(_BUCKET_COUNT_COLUMN)
        if _BUCKET_COUNT_COLUMN in rows.columns
        else F.count("*")
    )
    hot_keys = (
        rows.groupBy(key_hash.alias("_key_hash"))
        .agg(row_count.alias("count"))
        .where(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"))
        .selectExpr(
            "_key_hash", f"least(ceil(count / {rows_per_salt}), {_MAX_SALTS}) AS _salts"
        )
    )
    return [row.asDict() for row in hot_keys.take(_MAX_SALTED_KEYS)]


def _bucket(rows: DataFrame, key: str) -> str:
    return f"pmod(xxhash64(`{key}`), {max(_BUCKETS_PER_TASK * estimate_num_partitions(rows), _MIN_BUCKETS)})"


def bucket_counts(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Count rows per hash bucket for ``hot_key_predicate``, computing ``aggregates`` in the same pass."""
    buckets = rows.groupBy(F.expr(_bucket(rows, key)).alias("_bucket"))
    return buckets.agg(F.count("*").alias(_BUCKET_COUNT_COLUMN), *aggregates)


def hot_key_predicate(
    rows: DataFrame, key: str, counts: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching rows with a hot ``key``, including null, or None if no key is hot.

    Keys are counted by hash bucket to avoid shuffling a count of every key from every task, so the few keys
    that share a hot key's bucket also match. Pass ``bucket_counts`` output to avoid scanning ``rows``.
    """
    bucket_sql = _bucket(rows, key)
    source, bucket_column = (
        (rows, F.expr(bucket_sql)) if counts is None else (counts, F.col("_bucket"))
    )
    hot_buckets = [
        f"{row['_key_hash']}L"
        for row in _count_salts(source, bucket_column, LOOKUP_ROWS_PER_SALT)
    ]
    return (
        F.expr(f"{bucket_sql} IN ({', '.join(hot_buckets)})") if hot_buckets else None
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows``, using a broadcast join if its files are small and a salted join if not.

    ``lookup`` must be no larger than its source files, e.g. the result of a filter or an aggregation.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def filter_to_known_keys(rows: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``known_keys``, which must be distinct. Assumes ``rows`` has no hot keys.

    A large table's keys are materialized to measure their size, since they alone often fit a broadcast.
    """
    keys = materialize_if_large(known_keys)
    return rows.join(F.broadcast(keys) if is_small(keys) else keys, keys.columns)


def join_group_aggregates(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, without shuffling a group into one task as a window does.

    A summary of a large table is materialized first, so its actual size is used instead of an estimate.
    """
    return lookup_join(rows, materialize_if_large(summary), keys, how)
