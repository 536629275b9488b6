"""Ranking, top-N selection and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.evaluation import is_small, materialize, materialize_if_large
from pricemart.operators.joins import join_group_aggregates
from pricemart.operators.quantiles import histogram, with_cumulative_counts

WINDOW_ROWS = 1_000_000


def groups_fit_in_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group is small enough to be sorted by one task."""
    return (
        is_small(df)
        or df.groupBy(*keys).count().where(f"count > {WINDOW_ROWS}").isEmpty()
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with the maximum ``order_cols`` tuple and any additional aggregates.

    Nulls sort lowest. Partial aggregation means that a hot key shuffles only one row per task.
    """
    # Spark sorts by the keys to take the maximum of a struct, and rows in that order compress well.
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("_greatest"), *aggregates)
        .selectExpr("*", "_greatest.*")
        .drop("_greatest")
    )


def min_rows_with_ties(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows with their group's minimum value, including ties. A null key forms its own group.

    ``df`` is read twice, so it should be cheap to recompute or materialized.
    """
    keyed = df.withColumn("_group", F.struct(*keys))
    min_values = keyed.groupBy("_group").agg(F.min(value_col).alias(value_col))
    return join_group_aggregates(
        keyed, min_values, ["_group", value_col], "left_semi"
    ).select(*df.columns)


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    max_rank: int,
    name: str,
) -> DataFrame:
    """Return each group's rows up to ``max_rank`` in ascending order, with their rank as ``name``.

    Tied rows share a rank and are all kept. Spark applies the limit in each task before the shuffle,
    so only candidate rows are shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_cols))
    return df.withColumn(name, F.rank().over(window)).where(f"{name} <= {max_rank}")


def top_ranked_by_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, max_rank: int, name: str
) -> DataFrame:
    """Compute ``top_ranked`` when even the tied rows may not fit in one task. Keys must not be null."""
    df = materialize(df)
    ranks = (
        with_cumulative_counts(histogram(df, keys, value_col), keys, value_col)
        .where(f"rows_before < {max_rank}")
        .selectExpr(*keys, value_col, f"int(rows_before + 1) AS {name}")
    )
    return join_group_aggregates(df, ranks, [*keys, value_col]).select(
        *df.columns, name
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order_cols`` must uniquely identify rows within a group.

    Uses a window if every group fits in a task, and ``with_row_number_by_global_sort`` otherwise.
    """
    df = materialize_if_large(df)
    if groups_fit_in_task(df, keys):
        return df.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        )
    return with_row_number_by_global_sort(df, keys, order_cols, name).withColumn(
        name, F.col(name).cast("int")
    )


def with_row_number_by_global_sort(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group, as a long, for groups of any size.

    Rows are sorted globally, and the numbering in each partition is offset by the group's row count
    in earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_cols).selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _serial",
        )
    ).withColumn("_group", F.struct(*keys))
    partition_stats = sorted_df.groupBy("_group", "_piece").agg(
        F.expr("count(*) AS size"), F.expr("max(_serial) AS last_serial")
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "_piece",
        "sum(size) OVER (PARTITION BY _group ORDER BY _piece) - last_serial AS _shift",
    )
    return join_group_aggregates(sorted_df, offsets, ["_group", "_piece"]).selectExpr(
        *df.columns, f"_serial + _shift AS {name}"
    )
