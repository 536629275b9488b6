"""Exact quantiles for large groups with few distinct values.

A day's prices for one fuel can come from any number of stations but have only a few hundred distinct
values. Aggregating to a histogram first means that only the histogram is sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its ``frequency``."""
    return df.groupBy(*keys, value_col).agg(F.expr("count(*) AS frequency"))


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rows_before`` (the group's row count in preceding bins) and ``group_size`` to a histogram."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    row_count = F.sum("frequency")
    cumulative_count = row_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = row_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram_df.withColumns(
        {
            "rows_before": cumulative_count - F.col("frequency"),
            "group_size": total_count,
        }
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the value at rank ``ceil(group_size * percent / 100)``."""
    return F.expr(
        f"max(if(rows_before * 100 < group_size * {percent}, {value_col}, NULL))"
    )


def with_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the group's median of a decimal column to each bin, averaging the middle rows for even sizes."""
    window = Window.partitionBy(*keys)
    lower = nearest_rank_percentile(value_col, 50).over(window)
    upper = F.expr(f"max(if(rows_before * 2 <= group_size, {value_col}, NULL))").over(
        window
    )
    median = ((lower + upper) / 2).cast("decimal(12,4)")
    return with_cumulative_counts(histogram_df, keys, value_col).withColumn(
        name, median
    )


def median_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Return one row per group, with the exact median price as ``name`` and the ``group_size``."""
    bins = with_median(histogram(df, keys, value_col), keys, value_col, name)
    return bins.where("rows_before = 0").select(*keys, name, "group_size")
