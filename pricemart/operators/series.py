"""Operators over time series that are too long for one task.

A window over a whole series would put a busy station's history in one place. Each operator here
works day by day instead, and then stitches the days together from a row or two per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_lag(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, name: str
) -> DataFrame:
    """Add the series' previous ``value`` as ``name``. Times must be distinct within a series."""
    day = F.to_date(time)
    in_day = Window.partitionBy(*keys, day).orderBy(time)
    inner = F.lag(time).over(in_day).isNotNull() & F.lead(time).over(in_day).isNotNull()
    marked = rows.withColumns(
        {
            "_before": F.lag(F.struct(value)).over(in_day),
            "_inner_day": F.when(inner, day),
        }
    )
    # The first and last rows of all days meet under a null day; the rest stay with their own.
    across_days = Window.partitionBy(*keys, "_inner_day").orderBy(time)
    before = F.coalesce("_before", F.lag(F.struct(value)).over(across_days))
    return marked.withColumn(name, before[value]).drop("_before", "_inner_day")


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    inclusive: bool,
    days: int = 1,
) -> DataFrame:
    """Add the greatest ``value`` so far as ``name``. The first ``order`` column is a timestamp.

    With ``inclusive``, the row itself and rows that tie with it count; otherwise only earlier rows
    do. Keys must not be null. ``rows`` is read twice, so it should be cheap or materialized.
    Series with a row or two a day have far fewer rows to stitch if they are worked several ``days`` at once.
    """
    dated = rows.withColumn("_day", F.floor(F.unix_date(F.to_date(order[0])) / days))
    if days > 1:
        # The join implies this filter on one side only, which would keep the two from sharing the shuffle.
        dated = dated.where("_day IS NOT NULL").repartition(*keys, "_day")
    earlier_days = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        dated.groupBy(*keys, "_day")
        .agg(F.max(value).alias("_of_day"))
        .select(*keys, "_day", F.max("_of_day").over(earlier_days).alias("_carried"))
    )
    so_far = Window.partitionBy(*keys, "_day").orderBy(*order)
    if not inclusive:
        so_far = so_far.rowsBetween(Window.unboundedPreceding, -1)
    return (
        dated.join(carried, [*keys, "_day"])
        .withColumn(name, F.greatest("_carried", F.max(value).over(so_far)))
        .drop("_day", "_carried")
    )


def constant_runs(
    rows: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """One row per longest stretch of a series over which ``value`` stays the same.

    A run has ``valid_from``, ``valid_to`` (where the next run starts, null for the last) and its
    ``row_count``. Times must be distinct within a series.
    """
    singles = rows.selectExpr(
        *keys,
        value,
        f"{time} AS valid_from",
        "cast(NULL AS timestamp_ntz) AS valid_to",
        "1L AS row_count",
        f"to_date({time}) AS _scope",
    )
    daily = _merge_adjacent_runs(singles, [*keys, "_scope"], value)
    # Only a day's first and last run can continue in another day; they meet under a null scope.
    rescoped = daily.withColumn(
        "_scope", F.expr("if(_run > 1 AND valid_to IS NOT NULL, _scope, NULL)")
    )
    merged = _merge_adjacent_runs(rescoped, [*keys, "_scope"], value)
    return merged.select(*keys, "valid_from", "valid_to", value, "row_count")


def _merge_adjacent_runs(
    runs: DataFrame, scope: Sequence[str], value: str
) -> DataFrame:
    in_order = Window.partitionBy(*scope).orderBy("valid_from")
    differs = ~F.struct(value).eqNullSafe(F.lag(F.struct(value)).over(in_order))
    starts = differs | F.lag("valid_to").over(in_order).isNotNull()
    ends = F.coalesce("valid_to", F.lead("valid_from").over(in_order))
    return (
        runs.withColumns({"_starts": starts, "valid_to": ends})
        .withColumn("_run", F.count_if("_starts").over(in_order))
        .groupBy(*scope, "_run", value)
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(valid_to, valid_from) AS valid_to"),
            F.expr("sum(row_count) AS row_count"),
        )
    )
