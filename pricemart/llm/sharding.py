"""Size-balanced sharding by k-d tree partitioning, using only DataFrame functions.

Rows are treated as points in a space of numeric metadata. A node assigned several shards is split at the
weighted median of its widest dimension, so each shard covers a bounding box of similar rows.

Medians are found without shuffling rows. A row's sort key along a dimension is a single integer whose
leading digits hold its coordinate and whose trailing digits break ties by group, then id, then position.
Each median is resolved digit by digit from byte-weighted histograms, for all nodes of a level at once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.evaluation import literal, materialize
from pricemart.operators.ranking import with_row_number_by_global_sort

_DIGIT_BITS = 12
_COORDINATE_DIGITS = 2
_TIE_DIGITS = 3
_DIGITS = _COORDINATE_DIGITS + _TIE_DIGITS
_KEY_UPPER_BOUND = 1 << _DIGITS * _DIGIT_BITS


@dataclass(frozen=True)
class _MedianSearch:
    """Search state: the median is at byte offset ``wanted`` among the keys that start with ``prefix``."""

    prefix: int
    wanted: float


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    group: Column,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    group_slack: float = 0.02,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it in ``doc_id`` order, both zero-based.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. Rows with the same ``group``
    and ``dimensions`` stay together, unless a split would then miss its median by more than both
    ``group_slack`` times the shard size and half the largest row. This allows skewed groups to be split.

    Null or non-finite coordinates are treated as the minimum, and a null ``size`` as 0. Duplicate rows and
    null ids each get their own slot. Small inputs may leave shards empty. Existing ``shard`` and ``slot``
    columns are replaced. The driver holds a few numbers per shard and no per-row data.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "name either a positive number of shards or their target bytes"
        )
    points = materialize(
        df.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.monotonically_increasing_id().alias("position"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(group).alias("group"),
            F.array(*map(_finite_or_null, dimensions)).alias("values"),
        )
    )
    total_bytes, max_row_bytes, mins, maxs = points.agg(
        F.expr("coalesce(sum(size), 0)"),
        F.expr("coalesce(max(size), 0)"),
        *_bounding_box("values", len(dimensions)),
    ).first()
    shard_counts = [shards or max(math.ceil(total_bytes / target_bytes), 1)]
    slack_bytes = max(group_slack * total_bytes / shard_counts[0], max_row_bytes / 2)

    assigned = points.withColumns(
        {"point": _scale_to_grid(mins, maxs), "tie": _tie_digits(), "node": F.lit(0)}
    )
    while max(shard_counts) > 1:
        assigned = _split_level(assigned, shard_counts, len(dimensions), slack_bytes)
        shard_counts = [
            half for count in shard_counts for half in (count - count // 2, count // 2)
        ]

    shard_offsets = literal([0, *accumulate(shard_counts)], "array<int>")
    sharded = assigned.select(
        "row",
        "doc_id",
        "group",
        "position",
        shard_offsets[F.col("node")].alias("shard"),
    )
    numbered = with_row_number_by_global_sort(
        sharded, ["shard"], ["doc_id", "group", "position"], "number"
    )
    input_columns = (
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return numbered.select(*input_columns, "shard", (F.col("number") - 1).alias("slot"))


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _bounding_box(array_col: str, num_dims: int) -> list[Column]:
    """Return aggregate expressions for the minimum and maximum of each dimension."""
    return [
        F.array(*(agg_func(F.col(array_col)[axis]) for axis in range(num_dims)))
        for agg_func in (F.min, F.max)
    ]


def _scale_to_grid(
    mins: Sequence[float | None], maxs: Sequence[float | None]
) -> Column:
    """Min-max scale every dimension to the same integer range so that widths are comparable."""
    max_coordinate = 2 ** (_COORDINATE_DIGITS * _DIGIT_BITS) - 1
    normalized = (
        F.try_divide(F.col("values")[axis] - F.lit(low), F.lit(high) - F.lit(low))
        for axis, (low, high) in enumerate(zip(mins, maxs))
    )
    return F.array(
        *(F.coalesce(F.floor(value * max_coordinate), F.lit(0)) for value in normalized)
    )


def _tie_digits() -> Column:
    digits = (
        F.pmod(F.xxhash64(name), F.lit(2**_DIGIT_BITS))
        for name in ("position", "doc_id", "group")
    )
    return sum(F.shiftleft(digit, i * _DIGIT_BITS) for i, digit in enumerate(digits))


def _split_level(
    df: DataFrame, shard_counts: Sequence[int], num_dims: int, slack: float
) -> DataFrame:
    """Split the rows of each node n, which is assigned ``shard_counts[n]`` shards, between children 2n and 2n + 1."""
    split_axes, searches = [0] * len(shard_counts), {}
    node_stats = df.groupBy("node").agg(
        F.sum("size"), *_bounding_box("point", num_dims)
    )
    for node, size, mins, maxs in node_stats.collect():
        if shard_counts[node] > 1 and size > 0:
            widths = [high - low for low, high in zip(mins, maxs)]
            split_axes[node] = widths.index(max(widths))
            searches[node] = _MedianSearch(
                0, size * math.ceil(shard_counts[node] / 2) / shard_counts[node]
            )

    coordinate = F.col("point")[literal(split_axes, "array<int>")[F.col("node")]]
    keyed = df.withColumn(
        "key", F.shiftleft(coordinate, _TIE_DIGITS * _DIGIT_BITS) + F.col("tie")
    )
    medians = literal(
        _weighted_medians(keyed, searches, len(shard_counts), slack), "array<long>"
    )
    return keyed.withColumn(
        "node", 2 * F.col("node") + (F.col("key") >= medians[F.col("node")]).cast("int")
    )


def _weighted_medians(
    keyed: DataFrame, searches: dict[int, _MedianSearch], num_nodes: int, slack: float
) -> list[int]:
    """Return each node's split key: the inclusive lower bound of its upper partition."""
    medians = [_KEY_UPPER_BOUND] * num_nodes
    for digit in reversed(range(_DIGITS)):
        if not searches:
            break
        median_bins = _find_median_bins(keyed, searches, num_nodes, digit).collect()
        searches = {}
        for median_bin in median_bins:
            bytes_below = median_bin.wanted
            bytes_above = median_bin.size - median_bin.wanted
            medians[median_bin.node] = (
                median_bin.prefix + (bytes_above < bytes_below)
            ) << digit * _DIGIT_BITS
            within_one_group = digit < _TIE_DIGITS
            if median_bin.rows > 1 and min(bytes_below, bytes_above) > (
                slack if within_one_group else 0
            ):
                searches[median_bin.node] = _MedianSearch(
                    median_bin.prefix, median_bin.wanted
                )
    return medians


def _find_median_bins(
    keyed: DataFrame, searches: dict[int, _MedianSearch], num_nodes: int, digit: int
) -> DataFrame:
    """Advance each search by one digit, returning the histogram bin that contains the median."""
    node_searches = [
        vars(searches[node]) if node in searches else None for node in range(num_nodes)
    ]
    search = literal(node_searches, "array<struct<prefix long, wanted double>>")[
        F.col("node")
    ]
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("prefix")
    ) - F.col("size")
    return (
        keyed.where(F.shiftright("key", (digit + 1) * _DIGIT_BITS) == search["prefix"])
        .groupBy("node", F.shiftright("key", digit * _DIGIT_BITS).alias("prefix"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .withColumn("wanted", search["wanted"] - preceding_bytes)
        .where("wanted > 0 AND wanted <= size")
    )
