"""Compare each price with those at individual spots in range, without generating a row per price pair.

Neighbouring spots are grouped into blocks. A station's prices are shuffled once to each block in range,
as one array per fuel and period, with a bitmask of the block's spots that have the station in range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.models.prices import SERIES
from pricemart.operators.joins import lookup_join

SPOTS_PER_BLOCK = 32
PERIOD_DAYS = 64
# Blocks with more stations than this are split into parts to limit skew.
STATIONS_PER_PART = 4096

# A quote is encoded as day offset * stride + price in hundredths of a cent. Prices are below the stride.
_DAY_STRIDE = 2**34

_TALLY_SCHEMA = (
    "station_code string, fuel_type string, price_date date, own bigint, "
    "sellers bigint, cheaper bigint, equal bigint, lowest_other bigint, gap bigint"
)


def block_of_spot() -> Column:
    """Return the ``block`` that a row's ``spot`` belongs to."""
    return F.expr(f"spot div {SPOTS_PER_BLOCK} AS block")


def build_reach_masks(spot_pairs: DataFrame, spots: DataFrame) -> DataFrame:
    """Build ``audience``, a bitmask of the block's spots in range, per ``other`` spot and ``block``.

    A spot that is only matched as part of a whole cell has a zero mask, but its prices must still be routed
    to their own block for comparison. ``parts`` is the number of parts that the block is split into.
    """
    bit_sql = f"shiftleft(1L, int(spot % {SPOTS_PER_BLOCK}))"
    spot_bits = spot_pairs.select(
        block_of_spot(), F.expr(f"stack(2, other, {bit_sql}, spot, 0L) AS (other, bit)")
    )
    part_counts = spots.groupBy(block_of_spot()).agg(
        F.expr(f"ceil(sum(points) / {STATIONS_PER_PART}) AS parts")
    )
    return (
        spot_bits.groupBy("other", "block")
        .agg(F.expr("bit_or(bit) AS audience"))
        .join(part_counts, "block")
    )


def pack_daily_prices(daily_prices: DataFrame) -> DataFrame:
    """Pack daily prices into one ``quotes`` array per station, fuel and ``period``. Prices must be positive."""
    day_offset = f"pmod(unix_date(price_date), {PERIOD_DAYS})"
    quotes = F.expr(
        f"collect_list({day_offset} * {_DAY_STRIDE}L + bigint(price * 100)) AS quotes"
    )
    return daily_prices.groupBy(
        *SERIES, F.expr(f"unix_date(price_date) - {day_offset} AS period")
    ).agg(quotes)


def unpack(packed_prices: DataFrame) -> DataFrame:
    """Explode packed prices into one row per quote, with its ``spot`` and ``own`` price in hundredths of a cent."""
    date_sql = (
        f"date_from_unix_date(period + int(quote div {_DAY_STRIDE}L)) AS price_date"
    )
    exploded = packed_prices.withColumn("quote", F.explode("quotes"))
    return exploded.selectExpr(
        *SERIES, date_sql, f"quote % {_DAY_STRIDE}L AS own", "spot"
    )


def tally_single_spots(packed_prices: DataFrame, reach_masks: DataFrame) -> DataFrame:
    """Compare each price in the blocks of ``reach_masks`` with in-range prices for the same fuel and day.

    ``reach_masks`` comes from ``build_reach_masks``. A price is in its own range. ``sellers`` counts the
    prices in range, ``cheaper`` the lower ones and ``equal`` the ties. ``lowest_other`` is the lowest price
    that differs from ``own``, and ``gap`` is the sum of ``own`` minus each price.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def compute_block_stats(block):
        import numpy as np
        import pyarrow as pa

        quote_arrays = block["quotes"].combine_chunks()
        row_indices = quote_arrays.value_parent_indices().to_numpy()
        fuel_ids = (
            block["fuel_type"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        quotes = (
            fuel_ids[row_indices] * (PERIOD_DAYS * _DAY_STRIDE)
            + quote_arrays.flatten().to_numpy()
        )
        sort_order = np.argsort(quotes)
        quotes, row_indices = quotes[sort_order], row_indices[sort_order]
        masks, spot_offsets = (
            block[name].to_numpy()[row_indices] for name in ("audience", "seat")
        )

        spot_stats = [np.empty((6, 0), np.int64)]
        for offset in np.unique(spot_offsets[spot_offsets >= 0]).tolist():
            # Quotes are sorted by fuel, day and price, so each (fuel, day) group is a contiguous slice.
            nearby, quote_indices = quotes[
                (masks & (1 << offset)) != 0
            ], np.flatnonzero(spot_offsets == offset)
            if not nearby.size:
                continue
            keys = quotes[quote_indices]
            prices = nearby & (_DAY_STRIDE - 1)
            own = keys % _DAY_STRIDE
            start, tie_start, tie_end, end = nearby.searchsorted(
                [keys - own, keys, keys + 1, keys - own + _DAY_STRIDE]
            )
            prefix_sums = np.concatenate([[0], prices.cumsum()])
            lowest_indices = np.where(tie_start > start, start, tie_end)
            lowest = np.where(
                lowest_indices < end, prices.take(lowest_indices, mode="clip"), -1
            )
            gap = own * (end - start) - (prefix_sums[end] - prefix_sums[start])
            spot_stats.append(
                np.stack(
                    [
                        quote_indices,
                        end - start,
                        tie_start - start,
                        tie_end - tie_start,
                        lowest,
                        gap,
                    ]
                )
            )

        quote_indices, sellers, cheaper, equal, lowest, gap = np.concatenate(
            spot_stats, axis=1
        )
        epoch_days = (
            block["period"][0].as_py()
            + quotes[quote_indices] // _DAY_STRIDE % PERIOD_DAYS
        )
        return pa.table(
            {
                **{
                    name: block[name].take(row_indices[quote_indices])
                    for name in SERIES
                },
                "price_date": pa.array(epoch_days.astype(np.int32), pa.date32()),
                "own": quotes[quote_indices] % _DAY_STRIDE,
                "sellers": sellers,
                "cheaper": cheaper,
                "equal": equal,
                "lowest_other": pa.array(lowest, mask=lowest < 0),
                "gap": gap,
            }
        )

    station_part = "pmod(xxhash64(station_code), parts)"
    part = F.expr(
        f"explode(if(audience = 0, array({station_part}), sequence(0L, parts - 1)))"
    )
    replicated = lookup_join(
        packed_prices.withColumnRenamed("spot", "other"), reach_masks, ["other"]
    ).withColumn("part", part)
    is_local = f"other div {SPOTS_PER_BLOCK} = block AND part = {station_part}"
    spot_offset_sql = f"int(if({is_local}, other % {SPOTS_PER_BLOCK}, -1)) AS seat"
    # The arrays are small but expensive to process, so set the partition count to prevent AQE coalescing.
    num_partitions = int(
        packed_prices.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        replicated.selectExpr(
            "block", "part", "period", *SERIES, "quotes", "audience", spot_offset_sql
        )
        .repartition(num_partitions, "block", "part", "period")
        .groupBy("block", "part", "period")
        .applyInArrow(compute_block_stats, _TALLY_SCHEMA)
    )
