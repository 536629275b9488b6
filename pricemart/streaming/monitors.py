"""Streaming jobs that monitor the price feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.money import price_range
from pricemart.models.prices import SERIES
from pricemart.models.staging import coded_prices, stage_prices
from pricemart.operators.merge import merge_partitions
from pricemart.operators.ranking import max_row_per_key
from pricemart.operators.series import with_running_max
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse
from pricemart.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    cap_watermark_at_load_time,
    run_stream,
    filter_on_time_updates,
)

__all__ = ["stream_hourly_activity", "stream_price_jump_alerts"]

_HOURLY_KEYS = ("price_date", "fuel_type", "hour_start")


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Emit each distinct update once, in the first batch that contains it. Requires update output mode.

    ``dropDuplicates`` gives the same result but shuffles every duplicate of a row to one task, whereas
    partial aggregation combines duplicates before the shuffle.
    """
    return (
        updates.withColumn("batch_time", F.current_timestamp())
        .groupBy(*SERIES, "updated_at", "last_updated", "price")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
    )


def _merge_hourly_aggregates(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(*_HOURLY_KEYS)
        .agg(
            F.expr("sum(updates) AS updates"),
            F.expr("min(lowest_price) AS lowest_price"),
            F.expr("max(highest_price) AS highest_price"),
        )
    )


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count distinct price updates per fuel and hour. Duplicates count once; corrections count separately.

    Deduplication state is retained only while a duplicate could still arrive on time.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("gold", "hourly_activity")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        midnight = "cast(to_date(last_updated) AS timestamp_ntz)"
        hourly_aggregates = batch.groupBy(
            F.expr("to_date(last_updated) AS price_date"),
            "fuel_type",
            F.expr(
                f"{midnight} + make_dt_interval(0, hour(last_updated)) AS hour_start"
            ),
        ).agg(F.expr("count(*) AS updates"), *price_range("price"))
        merge_partitions(table, hourly_aggregates, _merge_hourly_aggregates, batch_id)

    staged = stage_prices(
        Feeds(spark, data_dir).stream("prices_raw", pace.files_per_batch)
    )
    updates = cap_watermark_at_load_time(
        _deduplicate_updates(filter_on_time_updates(staged)), staged
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(merge_batch)
    run_stream(writer, warehouse, "hourly_activity", pace)
    return table.read().drop("price_date")


def _max_row_by_first_arrival(
    prices: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the max row per key by ``order_by``, breaking ties by earliest load, then highest price."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    candidates = coded_prices(prices).withColumn(
        "earliness", epoch - F.col("loaded_at")
    )
    max_rows = max_row_per_key(candidates, keys, [*order_by, "earliness", "price"])
    return max_rows.withColumn("loaded_at", epoch - F.col("earliness")).drop(
        "earliness"
    )


def deduplicate_by_first_arrival(prices: DataFrame) -> DataFrame:
    """Keep the earliest-loaded row for each observation, breaking ties by highest price."""
    return _max_row_by_first_arrival(prices, [*SERIES, "last_updated"])


def detect_price_jumps(observations: DataFrame, percent: int = 10) -> DataFrame:
    """Return the observations that superseded the current price and changed it by at least ``percent``.

    Expects the output of ``deduplicate_by_first_arrival``.
    """
    # Pack the values into one struct so both plan branches need the same columns and reuse one shuffle.
    quotes = observations.select(
        *SERIES, F.struct("last_updated", "price", "loaded_at").alias("quote")
    )
    order_by = ["quote.loaded_at", "quote.last_updated"]
    return (
        with_running_max(
            quotes, SERIES, order_by, "quote", "replaced", inclusive=False, days=14
        )
        .select(*SERIES, "quote.*", "replaced")
        .where("last_updated > replaced.last_updated")
        .where(f"abs(price - replaced.price) * 100 >= replaced.price * {percent:d}")
        .selectExpr(
            *SERIES,
            "last_updated",
            "loaded_at",
            "price",
            "replaced.price AS prev_price",
            "replaced.last_updated AS prev_updated",
        )
    )


def stream_price_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Emit an alert when an update changes a station's current price by 10% or more.

    Alerts are never retracted, so corrections and older observations don't trigger any. Current prices
    are kept in a table because per-key state would send all of a hot station's rows in a batch to one
    task. That table is written after the alerts, so a replayed batch starts from the same prices.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    alerts_table = warehouse.table("gold", "price_jump_alerts")
    state_table = warehouse.table("silver", "alerted_prices")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        combined = (
            batch.unionByName(state_table.read()) if state_table.exists() else batch
        )
        alerts_table.append(
            detect_price_jumps(deduplicate_by_first_arrival(combined)), batch_id
        )
        state_table.replace(
            _max_row_by_first_arrival(combined, SERIES, "last_updated").select(
                *batch.columns
            ),
            batch_id,
        )

    staged = stage_prices(
        Feeds(spark, data_dir).stream("prices_raw", pace.files_per_batch)
    )
    run_stream(
        staged.writeStream.foreachBatch(process_batch),
        warehouse,
        "price_jump_alerts",
        pace,
    )
    return alerts_table.read()
