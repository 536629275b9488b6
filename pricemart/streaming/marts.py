"""Streaming jobs that incrementally update the warehouse tables.

State is kept in the tables themselves. Each merge keeps the highest-ranked row per key, so merging
price batches is order-independent and idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricemart.functions.dates import LOOKBACK_DAYS
from pricemart.models import prices, reports, staging, star
from pricemart.models.mart import Mart
from pricemart.models.stations import listed_codes
from pricemart.operators.evaluation import materialize_if_large
from pricemart.operators.merge import merge_partitions
from pricemart.plans.incremental import update_station_history
from pricemart.sources import payloads
from pricemart.sources.feeds import Feeds
from pricemart.sources.tables import Table
from pricemart.sources.warehouse import Warehouse
from pricemart.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_stream

__all__ = [
    "stream_current_prices",
    "stream_daily_fact",
    "stream_daily_summary",
    "stream_new_prices",
    "stream_station_snapshot",
]

SUMMARY_ROWS_PER_TASK = 1_000_000


def stream_new_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append every price in the change feed's responses to a bronze table, exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    payload_stream = Feeds(spark, data_dir).stream(
        "price_payloads", pace.files_per_batch
    )
    decoded = payloads.decode(
        payload_stream.where("endpoint = 'prices_new'"), payloads.PRICES
    )
    raw_prices = staging.as_raw_prices(payloads.flatten_prices(decoded))
    table = warehouse.table("bronze", "new_prices")
    writer = staging.stage_prices(
        raw_prices, "payload_id", "position"
    ).writeStream.foreachBatch(table.append)
    run_stream(writer, warehouse, "new_prices", pace)
    return table.read()


def stream_current_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain a table of each station's latest prices, with no cutoff for late-arriving rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("silver", "current_prices")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(table.read()) if table.exists() else batch
        table.replace(prices.latest_prices(candidates), batch_id)

    staged = staging.stage_prices(
        Feeds(spark, data_dir).stream("prices_raw", pace.files_per_batch)
    )
    run_stream(
        staged.writeStream.foreachBatch(upsert_batch), warehouse, "current_prices", pace
    )
    return table.read()


def _make_restatement_sink(
    daily_table: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` sink that recomputes ``target`` for the dates in a batch of staged prices.

    Reports don't store price timestamps, so merging into them directly could overwrite a newer
    observation with an older one. They are rebuilt from the latest daily records in ``daily_table``.
    """

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return prices.latest_daily_records(existing.unionByName(incoming))

    def restate_partitions(batch: DataFrame, batch_id: int) -> None:
        affected_dates = merge_partitions(
            daily_table, prices.latest_daily_records(batch), merge_latest, batch_id
        )
        target.replace_partitions(transform(daily_table.read(affected_dates)), batch_id)

    return restate_partitions


def stream_daily_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert prices into the fact table, ignoring those loaded after their lookback window.

    Each batch is merged with the existing rows, regardless of which job wrote them. No rows are deleted.
    """
    mart = Mart.over(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    station_codes = materialize_if_large(listed_codes(mart.stations))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        on_time = staging.valid_prices(staging.stage_prices(batch)).where(
            staging.is_within_lookback(lookback_days)
        )
        incoming = star.build_fact_rows(
            prices.listed_daily_records(on_time, station_codes)
        )
        merge_partitions(
            warehouse.fact, incoming, star.upsert_facts, batch_id, by_date=True
        )

    raw_prices = mart.feeds.stream("prices_raw", pace.files_per_batch)
    run_stream(
        raw_prices.writeStream.foreachBatch(upsert_batch), warehouse, "daily_fact", pace
    )
    return warehouse.fact.read()


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the daily summary by brand and fuel. Superseded prices are removed from the aggregates."""
    mart = Mart.over(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    summary_table = warehouse.table("gold", "live_daily_price_summary")
    stations = materialize_if_large(star.with_short_station_key(mart.weighted_stations))
    station_codes = materialize_if_large(listed_codes(mart.stations))

    def summarize(daily_prices: DataFrame) -> DataFrame:
        # The distinct station count holds all of a task's rows in memory, so size partitions by row count.
        num_partitions = max(
            daily_prices.count() // SUMMARY_ROWS_PER_TASK + 1,
            spark.sparkContext.defaultParallelism,
        )
        fact = star.with_short_station_key(
            star.build_fact_rows(daily_prices, station_codes)
        )
        partitioned_fact = fact.drop("station_code").repartition(
            num_partitions, "station_key"
        )
        return reports.daily_price_summary(
            partitioned_fact, mart.dim_fuel_type, stations, dealt=True
        )

    sink = _make_restatement_sink(
        warehouse.table("silver", "all_daily_winners"), summary_table, summarize
    )
    staged = staging.stage_prices(mart.feeds.stream("prices_raw", pace.files_per_batch))
    run_stream(staged.writeStream.foreachBatch(sink), warehouse, "daily_summary", pace)
    return summary_table.read()


def stream_station_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the SCD Type 2 station history. Station list loads must arrive complete and in order."""
    warehouse = Warehouse(spark, warehouse_dir)
    loads = Feeds(spark, data_dir).stream("station_loads", pace.files_per_batch)
    writer = staging.stage_stations(loads).writeStream.foreachBatch(
        lambda batch, _: update_station_history(warehouse.station_history, batch)
    )
    run_stream(writer, warehouse, "station_snapshot", pace)
    return warehouse.station_history.read()
