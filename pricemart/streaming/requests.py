"""Streaming jobs that process motorists' requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import as_utc_timestamp, epoch_seconds
from pricemart.models.lookups import cheapest_nearby, index_offers
from pricemart.models.mart import Mart
from pricemart.models.prices import SERIES
from pricemart.models.staging import stage_prices
from pricemart.operators.evaluation import cached
from pricemart.operators.joins import join_group_aggregates, salted_join
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse
from pricemart.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    cap_watermark_at_load_time,
    run_stream,
    filter_on_time_updates,
)

__all__ = ["stream_nearby_cheapest", "stream_quote_updates"]

_QUOTE_WINDOW_SECONDS = 3600
_REQUEST_COLUMNS = ("request_id", "station_code", "requested_at")
_UPDATE_COLUMNS = (*SERIES, "last_updated", "price")


def stream_nearby_cheapest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Answer each nearby request once with the cheapest station within its search radius.

    Uses a snapshot of prices and stations taken when the stream starts.
    """
    mart = Mart.over(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    results_table = warehouse.table("gold", "nearby_cheapest")
    offers = index_offers(mart.offers)
    writer = mart.feeds.stream(
        "nearby_requests", pace.files_per_batch
    ).writeStream.foreachBatch(
        lambda batch, batch_id: results_table.append(
            cheapest_nearby(batch, offers), batch_id
        )
    )
    run_stream(writer, warehouse, "nearby_cheapest", pace)
    return results_table.read()


def _union_quote_events(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Union deduplicated requests and updates, with epoch event time in ``second``. Only updates have a price."""
    request_events = (
        requests.withColumns(
            {
                "station_code": F.trim("stationcode"),
                "asked_at": as_utc_timestamp("requested_at"),
            }
        )
        .withWatermark("asked_at", f"{_QUOTE_WINDOW_SECONDS} seconds")
        .dropDuplicates([*_REQUEST_COLUMNS, "asked_at"])
        .select(*_REQUEST_COLUMNS, epoch_seconds("requested_at").alias("second"))
    )
    update_events = updates.select(
        *_UPDATE_COLUMNS, F.unix_seconds("updated_at").alias("second")
    )
    return request_events.unionByName(update_events, allowMissingColumns=True)


def _match_updates_to_requests(events: DataFrame, batch_id: int) -> DataFrame:
    """Return distinct request-update pairs from ``_union_quote_events`` with at least one side in this batch.

    Only events near the batch's time range are read, and updates are prefiltered to the stations and hours
    that requests cover. The join is salted to spread a hot station's requests across tasks.
    """
    is_new = F.col("batch_id") == batch_id
    event_time = F.col("second")
    start, end = events.where(is_new).agg(F.min(event_time), F.max(event_time)).first()
    in_range = events.where(
        event_time.between(
            (start or 0) - _QUOTE_WINDOW_SECONDS, (end or 0) + _QUOTE_WINDOW_SECONDS
        )
    )
    hour = F.floor(event_time / _QUOTE_WINDOW_SECONDS)
    join_keys = ["station_code", "hour"]
    requests = (
        in_range.where("price IS NULL")
        .groupBy(*_REQUEST_COLUMNS, event_time)
        .agg(F.bool_or(is_new).alias("new_request"))
        .withColumn("hour", F.explode(F.array(hour, hour + 1)))
        .withColumnRenamed("second", "asked")
    )
    updates = in_range.where("price IS NOT NULL").select(
        *_UPDATE_COLUMNS, event_time, "batch_id", hour.alias("hour")
    )
    candidate_updates = (
        join_group_aggregates(
            updates, requests.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*_UPDATE_COLUMNS, event_time, "hour")
        .agg(F.bool_or(is_new).alias("new_update"))
    )
    return (
        salted_join(requests, candidate_updates, join_keys, fans_out=True)
        .where(
            f"(new_request OR new_update) AND second > asked AND second <= asked + {_QUOTE_WINDOW_SECONDS}"
        )
        .select(*_REQUEST_COLUMNS, "fuel_type", "last_updated", "price")
    )


def stream_quote_updates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Match each station request to that station's price updates in the following hour.

    Either stream may run ahead of the other, so both are buffered in a table, where a price takes a few
    bytes; a stream-stream join would put every price of a batch into the state store. Redelivered rows
    match again, so matches are deduplicated against those already stored for the same request dates.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    target = warehouse.table("gold", "quote_updates")
    events_table = warehouse.table("streams", "quote_events")

    def append_new_matches(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must be consumed again for its state to advance. The duplicates add no matches.
        events = events_table.append(
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        ).read()
        pairs = _match_updates_to_requests(events, batch_id)
        with cached(
            pairs.withColumn("request_date", F.to_date("requested_at"))
        ) as matches:
            if target.exists():
                existing_matches = target.read(target.partitions_of(matches))
                matches = matches.join(existing_matches, matches.columns, "left_anti")
            target.append(matches, batch_id)

    requests = feeds.stream("station_requests", pace.files_per_batch)
    staged = stage_prices(feeds.stream("prices_raw", pace.files_per_batch))
    event_stream = cap_watermark_at_load_time(
        _union_quote_events(requests, filter_on_time_updates(staged)), staged
    )
    run_stream(
        event_stream.writeStream.foreachBatch(append_new_matches),
        warehouse,
        "quote_updates",
        pace,
    )
    return target.read().drop("request_date")
