"""Shared streaming utilities: triggers, state store settings and watermarking."""

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pricemart.functions.dates import LOOKBACK_DAYS, as_utc_timestamp
from pricemart.models.staging import coded_prices, is_within_lookback
from pricemart.sources.warehouse import Warehouse

# Add a day because a price is on time if loaded before the end of the last day of its lookback window.
_WATERMARK_DELAY = f"{LOOKBACK_DAYS + 1} days"

# State grows with the number of stations, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_WATERMARK_POLICY_CONF = "spark.sql.streaming.multipleWatermarkPolicy"
_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available files in one batch and stops.

    With a ``poll_interval`` such as ``"5 minutes"``, it runs on a processing-time trigger until stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def run_stream(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, config: TriggerConfig
) -> None:
    """Run a streaming query from its warehouse checkpoint until it terminates, propagating any failure."""
    trigger = (
        {"processingTime": config.poll_interval}
        if config.poll_interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    # A query copies the session config when it starts, so the defaults can be unset immediately afterwards.
    conf = warehouse.spark.conf
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_STORE_DEFAULTS[key])
            query = writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)
    query.awaitTermination()


def filter_on_time_updates(prices: DataFrame) -> DataFrame:
    """Filter a staged price stream to valid, on-time rows and add a watermark on ``updated_at``.

    Loads must arrive in time order, and any query using these rows must end with ``cap_watermark_at_load_time``.
    """
    return (
        coded_prices(prices)
        .where(is_within_lookback())
        .withColumn("updated_at", as_utc_timestamp("last_updated"))
        .withWatermark("updated_at", _WATERMARK_DELAY)
    )


def cap_watermark_at_load_time(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the rows of ``df`` unchanged, with a watermark that never passes the load time of ``prices``.

    A single station with future-dated timestamps would otherwise advance the watermark and make Spark
    drop other stations' prices as late. The global watermark is the minimum of a query's watermarks,
    so an empty branch watermarked on load time caps it.
    """
    if prices.sparkSession.conf.get(_WATERMARK_POLICY_CONF) != "min":
        raise ValueError(
            f"{_WATERMARK_POLICY_CONF} must be 'min', or timely prices would be dropped"
        )
    load_times = prices.select(as_utc_timestamp("loaded_at").alias("_load_time"))
    watermark_branch = load_times.withWatermark("_load_time", _WATERMARK_DELAY).where(
        "_load_time IS NULL"
    )
    return df.unionByName(watermark_branch.drop("_load_time"), allowMissingColumns=True)
