"""Incremental updates of the price fact table, the station history and consumer cursors."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import (
    LOOKBACK_DAYS,
    lookback_start,
    timestamp_ntz_literal,
)
from pricemart.functions.keys import key_text
from pricemart.functions.money import cents_to_dollars
from pricemart.models import staging, star
from pricemart.models.mart import Mart
from pricemart.models.prices import (
    ORIGIN,
    RECENCY,
    SERIES,
    Floods,
    latest_daily_records,
)
from pricemart.models.stations import listed_codes, station_history, versions_changed_at
from pricemart.operators.evaluation import run_concurrently, is_small, materialize
from pricemart.operators.joins import bucket_counts, hot_key_predicate, lookup_join
from pricemart.operators.merge import merge_partitions, upsert
from pricemart.sources.feeds import Feeds
from pricemart.sources.tables import Table
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "backfill_late_prices",
    "prices_since",
    "refresh_fact",
    "snapshot_station_list",
    "station_snapshot",
    "update_fact",
]


def merge_fact(
    table: Table,
    fact: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> Table:
    """Merge newly computed rows into the fact table.

    An initial load or full refresh writes all rows. Otherwise only dates from ``lookback_days`` before
    ``run_date`` onward are upserted on ``price_key``; nothing is deleted and older dates are not read.
    """
    if full_refresh or not table.exists():
        return table.replace(fact)
    recent_facts = fact.where(
        f"price_date >= DATE'{lookback_start(run_date, lookback_days)}'"
    )
    upsert(table, recent_facts, ["price_key"])
    return table


def classify_refresh_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the refreshed fact rows, each labeled ``added``, ``repriced`` or ``unchanged``.

    Both inputs need the ``ORIGIN`` column. Joining on the natural key avoids shuffling the ``price_key`` hash.
    """

    def select_key_and_price(fact: DataFrame) -> DataFrame:
        return fact.select(
            "station_code", f"{ORIGIN}.fuel_type", "price_date", "price_per_litre_aud"
        )

    series_key = key_text(*SERIES)
    join_keys = ["series", "price_date"]
    previous_prices = (
        select_key_and_price(before_df)
        .select(series_key.alias("series"), "price_date", "price_per_litre_aud")
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(F.expr("collect_set(price_per_litre_aud) AS known"))
    )
    refreshed = select_key_and_price(after_df).withColumn("series", series_key)
    effect_expr = """CASE WHEN known IS NULL THEN 'added'
                     WHEN array_contains(known, price_per_litre_aud) THEN 'unchanged'
                     ELSE 'repriced' END AS refresh_effect"""
    return star.fct_fuel_price(
        refreshed.join(previous_prices, join_keys, "left").selectExpr("*", effect_expr),
        "refresh_effect",
    )


def count_restatement_changes(
    existing_facts: DataFrame, incoming_facts: DataFrame
) -> DataFrame:
    """Count the rows that the incoming facts would add or reprice on each affected date.

    Both inputs need the ``ORIGIN`` column: unlike the fact key, it distinguishes null from empty fuel codes.
    Only station codes and origin fields are shuffled; dates and dollar prices are derived from them.
    """

    def select_origin_fields(fact: DataFrame, is_new: bool) -> DataFrame:
        return fact.select("station_code", f"{ORIGIN}.*", F.lit(is_new).alias("is_new"))

    is_new = F.col("is_new")
    recency = F.struct(*RECENCY)
    old, new = F.col("old"), F.col("new")
    is_repriced = (new > old) & (
        cents_to_dollars(new["price"]) != cents_to_dollars(old["price"])
    )
    return (
        select_origin_fields(existing_facts, False)
        .unionByName(select_origin_fields(incoming_facts, True))
        .repartition("station_code")
        .groupBy(*SERIES, F.to_date("last_updated").alias("price_date"))
        .agg(
            F.max(F.when(~is_new, recency)).alias("old"),
            F.max(F.when(is_new, recency)).alias("new"),
        )
        .groupBy("price_date")
        .agg(
            F.expr("count_if(old IS NULL) AS rows_added"),
            F.count_if(is_repriced).alias("rows_repriced"),
        )
        .where("rows_added + rows_repriced > 0")
    )


def update_fact_incrementally(
    mart: Mart,
    warehouse: Warehouse,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> Table:
    """Run ``merge_fact`` for a feed, processing only its new loads instead of its full history.

    Each run saves the latest daily records from the lookback start onward to a state table, including
    future dates and unlisted stations, along with the load range they cover. The next run resumes from
    that state if the raw table has only been appended to, so loads must land in chronological order.
    Replacing the raw table or extending the lookback triggers a full scan.

    A full load also saves all latest daily records of skewed stations. The fact reads them from the
    state table, which avoids a separate scan for those stations.
    """
    raw_prices = mart.feeds.read("prices_raw")
    state_table = warehouse.table("silver", "open_daily_winners")
    is_full_load, hot_key_filter = full_refresh or not warehouse.fact.exists(), None
    if is_full_load and not is_small(raw_prices):
        first_load, last_load, hot_key_filter = _load_range_and_hot_keys(mart.prices)
    else:
        first_load, last_load = raw_prices.agg(
            F.min("loaded_at"), F.max("loaded_at")
        ).first()
    run_date = run_date or (last_load or datetime.now()).date()
    start_date = F.expr(f"DATE'{lookback_start(run_date, lookback_days)}'")
    state_metadata = {
        "open_since": start_date,
        "first_load": timestamp_ntz_literal(first_load),
        "last_load": timestamp_ntz_literal(last_load),
    }
    is_in_window = F.col("price_date") >= start_date

    def save_state(latest_records: DataFrame) -> Table:
        state_filter = (
            is_in_window if hot_key_filter is None else is_in_window | hot_key_filter
        )
        return state_table.replace(
            latest_records.where(state_filter).withColumns(state_metadata)
        )

    def merge(fact: DataFrame) -> Table:
        return merge_fact(warehouse.fact, fact, run_date, lookback_days, full_refresh)

    if hot_key_filter is not None:
        hot_key_records = (
            save_state(latest_daily_records(mart.prices)).read().where(hot_key_filter)
        )
        return merge(
            Mart(mart.feeds, floods=Floods(hot_key_filter, hot_key_records)).traced_fact
        )
    if is_full_load:
        # Rescan the feed for the lookback window to avoid persisting the latest records for every date.
        fact = Mart(mart.feeds, floods=Floods()).traced_fact
        steps = partial(merge, fact), partial(
            save_state, latest_daily_records(mart.prices)
        )
        return run_concurrently(warehouse.spark, *steps)[0]
    latest_records = save_state(
        latest_daily_records(
            _candidate_prices(mart, state_table, start_date, first_load)
        )
    ).read()
    return merge(star.build_fact_rows(latest_records, listed_codes(mart.stations)))


def _load_range_and_hot_keys(
    prices: DataFrame,
) -> tuple[datetime | None, datetime | None, Column | None]:
    """Compute the first and last load times and a predicate for skewed stations, if any, in one scan."""
    min_loaded_at = F.expr("min(loaded_at) AS first_load")
    max_loaded_at = F.expr("max(loaded_at) AS last_load")
    # With one row per bucket, the counts are small enough to aggregate without another shuffle.
    counts = materialize(
        bucket_counts(prices, "station_code", min_loaded_at, max_loaded_at)
    ).coalesce(1)
    first_load, last_load = counts.agg(F.min("first_load"), F.max("last_load")).first()
    return first_load, last_load, hot_key_predicate(prices, "station_code", counts)


def _candidate_prices(
    mart: Mart, state_table: Table, start_date: Column, first_load: datetime | None
) -> DataFrame:
    """Return valid staged prices from ``start_date`` onward, using saved state plus newer loads if possible."""
    prices = mart.prices
    if state_table.exists():
        is_same_source = F.col("first_load") == timestamp_ntz_literal(first_load)
        state_df = state_table.read().where(
            is_same_source & (F.col("open_since") <= start_date)
        )
        if watermark := state_df.select("last_load").first():
            new_prices = prices.where(
                F.col("loaded_at") >= timestamp_ntz_literal(watermark.last_load)
            )
            prices = new_prices.unionByName(state_df.select(*prices.columns))
    return staging.valid_prices(prices).where(F.to_date("last_updated") >= start_date)


def update_station_history(table: Table, loads: DataFrame) -> Table:
    """Apply staged station loads to the history table, creating it if it does not exist."""
    return table.replace(
        station_history(loads, table.read() if table.exists() else None)
    )


def merge_station_load(
    table: Table, stations: DataFrame, snapshot_time: datetime | None
) -> DataFrame:
    """Merge a staged station list as of ``snapshot_time``, and return the versions opened or closed then."""
    history = update_station_history(
        table, stations.withColumn("loaded_at", timestamp_ntz_literal(snapshot_time))
    ).read()
    return versions_changed_at(history, timestamp_ntz_literal(snapshot_time))


def update_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge prices in the lookback window into the fact table, and return it.

    The raw price table may hold the full history or only the latest extract. The run date defaults to
    the date of its latest load.
    """
    mart = Mart.over(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return update_fact_incrementally(
        mart, warehouse, run_date, lookback_days, full_refresh
    ).read()


def refresh_fact(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Fully refresh an existing fact table, and flag the rows that the lookback window had missed."""
    table = Warehouse(spark, warehouse_dir).fact
    before_df = table.read(bookkeeping=True)
    update_fact(spark, data_dir, warehouse_dir, full_refresh=True)
    return classify_refresh_changes(before_df, table.read(bookkeeping=True))


def backfill_late_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill an existing fact table with prices that missed the lookback window, without a full refresh.

    Selects the late-arriving prices in one scan and compares their latest daily records with the stored
    rows. Only dates that differ are rewritten. Returns the change counts for each of those dates.
    """
    mart = Mart.over(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).fact
    late_prices = staging.valid_prices(mart.prices).where(
        ~staging.is_within_lookback(lookback_days)
    )
    late_facts = star.build_fact_rows(
        latest_daily_records(late_prices), listed_codes(mart.stations)
    )
    incoming_facts = star.rebuild_from_origin(
        materialize(late_facts.select("station_code", "price_date", ORIGIN))
    )
    existing_facts = table.read(table.partitions_of(incoming_facts), bookkeeping=True)
    changes = materialize(count_restatement_changes(existing_facts, incoming_facts))
    corrections = lookup_join(incoming_facts, changes, ["price_date"], "left_semi")
    restated_facts = table.read(
        merge_partitions(table, corrections, star.upsert_facts, by_date=True)
    )
    return changes.join(
        restated_facts.groupBy("price_date").agg(F.expr("count(*) AS rows_after")),
        "price_date",
    )


def station_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of station names, brands, addresses and coordinates."""
    table = Warehouse(spark, warehouse_dir).station_history
    return update_station_history(
        table, Mart.over(spark, data_dir).station_loads
    ).read()


def snapshot_station_list(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    snapshot_time: datetime | None = None,
) -> DataFrame:
    """Merge the current station list into the history, and return the versions closed and opened."""
    mart = Mart.over(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).station_history
    return merge_station_load(
        table, mart.stations, snapshot_time or mart.feeds.newest_load("stations_raw")
    )


def prices_since(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    consumer: str = "default",
) -> DataFrame:
    """Return the staged price rows loaded since a consumer's last call, and advance its cursor.

    A new consumer starts 24 hours before the latest load. The cursor advances only after the rows are
    persisted, so an interrupted call loses no data.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    cursor_table, outbox = (
        warehouse.table(f"consumers/{consumer}", name) for name in ("cursor", "prices")
    )

    def save_cursor(timestamp: datetime) -> None:
        cursor_table.replace(
            spark.range(1, numPartitions=1).select(
                timestamp_ntz_literal(timestamp).alias("loaded_at")
            )
        )

    last_load = feeds.newest_load("prices_raw")
    if not cursor_table.exists():
        save_cursor(
            last_load - timedelta(hours=24) if last_load else datetime(1970, 1, 1)
        )
    cursor = cursor_table.read().first().loaded_at

    loaded_at = F.col("loaded_at")
    new_prices = feeds.read("prices_raw").where(
        (loaded_at > timestamp_ntz_literal(cursor))
        & (loaded_at <= timestamp_ntz_literal(last_load))
    )
    outbox.replace(
        staging.stage_prices(new_prices).withColumn(
            "next_cursor", timestamp_ntz_literal(last_load)
        )
    )
    if last_load and last_load > cursor:
        save_cursor(last_load)
    return outbox.read()
