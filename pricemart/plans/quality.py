"""Jobs that run data quality checks and audit the rows that the models drop."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricemart.analytics import feed_health
from pricemart.models import quality, reports, staging, star
from pricemart.models.mart import Mart
from pricemart.models.prices import DAILY_GRAIN
from pricemart.operators.checks import count_failures
from pricemart.operators.evaluation import run_concurrently, materialize
from pricemart.plans.extract import decode_price_responses
from pricemart.sources import payloads
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "brand_fuzzy_match",
    "change_feed_gaps",
    "check_not_null",
    "check_stored_fact",
    "check_unique",
    "coordinate_repair",
    "late_arrival_profile",
    "load_reconciliation",
    "load_volume_alerts",
    "orphan_code_repair",
    "rejected_prices",
    "run_checks",
    "station_freshness",
    "unmapped_fuel_codes",
]


def _star_relations(
    mart: Mart, compute_fact: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Return the star schema and upstream relations by name, materializing those shared by many checks."""

    def build_facts() -> tuple[DataFrame, DataFrame]:
        fact = compute_fact()
        return fact, materialize(star.filter_latest_date(fact))

    def build_stations() -> tuple[DataFrame, DataFrame]:
        station_entities = materialize(mart.entities)
        return station_entities, materialize(
            star.dim_station(mart.stations, station_entities)
        )

    (all_facts, latest_facts), (entities, dim_station) = run_concurrently(
        mart.feeds.spark, build_facts, build_stations
    )
    return {
        "fuel_types": mart.feeds.read("fuel_types"),
        "brand_entities": mart.feeds.read("brand_entities"),
        "stage_stations": mart.stations,
        "stage_prices": mart.prices,
        "station_entity": entities,
        "dim_date": star.dim_date(all_facts),
        "dim_fuel_type": mart.dim_fuel_type,
        "dim_station": dim_station,
        "fct_fuel_price": all_facts,
        "latest_facts": latest_facts,
        "station_coverage": reports.station_coverage(
            latest_facts, mart.dim_fuel_type, dim_station
        ),
    }


def run_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared checks on relations computed from the feeds, publishing only the check results."""
    mart = Mart.over(spark, data_dir)
    relations = _star_relations(
        mart, lambda: materialize(mart.fact.drop("price_key", "station_code"))
    )
    fact, fuels, stations = map(
        relations.get, ("fct_fuel_price", "dim_fuel_type", "dim_station")
    )
    relations |= {
        "daily_price_summary": reports.daily_price_summary(fact, fuels, stations),
        "price_movement": reports.price_movement(fact, fuels),
        "cheapest_station": reports.cheapest_station(
            relations["latest_facts"], fuels, stations
        ),
    }
    results = count_failures(spark, relations, quality.CHECKS)
    return Warehouse(spark, warehouse_dir).publish("audit", "check_results", results)


def check_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the staged price rows with a null station, fuel, price or parsed timestamp."""
    staged = staging.stage_prices(Feeds(spark, data_dir).read("prices_raw"))
    failures = quality.failing_not_null("stage_prices", staged)
    return Warehouse(spark, warehouse_dir).publish("audit", "null_prices", failures)


def check_unique(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the duplicate values found by the uniqueness checks, including the check on the fact key."""
    mart = Mart.over(spark, data_dir)
    daily = materialize(mart.daily.select(*DAILY_GRAIN, "price_per_litre_aud"))
    relations = _star_relations(mart, lambda: star.fct_fuel_price(daily))
    duplicates = quality.failing_unique(
        relations, [*quality.CHECKS, quality.FACT_KEY_CHECK]
    )
    return Warehouse(spark, warehouse_dir).publish(
        "audit", "repeated_values", duplicates
    )


def store_orphan_facts(mart: Mart, warehouse: Warehouse) -> DataFrame:
    """Write the stored fact rows that have no matching dimension row in ``mart`` to the audit layer."""
    dimensions = {
        "dim_date": star.dim_date(mart.priced_dates),
        "dim_fuel_type": mart.dim_fuel_type,
        "dim_station": mart.dim_station,
    }
    orphans = quality.failing_relationships(warehouse.fact.read(), dimensions)
    return warehouse.publish("audit", "orphan_facts", orphans)


def check_stored_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Write the existing fact rows whose station, fuel or date is no longer in the feeds."""
    return store_orphan_facts(
        Mart.over(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def rejected_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw price rows that the daily model silently drops, with a rejection reason."""
    mart = Mart.over(spark, data_dir)
    rejected = feed_health.rejected_prices(mart.feeds.read("prices_raw"), mart.stations)
    return Warehouse(spark, warehouse_dir).publish(
        "quarantine", "rejected_prices", rejected
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw price row counts by load date: invalid, orphaned, superseded or kept."""
    mart = Mart.over(spark, data_dir)
    return feed_health.load_reconciliation(mart.prices, mart.stations)


def load_volume_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag the hours in which the price feed's volume was zero, or unusually low or high.

    Pass the current time as ``as_of`` to detect an ongoing outage; it defaults to the latest load time.
    """
    return feed_health.load_volume_alerts(
        Feeds(spark, data_dir).read("prices_raw"), as_of
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late each brand's prices arrive, to help size the lookback window."""
    mart = Mart.over(spark, data_dir)
    return feed_health.late_arrival_profile(mart.observations, mart.directory)


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that appear in full snapshots but are missing from the change feed."""
    records = payloads.flatten(
        decode_price_responses(Feeds(spark, data_dir), "prices", "prices_new")
    )
    return feed_health.change_feed_gaps(
        staging.stage_prices(staging.as_raw_prices(records), "endpoint")
    )


def unmapped_fuel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped fuel codes in the price feed or reference data, which reports would drop."""
    feeds = Feeds(spark, data_dir)
    fuel_type_payloads = payloads.decode(
        feeds.read_spread("reference_payloads"), payloads.FUEL_TYPES
    )
    return feed_health.unmapped_fuel_codes(
        staging.stage_prices(feeds.read("prices_raw")),
        payloads.flatten(fuel_type_payloads),
        feeds.read("fuel_types"),
    )


def orphan_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station codes formatted differently in the two feeds and suggest the station list's code."""
    mart = Mart.over(spark, data_dir)
    staged = staging.stage_prices(mart.feeds.read("prices_raw"))
    return feed_health.orphan_code_repair(staged, mart.stations)


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations that nearby searches miss because of invalid coordinates, and suggest corrections."""
    return feed_health.coordinate_repair(Feeds(spark, data_dir).read("stations_raw"))


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which listed stations have stopped reporting prices, or never started."""
    mart = Mart.over(spark, data_dir)
    return feed_health.station_freshness(
        mart.directory, mart.current, mart.feeds.today()
    )


def brand_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a legal entity for misspelled brands that have no exact match."""
    mart = Mart.over(spark, data_dir)
    return feed_health.brand_fuzzy_match(
        mart.directory, mart.feeds.read("brand_entities")
    )
