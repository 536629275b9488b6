"""Input DataFrames for jobs, derived from the raw feeds."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.parsing import date_prefilter
from pricemart.models import prices, staging, star, stations
from pricemart.sources.feeds import Feeds
from pricemart.sources.warehouse import Warehouse


class Mart:
    """Lazy DataFrames over a set of feeds. Spark computes only those that a job uses.

    Tables that exist in the ``built`` warehouse are read from it, which avoids scanning the raw feed.
    Pass precomputed skew information as ``floods`` to skip skew detection in ``traced_fact``.
    """

    def __init__(
        self,
        feeds: Feeds,
        built: Warehouse | None = None,
        floods: prices.Floods | None = None,
    ):
        self.feeds = feeds
        self.built = built
        self.floods = floods

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> "Mart":
        """Create a mart from the raw tables in ``data_dir`` and, optionally, an existing warehouse."""
        return cls(
            Feeds(spark, data_dir),
            Warehouse(spark, warehouse_dir) if warehouse_dir else None,
        )

    def _stored(self, layer: str, table_name: str) -> DataFrame | None:
        table = self.built and self.built.table(layer, table_name)
        return table.read() if table and table.exists() else None

    @cached_property
    def prices(self) -> DataFrame:
        """The staged price feed."""
        return staging.stage_prices(self.feeds.read_spread("prices_raw"))

    @cached_property
    def stations(self) -> DataFrame:
        """The staged current station list."""
        return staging.stage_stations(self.feeds.read("stations_raw"))

    @cached_property
    def station_loads(self) -> DataFrame:
        """All staged loads of the station list."""
        return staging.stage_stations(self.feeds.read("station_loads"))

    @cached_property
    def history(self) -> DataFrame:
        """The SCD Type 2 station history across all loads.

        A stored snapshot may start after the first load or have gaps, so it never replaces the available
        loads. It adds the versions from before and after them.
        """
        stored_df = self._stored("silver", "station_snapshot")
        if not stored_df:
            return stations.station_history(self.station_loads)
        if not self.feeds.has("station_loads"):
            return stored_df
        stored_versions = stored_df.withColumnRenamed("valid_from", "loaded_at")
        return stations.station_history(
            self.station_loads.unionByName(stored_versions, allowMissingColumns=True)
        )

    @cached_property
    def directory(self) -> DataFrame:
        """One row per listed station, with its location."""
        return stations.station_directory(self.stations)

    @cached_property
    def entities(self) -> DataFrame:
        """Stations with the legal entity of their brand."""
        return stations.station_entity(self.stations, self.feeds.read("brand_entities"))

    @cached_property
    def observations(self) -> DataFrame:
        """One price per station, fuel type and timestamp."""
        return self._stored(
            "silver", "price_observations"
        ) or prices.price_observations(self.prices)

    @cached_property
    def current(self) -> DataFrame:
        """The latest price per station and fuel type."""
        return prices.current_prices(self.prices)

    @cached_property
    def offers(self) -> DataFrame:
        """The current prices of listed stations, joined to the station directory."""
        return self.current.join(self.directory, "station_code")

    @cached_property
    def daily(self) -> DataFrame:
        """The latest valid price per listed station, fuel type and day."""
        return self._stored("silver", "daily_prices") or prices.daily_prices(
            self.prices, self.stations
        )

    @cached_property
    def priced_dates(self) -> DataFrame:
        """The distinct dates of the daily prices."""
        if stored_df := self._stored("silver", "daily_prices"):
            return stored_df.select("price_date").distinct()
        return prices.priced_dates(self.prices, stations.listed_codes(self.stations))

    @cached_property
    def market_prices(self) -> DataFrame:
        """The daily prices with a non-empty fuel type, joined to the station directory."""
        columns = (*prices.DAILY_GRAIN, "price", "price_per_litre_aud")
        if stored_df := self._stored("silver", "daily_prices"):
            return (
                stored_df.where("fuel_type != ''")
                .select(*columns)
                .join(self.directory, "station_code")
            )
        daily_records = prices.listed_daily_records(
            self.prices.where("fuel_type != ''"), self.directory
        )
        return prices.with_dollar_price(daily_records).select(
            *columns, *self.directory.drop("station_code").columns
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The price fact table."""
        return self._stored("gold", "fct_fuel_price") or star.fct_fuel_price(self.daily)

    @cached_property
    def traced_fact(self) -> DataFrame:
        """The fact table built from the raw feed in its storage schema, including each price's provenance."""
        codes = stations.listed_codes(self.stations)
        return star.build_fact_rows(
            prices.listed_daily_records(self.prices, codes, self.floods)
        )

    @cached_property
    def latest_fact(self) -> DataFrame:
        """The fact rows for the latest date. When reading the raw feed, only that day's prices are shuffled."""
        if stored_df := self._stored("gold", "fct_fuel_price"):
            return star.filter_latest_date(stored_df)
        codes = stations.listed_codes(self.stations)
        price_date = F.to_date("last_updated")
        max_dates = (
            staging.valid_prices(self.prices)
            .groupBy("station_code")
            .agg(F.max(price_date).alias("day"))
        )
        latest_date = (
            max_dates.join(codes, "station_code").agg(F.max("day")).first()[0]
            or date.max
        )
        candidates = staging.stage_prices(
            self.feeds.read("prices_raw").where(
                date_prefilter("lastupdated", latest_date)
            )
        )
        daily_records = prices.latest_daily_records(
            candidates.where(f"to_date(last_updated) = DATE'{latest_date}'")
        )
        return star.build_fact_rows(daily_records, codes).drop(prices.ORIGIN)

    @cached_property
    def dim_fuel_type(self) -> DataFrame:
        """The fuel type dimension."""
        return self._stored("gold", "dim_fuel_type") or star.dim_fuel_type(
            self.feeds.read("fuel_types")
        )

    @cached_property
    def dim_station(self) -> DataFrame:
        """The station dimension."""
        return self._stored("gold", "dim_station") or star.dim_station(
            self.stations, self.entities
        )

    @cached_property
    def weighted_stations(self) -> DataFrame:
        """The station dimension, or a compact weighted form that gives the same aggregate results."""
        return self._stored("gold", "dim_station") or star.station_weights(
            self.stations, self.entities
        )
