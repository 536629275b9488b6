"""End-to-end warehouse builds, from raw feeds to reports and data quality results.

Each relation is persisted before downstream relations read it. Writes are atomic and idempotent,
so an interrupted build can be completed by rerunning it.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import LOOKBACK_DAYS
from pricemart.models import prices, reports, staging, star, stations
from pricemart.models.quality import checks_on
from pricemart.operators.checks import NOT_NULL, Check, count_failures
from pricemart.operators.evaluation import (
    run_concurrently,
    is_small,
    literal_dataframe,
    materialize,
    union_all,
)
from pricemart.operators.joins import bucket_counts
from pricemart.operators.merge import filter_not_loaded
from pricemart.plans.extract import decode_price_responses, decode_station_responses
from pricemart.plans.incremental import update_station_history, merge_fact
from pricemart.plans.load import read_validated_lookups, load_extracts, lookup_csv_paths
from pricemart.sources import payloads
from pricemart.sources.csv_files import read_extract_files
from pricemart.sources.feeds import Feeds
from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "append_and_build",
    "build_all",
    "build_from_csv_files",
    "build_gated",
    "extracts_to_reports",
    "payloads_to_reports",
]


@dataclass(frozen=True)
class Relation:
    """A warehouse relation: ``derive(*inputs)``, materialized as a table, view, fact or history."""

    layer: str
    name: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    kept_as: str = "table"


def _identity(lookup: DataFrame) -> DataFrame:
    return lookup


_FACT_AND_FUELS = ("fct_fuel_price", "dim_fuel_type")
_STAR_SCHEMA_TABLES = (*_FACT_AND_FUELS, "dim_station", "dim_date")

# Relations in a stage depend only on earlier stages and raw tables, so they are built concurrently.
STAGES = (
    (
        Relation("bronze", "fuel_types", _identity, ("fuel_types",)),
        Relation("bronze", "brand_entities", _identity, ("brand_entities",)),
        Relation(
            "bronze",
            "stage_stations",
            staging.stage_stations,
            ("stations_raw",),
            "view",
        ),
        Relation(
            "bronze", "stage_prices", staging.stage_prices, ("prices_raw",), "view"
        ),
    ),
    (
        Relation(
            "silver",
            "daily_prices",
            prices.daily_prices_with_load_time,
            ("stage_prices", "stage_stations"),
        ),
        Relation(
            "silver",
            "station_entity",
            stations.station_entity,
            ("stage_stations", "brand_entities"),
        ),
        Relation(
            "silver",
            "station_snapshot",
            stations.with_latest_load_time,
            ("stage_stations",),
            "history",
        ),
        Relation("gold", "dim_fuel_type", star.dim_fuel_type, ("fuel_types",)),
    ),
    (
        Relation("gold", "dim_date", star.dim_date, ("daily_prices",)),
        Relation(
            "gold",
            "dim_station",
            star.dim_station,
            ("stage_stations", "station_entity"),
        ),
        Relation(
            "gold", "fct_fuel_price", star.fct_fuel_price, ("daily_prices",), "fact"
        ),
    ),
    (
        Relation(
            "gold",
            "daily_price_summary",
            reports.daily_price_summary,
            _STAR_SCHEMA_TABLES,
        ),
        Relation(
            "gold",
            "price_movement",
            reports.price_movement,
            (*_FACT_AND_FUELS, "dim_date"),
        ),
        Relation(
            "gold",
            "station_coverage",
            reports.station_coverage,
            (*_FACT_AND_FUELS, "dim_station"),
        ),
        Relation(
            "gold", "cheapest_station", reports.cheapest_station, _STAR_SCHEMA_TABLES
        ),
    ),
)
RELATIONS = {relation.name: relation for stage in STAGES for relation in stage}

_LATEST_DATE_REPORTS = ("station_coverage", "cheapest_station")
_FEED_NULL_CHECKS = [
    check for check in checks_on(["stage_prices"]) if check.check_type == NOT_NULL
]


def _failure_status(relation: Relation, failed_checks: int | None) -> str:
    if failed_checks is None:
        return "skipped"
    if failed_checks == 0:
        return "passed"
    return "warned" if relation.kept_as == "view" else "failed"


@dataclass
class Build:
    """A single run that updates a warehouse from a set of feeds."""

    feeds: Feeds
    warehouse: Warehouse
    run_date: date | None = None
    lookback_days: int = LOOKBACK_DAYS
    full_refresh: bool = False
    stored: dict[str, DataFrame] = field(default_factory=dict, init=False)
    runs_checks: bool = field(default=False, init=False)

    def store_all(self) -> dict[str, DataFrame]:
        """Persist every relation without running checks, and return the stored relations by name."""
        for stage in STAGES:
            self._store_stage(stage)
        return self.stored

    def run(self) -> DataFrame:
        """Persist every relation, run all checks, and return row and failed-check counts per relation."""
        self.runs_checks = True
        self.store_all()
        check_results = self.warehouse.publish(
            "audit", "check_results", self._check(self.stored)
        )
        layers = literal_dataframe(
            self.feeds.spark,
            [
                {"relation_name": relation.name, "layer": relation.layer}
                for relation in RELATIONS.values()
            ],
            "relation_name string, layer string",
        )
        return layers.join(self._tally(self.stored, check_results), "relation_name")

    def run_gated(self) -> DataFrame:
        """Validate each stage before building the next, skipping relations downstream of a failure.

        Failed checks on staging views reflect source data issues, so they only warn. The station history
        is not updated, because a version cannot be rolled back.
        """
        self.runs_checks = True
        outcomes, blocked = [], set()
        for stage in STAGES:
            candidates = [
                relation for relation in stage if relation.kept_as != "history"
            ]
            runnable = [
                relation
                for relation in candidates
                if blocked.isdisjoint(relation.inputs)
            ]
            self._store_stage(runnable)
            names = [relation.name for relation in runnable]
            metric_rows = (
                self._tally(names, self._check(names)).collect() if runnable else []
            )
            metrics_by_relation = {
                row.relation_name: row.asDict() for row in metric_rows
            }
            for relation in candidates:
                metrics = metrics_by_relation.get(
                    relation.name, {"relation_name": relation.name}
                )
                status = _failure_status(relation, metrics.get("failed_checks"))
                outcomes.append(metrics | {"status": status})
                if status in ("skipped", "failed"):
                    blocked.add(relation.name)
        schema = "relation_name string, status string, row_count bigint, failed_checks bigint"
        return self.warehouse.publish(
            "audit",
            "gated_build",
            literal_dataframe(self.feeds.spark, outcomes, schema),
        )

    def _store_stage(self, relations: Collection[Relation]) -> None:
        dfs = run_concurrently(
            self.feeds.spark,
            *(partial(self._store, relation) for relation in relations),
        )
        self.stored.update(zip((relation.name for relation in relations), dfs))

    def _raw(self, name: str) -> DataFrame:
        """Read a raw table. The station list is also persisted so its dimensions can be rebuilt later."""
        df = self.feeds.read_spread(name)
        table = self.warehouse.table("bronze", name)
        if name != "stations_raw" or (
            table.exists() and df.sameSemantics(table.read())
        ):
            return df
        return table.replace(df).read()

    @cached_property
    def _feed_counts(self) -> DataFrame | None:
        """Row and null counts per station bucket, or None if checks are off or the price feed is small.

        Skew detection and the feed's not-null checks share this single scan.
        """
        feed = self.stored["stage_prices"]
        columns = [check.column_name for check in _FEED_NULL_CHECKS]
        if not self.runs_checks or is_small(feed):
            return None
        null_counts = (F.count_if(F.isnull(name)).alias(name) for name in columns)
        return materialize(bucket_counts(feed, "station_code", *null_counts)).coalesce(
            1
        )

    def _feed_failures(self) -> dict[Check, int]:
        if self._feed_counts is None:
            return {}
        totals = self._feed_counts.agg(
            *(F.sum(check.column_name) for check in _FEED_NULL_CHECKS)
        ).first()
        return {check: total or 0 for check, total in zip(_FEED_NULL_CHECKS, totals)}

    def _derive(self, relation: Relation) -> DataFrame:
        read_input = self._raw if relation.layer == "bronze" else self.stored.get
        inputs = {name: read_input(name) for name in relation.inputs}
        if relation.name in _LATEST_DATE_REPORTS:
            inputs["fct_fuel_price"] = self.warehouse.fact.read_latest()
        if relation.name == "daily_prices" and self._feed_counts is not None:
            skewed_stations = prices.find_skewed_stations(
                inputs["stage_prices"], self._feed_counts
            )
            return relation.derive(*inputs.values(), floods=skewed_stations)
        return relation.derive(*inputs.values())

    def _store(self, relation: Relation) -> DataFrame:
        df = self._derive(relation)
        match relation.kept_as:
            case "view":
                return self.warehouse.publish_view(relation.layer, relation.name, df)
            case "history":
                return update_station_history(self.warehouse.station_history, df).read()
            case "fact":
                run_date = self.run_date or self.feeds.today()
                fact = self.warehouse.fact
                return merge_fact(
                    fact, df, run_date, self.lookback_days, self.full_refresh
                ).read()
            case _:
                table = self.warehouse.table(relation.layer, relation.name)
                return table.replace(df).read(bookkeeping=True)

    def _check(self, names: Collection[str]) -> DataFrame:
        feed_failures = self._feed_failures() if "stage_prices" in names else {}
        return count_failures(
            self.feeds.spark,
            self.stored,
            checks_on(names, available=self.stored),
            feed_failures,
        )

    def _tally(self, names: Collection[str], check_results: DataFrame) -> DataFrame:
        failures = check_results.selectExpr(
            "relation_name", "0L AS row_count", "bigint(failures > 0) AS failed_checks"
        )
        row_counts = [
            self.stored[name].selectExpr(
                f"'{name}' AS relation_name",
                "count(*) AS row_count",
                "0L AS failed_checks",
            )
            for name in names
        ]
        return (
            union_all([failures, *row_counts])
            .groupBy("relation_name")
            .agg(
                F.expr("sum(row_count) AS row_count"),
                F.expr("sum(failed_checks) AS failed_checks"),
            )
        )


def append_loads(feeds: Feeds, warehouse: Warehouse) -> Feeds:
    """Append new price loads to the warehouse's raw table, and return feeds that read prices from it.

    Loads are identified by ``loaded_at``, so each one must have landed in full.
    """
    raw_table = warehouse.table("bronze", "prices_raw")
    raw_table.append(
        filter_not_loaded(raw_table, feeds.read_spread("prices_raw"), "loaded_at")
    )
    return feeds.using(prices_raw=raw_table.read())


def replace_loads(feeds: Feeds, warehouse: Warehouse) -> Feeds:
    """Overwrite the warehouse's raw table with the price extract, and return feeds that read from it."""
    return feeds.using(
        prices_raw=warehouse.publish("bronze", "prices_raw", feeds.read("prices_raw"))
    )


def build_all(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the star schema, station history and reports, and store the results of all checks.

    Failed checks are reported but do not stop the build.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return Build(feeds, warehouse, run_date, lookback_days, full_refresh).run()


def build_gated(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Build and validate stage by stage, skipping everything downstream of a failed relation."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return Build(feeds, warehouse, run_date, lookback_days, full_refresh).run_gated()


def append_and_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Append new loads, then build. This is the daily job for a warehouse that retains raw prices."""
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = append_loads(Feeds(spark, data_dir), warehouse)
    return Build(feeds, warehouse, run_date, lookback_days).run()


def extracts_to_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV extracts, update the warehouse, and return the daily summary."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bronze_feeds = feeds.using(
        **load_extracts(feeds.read_spread("csv_extracts"), warehouse)
    )
    return Build(bronze_feeds, warehouse).store_all()["daily_price_summary"]


def build_from_csv_files(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the warehouse from a directory of plain CSV files, including the two lookup tables.

    ``prices.csv`` and ``stations.csv`` may be in subdirectories, one per delivery.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_tables = read_validated_lookups(lookup_csv_paths(csv_dir), warehouse)
    raw_tables |= load_extracts(read_extract_files(spark, csv_dir), warehouse)
    return Build(
        Feeds(spark, csv_dir, raw_tables),
        warehouse,
        run_date,
        lookback_days,
        full_refresh,
    ).run()


def payloads_to_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the landed API responses alone, and return the daily summary.

    Uses the latest non-empty station list, so a completely failed API call does not leave the
    station table empty.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def load_prices() -> DataFrame:
        records = payloads.flatten_prices(
            decode_price_responses(feeds, "prices", "prices_new")
        )
        raw_df = staging.as_raw_prices(records).select(*PRICE_FIELDS, "loaded_at")
        return warehouse.publish("bronze", "prices_raw", raw_df)

    def load_stations() -> DataFrame:
        records = materialize(
            payloads.flatten_stations(decode_station_responses(feeds))
        )
        latest_records = records.where(
            F.col("fetched_at") == records.agg(F.max("fetched_at")).scalar()
        )
        raw_df = latest_records.selectExpr(*STATION_FIELDS, "fetched_at AS loaded_at")
        return warehouse.publish("bronze", "stations_raw", raw_df)

    raw_prices, raw_stations = run_concurrently(spark, load_prices, load_stations)
    bronze_feeds = feeds.using(prices_raw=raw_prices, stations_raw=raw_stations)
    return Build(bronze_feeds, warehouse, full_refresh=True).store_all()[
        "daily_price_summary"
    ]
