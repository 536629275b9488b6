"""Load CSV files into the bronze layer."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import timestamp_ntz_literal
from pricemart.functions.parsing import try_cents
from pricemart.models.quality import checks_on
from pricemart.operators.checks import count_failures
from pricemart.operators.evaluation import cached, run_concurrently
from pricemart.operators.merge import filter_not_loaded
from pricemart.sources.csv_files import parse_csv_records, read_lookup_csv
from pricemart.sources.feeds import Feeds
from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS
from pricemart.sources.tables import Table
from pricemart.sources.warehouse import Warehouse

__all__ = ["load_lookup_files", "load_raw_prices", "load_raw_stations"]

LOOKUPS = ("fuel_types", "brand_entities")


def _quarantine_rejected_records(table: Table, records: DataFrame) -> None:
    rejected = records.where("problem IS NOT NULL").select(
        "file_id", "loaded_at", "record", "problem"
    )
    table.append(filter_not_loaded(table, rejected, "file_id"))


def load_price_files(extracts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append records from new price files to the raw price table and return it.

    Records with the wrong field count or an unparseable price are quarantined. Each table tracks
    loaded files independently, so if the job fails between the two writes, a rerun completes the second.
    """
    raw_table = warehouse.table("bronze", "prices_raw")
    new_files = filter_not_loaded(
        raw_table, extracts.where("file_name = 'prices.csv'"), "file_id"
    )
    bad_price_expr = "if(price IS NOT NULL AND cents IS NULL, 'bad_price', NULL)"
    records = (
        parse_csv_records(new_files, PRICE_FIELDS)
        .withColumn("cents", try_cents("price"))
        .withColumns(
            {
                "problem": F.expr(f"coalesce(problem, {bad_price_expr})"),
                "price": F.col("cents"),
            }
        )
    )
    with cached(records):
        _quarantine_rejected_records(
            warehouse.table("quarantine", "price_records"), records
        )
        raw_table.append(
            records.where("problem IS NULL").select(
                "file_id", *PRICE_FIELDS, "loaded_at"
            )
        )
    return raw_table.read()


def load_station_files(extracts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw station table with the latest load of station files and return it.

    Every file is validated once, including those from older loads, and records with the wrong field
    count are quarantined. An older load never overwrites a newer one.
    """
    raw_table = warehouse.table("bronze", "stations_raw")
    audit_table = warehouse.table("audit", "station_files")
    files = extracts.where("file_name = 'stations.csv'")
    new_files = filter_not_loaded(audit_table, files, "file_id")
    _quarantine_rejected_records(
        warehouse.table("quarantine", "station_records"),
        parse_csv_records(new_files, STATION_FIELDS),
    )
    audit_table.append(new_files.select("file_id", "loaded_at"))

    incoming_ts = files.agg(F.max("loaded_at")).first()[0]
    stored_ts = (
        raw_table.read().agg(F.max("loaded_at")).first()[0]
        if raw_table.exists()
        else None
    )
    if stored_ts is None or (incoming_ts is not None and incoming_ts >= stored_ts):
        records = parse_csv_records(
            files.where(F.col("loaded_at") == timestamp_ntz_literal(incoming_ts)),
            STATION_FIELDS,
        )
        raw_table.replace(
            records.where("problem IS NULL").select(*STATION_FIELDS, "loaded_at")
        )
    return raw_table.read()


def load_extracts(extracts: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load price and station files concurrently and return the raw tables keyed by name."""
    tasks = (
        partial(loader, extracts, warehouse)
        for loader in (load_price_files, load_station_files)
    )
    return dict(
        zip(("prices_raw", "stations_raw"), run_concurrently(warehouse.spark, *tasks))
    )


def lookup_csv_paths(csv_dir: str) -> dict[str, str]:
    """Map each lookup name to its CSV path in ``csv_dir``."""
    return {name: f"{csv_dir}/{name}.csv" for name in LOOKUPS}


def read_validated_lookups(
    csv_paths: Mapping[str, str], warehouse: Warehouse, strict: bool = True
) -> dict[str, DataFrame]:
    """Read and validate the ``fuel_types`` and ``brand_entities`` files in ``csv_paths``.

    Runs not-null and uniqueness checks on codes and brands and writes the results to the audit layer.
    Raises ValueError if ``strict`` is set and any check fails.
    """
    spark = warehouse.spark
    lookups = {
        name: read_lookup_csv(spark, path, name) for name, path in csv_paths.items()
    }
    results = warehouse.publish(
        "audit", "lookup_checks", count_failures(spark, lookups, checks_on(lookups))
    )
    if strict and (failed_checks := results.where("failures > 0").collect()):
        errors = (
            f"{row.relation_name}.{row.column_name} fails {row.check_type}"
            for row in failed_checks
        )
        raise ValueError("; ".join(sorted(errors)))
    return lookups


def load_lookups(
    csv_paths: Mapping[str, str], warehouse: Warehouse, strict: bool = True
) -> dict[str, DataFrame]:
    """Overwrite the bronze lookup tables with the output of ``read_validated_lookups`` and return them."""
    lookups = read_validated_lookups(csv_paths, warehouse, strict)
    return {name: warehouse.publish("bronze", name, df) for name, df in lookups.items()}


def load_lookup_files(
    spark: SparkSession, csv_dir: str, warehouse_dir: str, despite_faults: bool = False
) -> DataFrame:
    """Reload both bronze lookups from CSV and return their check results. Nothing downstream is rebuilt."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_lookups(lookup_csv_paths(csv_dir), warehouse, strict=not despite_faults)
    return warehouse.read("audit", "lookup_checks")


def load_raw_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each price extract to the raw price table exactly once."""
    extracts = Feeds(spark, data_dir).read_spread("csv_extracts")
    return load_price_files(extracts, Warehouse(spark, warehouse_dir))


def load_raw_stations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw station table with the latest load of station extracts."""
    extracts = Feeds(spark, data_dir).read_spread("csv_extracts")
    return load_station_files(extracts, Warehouse(spark, warehouse_dir))
