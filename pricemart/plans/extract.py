"""Convert landed API responses to archives and flat extracts. A failed response never stops a run.

Every output has a fixed path in the output directory, such as ``prices.csv`` or ``archive/prices.jsonl``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.models import lookups
from pricemart.models.mart import Mart
from pricemart.operators.evaluation import run_concurrently, materialize, union_all
from pricemart.sources import payloads
from pricemart.sources.exports import Export
from pricemart.sources.feeds import Feeds
from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS
from pricemart.sources.warehouse import Warehouse

__all__ = [
    "archive_payloads",
    "extract_all_endpoints",
    "extract_new_prices",
    "extract_prices",
    "extract_response_files",
    "extract_stations",
]

# File format for each output of a full extraction.
_FORMATS = {
    "stations": "csv",
    "prices": "csv",
    "prices_new": "json",
    "prices_station": "json",
    "prices_nearby": "json",
    "prices_location": "json",
}


def decode_station_responses(feeds: Feeds) -> DataFrame:
    """Decode the station list responses, tagging them with the ``reference`` endpoint."""
    responses = feeds.read_spread("reference_payloads").withColumn(
        "endpoint", F.lit("reference")
    )
    return payloads.decode(responses, payloads.STATIONS)


def decode_price_responses(feeds: Feeds, *endpoints: str) -> DataFrame:
    """Decode the price responses for the given endpoints, or for all endpoints if none are given."""
    responses = feeds.read_spread("price_payloads")
    if endpoints:
        responses = responses.where(F.col("endpoint").isin(*endpoints))
    return payloads.decode(responses, payloads.PRICES)


def _get_export(output: Warehouse, name: str) -> Export:
    return Export(output.spark, output.root, name, _FORMATS[name])


def _archive_responses(output: Warehouse, name: str, decoded: DataFrame) -> None:
    Export(output.spark, f"{output.root}/archive", name, "text").replace(
        payloads.to_archive_lines(decoded)
    )


def _extract_stations(feeds: Feeds, output: Warehouse) -> DataFrame:
    valid_responses = materialize(
        decode_station_responses(feeds).where("status = 'ok'")
    )
    records = payloads.flatten_stations(valid_responses)
    run_concurrently(
        feeds.spark,
        partial(_archive_responses, output, "reference", valid_responses),
        partial(
            _get_export(output, "stations").replace, records.select(*STATION_FIELDS)
        ),
    )
    return records


def _extract_prices(feeds: Feeds, output: Warehouse, endpoint: str) -> DataFrame:
    valid_responses = materialize(
        decode_price_responses(feeds, endpoint).where("status = 'ok'")
    )
    records = payloads.flatten_prices(valid_responses)
    run_concurrently(
        feeds.spark,
        partial(_archive_responses, output, endpoint, valid_responses),
        partial(_get_export(output, endpoint).replace, records.select(*PRICE_FIELDS)),
    )
    return records


def extract_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive valid station responses, export their records as CSV, and return them as raw strings."""
    return _extract_stations(Feeds(spark, data_dir), Warehouse(spark, output_dir))


def extract_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive valid full price snapshots, export their records as CSV, and return them as raw strings."""
    return _extract_prices(
        Feeds(spark, data_dir), Warehouse(spark, output_dir), "prices"
    )


def extract_new_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive valid change feed responses, export their price records as JSON, and return them."""
    return _extract_prices(
        Feeds(spark, data_dir), Warehouse(spark, output_dir), "prices_new"
    )


def _extract_responses(feeds: Feeds, output: Warehouse) -> None:
    run_concurrently(
        feeds.spark,
        partial(_extract_stations, feeds, output),
        partial(_extract_prices, feeds, output, "prices"),
        partial(_extract_prices, feeds, output, "prices_new"),
    )


def _export_request_results(mart: Mart, output: Warehouse) -> None:
    current_prices = materialize(mart.current)
    enriched_prices = current_prices.join(mart.directory, "station_code")

    def export_lookup(
        name: str,
        lookup_fn: Callable[..., DataFrame],
        request_feed: str,
        prices: DataFrame,
    ) -> None:
        _get_export(output, name).replace(
            lookup_fn(mart.feeds.read(request_feed), prices)
        )

    run_concurrently(
        output.spark,
        partial(
            export_lookup,
            "prices_station",
            lookups.prices_for_station,
            "station_requests",
            current_prices,
        ),
        partial(
            export_lookup,
            "prices_nearby",
            lookups.prices_nearby,
            "nearby_requests",
            enriched_prices,
        ),
        partial(
            export_lookup,
            "prices_location",
            lookups.prices_for_location,
            "location_requests",
            enriched_prices,
        ),
    )


def _count_records(output: Warehouse, *names: str) -> DataFrame:
    return union_all(
        [
            _get_export(output, name)
            .counted()
            .selectExpr(
                f"'{name}' AS output_name",
                f"'{_FORMATS[name]}' AS file_format",
                "row_count",
            )
            for name in names
        ]
    )


def extract_all_endpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stations, all prices, new prices and the results of the three lookup types.

    Overwrites the previous exports in ``output_dir``. Returns record counts read back from the files.
    """
    mart = Mart.over(spark, data_dir)
    output = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        partial(_extract_responses, mart.feeds, output),
        partial(_export_request_results, mart, output),
    )
    return _count_records(output, *_FORMATS)


def extract_response_files(
    spark: SparkSession, response_dir: str, output_dir: str
) -> DataFrame:
    """Export stations, all prices and new prices from responses saved as plain JSON files.

    The files are read from the ``reference``, ``prices`` and ``prices_new`` subdirectories.
    """
    station_payloads, snapshot_payloads, change_payloads = (
        payloads.read_payload_files(spark, f"{response_dir}/{endpoint}", endpoint)
        for endpoint in ("reference", "prices", "prices_new")
    )
    sources = {
        "reference_payloads": station_payloads,
        "price_payloads": snapshot_payloads.union(change_payloads),
    }
    output = Warehouse(spark, output_dir)
    _extract_responses(Feeds(spark, response_dir, sources), output)
    return _count_records(output, "stations", "prices", "prices_new")


def archive_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a status to every landed response, archive valid ones and quarantine malformed ones."""
    feeds = Feeds(spark, data_dir)
    output = Warehouse(spark, output_dir)
    metadata_columns = ["endpoint", "payload_id", "fetched_at"]
    columns = [*metadata_columns, "body", "status", "element_count"]
    decoded = materialize(
        decode_price_responses(feeds)
        .select(*columns)
        .union(decode_station_responses(feeds).select(*columns))
    )
    malformed = decoded.where("status = 'malformed'").select(*metadata_columns, "body")
    run_concurrently(
        spark,
        partial(_archive_responses, output, "payloads", decoded),
        partial(output.table("quarantine", "malformed_payloads").replace, malformed),
    )
    return decoded.drop("body")
