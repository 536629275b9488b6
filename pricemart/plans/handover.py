"""Ingest landed API responses into the raw tables batch by batch, via a handover CSV at a fixed path."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions.dates import timestamp_ntz_literal
from pricemart.operators.evaluation import (
    run_concurrently,
    literal_dataframe,
    materialize,
    union_all,
)
from pricemart.operators.merge import filter_not_loaded
from pricemart.plans.load import load_price_files, load_station_files
from pricemart.sources import payloads
from pricemart.sources.csv_files import read_extract_files
from pricemart.sources.exports import Export
from pricemart.sources.feeds import Feeds
from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS
from pricemart.sources.warehouse import Warehouse

__all__ = ["extract_handover"]

_OUTCOME_SCHEMA = (
    "feed string, fetched_at timestamp_ntz, status string, "
    "handover_rows bigint, loaded_rows bigint, quarantined_rows bigint, table_rows bigint"
)


@dataclass(frozen=True)
class _FeedSpec:
    """Configuration for parsing a feed's responses into records and loading its CSV."""

    name: str
    listing: payloads.JsonArraySpec
    flatten: Callable[[DataFrame], DataFrame]
    fields: Sequence[str]
    load: Callable[[DataFrame, Warehouse], DataFrame]
    quarantine: str


_STATION_FEED = _FeedSpec(
    name="stations",
    listing=payloads.STATIONS,
    flatten=payloads.flatten_stations,
    fields=STATION_FIELDS,
    load=load_station_files,
    quarantine="station_records",
)
_PRICE_FEED = _FeedSpec(
    name="prices",
    listing=payloads.PRICES,
    flatten=payloads.flatten_prices,
    fields=PRICE_FIELDS,
    load=load_price_files,
    quarantine="price_records",
)


def extract_handover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Hand each new call's records over as stations.csv or prices.csv, and load them from there.

    The responses that share a ``fetched_at`` are one call, and must have landed together. A call without
    records is skipped and leaves the last CSV in place. A call is logged only once it is loaded, and
    loading it again adds nothing, so after a stop a rerun loads each exactly once. Returns the log.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_feed = partial(
        _ingest_responses, warehouse, output_dir or f"{warehouse.root}/handover"
    )
    audit_logs = run_concurrently(
        spark,
        partial(ingest_feed, _STATION_FEED, feeds.read_spread("reference_payloads")),
        partial(
            ingest_feed,
            _PRICE_FEED,
            feeds.read_spread("price_payloads").where("endpoint = 'prices'"),
        ),
    )
    return union_all(audit_logs)


def _ingest_responses(
    warehouse: Warehouse, output_dir: str, feed: _FeedSpec, responses: DataFrame
) -> DataFrame:
    spark = warehouse.spark
    audit_log = warehouse.table("audit", f"{feed.name}_handovers")
    export = Export(spark, output_dir, feed.name, "csv")
    pending_responses = filter_not_loaded(audit_log, responses, "fetched_at")
    records = materialize(
        feed.flatten(payloads.decode(pending_responses, feed.listing))
    )
    for (fetched_at,) in sorted(
        pending_responses.select("fetched_at").distinct().collect()
    ):
        batch_df = records.where(
            F.col("fetched_at") == timestamp_ntz_literal(fetched_at)
        ).select(*feed.fields)
        status = "skipped" if batch_df.isEmpty() else "loaded"
        if status == "loaded":
            export.replace(batch_df)
            feed.load(_read_handover_extracts(export, fetched_at), warehouse)
        outcome = {
            "feed": feed.name,
            "fetched_at": fetched_at.isoformat(),
            "status": status,
        }
        audit_log.append(
            literal_dataframe(
                spark,
                [outcome | _counts(warehouse, export, feed, fetched_at)],
                _OUTCOME_SCHEMA,
            )
        )
    return (
        audit_log.read()
        if audit_log.exists()
        else literal_dataframe(spark, [], _OUTCOME_SCHEMA)
    )


def _read_handover_extracts(export: Export, fetched_at: datetime) -> DataFrame:
    """Read the handover files as one delivery, with a per-batch ``file_id`` that is stable across rewrites."""
    return read_extract_files(export.spark, export.path).select(
        F.xxhash64(F.lit(export.name), timestamp_ntz_literal(fetched_at)).alias(
            "file_id"
        ),
        F.lit(f"{export.name}.csv").alias("file_name"),
        timestamp_ntz_literal(fetched_at).alias("loaded_at"),
        "content",
    )


def _counts(
    warehouse: Warehouse, export: Export, feed: _FeedSpec, fetched_at: datetime
) -> dict[str, int]:
    """Return row counts for the CSV, the raw table and the quarantine table after a batch."""
    raw_table = warehouse.table("bronze", f"{feed.name}_raw")
    quarantine_table = warehouse.table("quarantine", feed.quarantine)
    is_in_batch = F.col("loaded_at") == timestamp_ntz_literal(fetched_at)
    return {
        "handover_rows": export.counted().first()[0] if export.exists() else 0,
        "loaded_rows": (
            raw_table.read().where(is_in_batch).count() if raw_table.exists() else 0
        ),
        "quarantined_rows": (
            quarantine_table.read().where(is_in_batch).count()
            if quarantine_table.exists()
            else 0
        ),
        "table_rows": raw_table.read().count() if raw_table.exists() else 0,
    }
