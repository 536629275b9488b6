"""Storage layout for tables, trained models and streaming checkpoints."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricemart.models.star import rebuild_from_origin
from pricemart.sources.files import matching_names, scratch_path
from pricemart.sources.tables import Table

LAYERS = ("bronze", "silver", "gold", "audit", "quarantine")

# Partition columns of the tables that grow daily and are restated a few dates at a time.
_PARTITIONED_BY = {
    "fct_fuel_price": "price_date",
    "all_daily_winners": "price_date",
    "live_daily_price_summary": "price_date",
    "hourly_activity": "price_date",
    "quote_updates": "request_date",
}

# Hash keys make up most of a fact row and only compress well when rows are clustered by station.
_LAYOUTS = {
    "fct_fuel_price": {
        "sort_by": ("station_code",),
        "recompute": rebuild_from_origin,
        "key_columns": ("price_key", "station_code", "station_key"),
    },
    "orphan_facts": {"key_columns": ("price_key", "station_code")},
}


class Warehouse:
    """A root directory with one subdirectory per layer.

    ``bronze`` holds raw data, ``silver`` cleaned data and ``gold`` the star schema and
    reports. ``quarantine`` holds rejected input and ``audit`` the results of checks and builds.
    If ``root`` is omitted, a new warehouse is created in the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")

    def table(self, layer: str | None, name: str) -> Table:
        """Return a table in ``layer``, or directly under the root if ``layer`` is None."""
        folder = self.root if layer is None else f"{self.root}/{layer.strip()}"
        return Table(
            self.spark,
            f"{folder}/{name}",
            _PARTITIONED_BY.get(name),
            **_LAYOUTS.get(name, {}),
        )

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return the existing tables in all layers, keyed by layer and name."""
        candidates = {
            (layer, name): self.table(layer, name)
            for layer in LAYERS
            for name in matching_names(self.spark, f"{self.root}/{layer}/*")
        }
        return {key: table for key, table in candidates.items() if table.exists()}

    def read(self, layer: str | None, name: str) -> DataFrame:
        """Read a stored table."""
        return self.table(layer, name).read()

    def publish(self, layer: str | None, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(layer, name).replace(df).read()

    @staticmethod
    def publish_view(layer: str, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as the temporary view ``<layer>_<name>`` without materializing it."""
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df

    @property
    def fact(self) -> Table:
        """The price fact table."""
        return self.table("gold", "fct_fuel_price")

    @property
    def station_history(self) -> Table:
        """The SCD Type 2 history of station attributes."""
        return self.table("silver", "station_snapshot")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/streams/{name}"

    def new_model_path(self, name: str) -> str:
        """Return a unique path for a new model version. Versions are retained and sort chronologically."""
        return f"{self.root}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
