"""Batch and streaming readers for the raw tables in a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.evaluation import repartition_if_small
from pricemart.sources import files
from pricemart.sources.schemas import RAW_SCHEMAS

# Repartition keys, as SQL expressions, for the tables that are expensive to parse.
_REPARTITION_KEYS = {
    "prices_raw": ("stationcode", "to_date(loaded_at)"),
    "price_payloads": ("payload_id",),
    "reference_payloads": ("payload_id",),
    "csv_extracts": ("file_id",),
}


@dataclass(frozen=True)
class Feeds:
    """Reader for raw tables, each stored in ``data_dir`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    data_dir: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def using(self, **overrides: DataFrame) -> "Feeds":
        """Return a copy with the given tables overridden, for example by bronze tables."""
        return replace(self, substitutes={**self.substitutes, **overrides})

    def has(self, name: str) -> bool:
        """Return whether a raw table exists as an override or in the data directory."""
        return name in self.substitutes or files.exists(self.spark, self._path(name))

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        if name in self.substitutes:
            return self.substitutes[name]
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self._path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a raw table, repartitioning it if too small to split so that expensive parsing uses all cores.

        Larger tables are not shuffled.
        """
        df = self.read(name)
        if name in self.substitutes or name not in _REPARTITION_KEYS:
            return df
        return repartition_if_small(df, *map(F.expr, _REPARTITION_KEYS[name]))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def newest_load(self, name: str) -> datetime | None:
        """Return a table's latest ``loaded_at``, or None if the table is empty."""
        return self.read(name).agg(F.max("loaded_at")).first()[0]

    def today(self) -> date:
        """Return the date of the latest price load, which jobs use instead of the system clock."""
        return (self.newest_load("prices_raw") or datetime.now()).date()

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
