"""File-based tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a job that fails midway
would lose the fact table or the station history. Instead, every write goes to a new directory and is
committed by publishing a small manifest that lists the live directories::

    fct_fuel_price/write=w3f.../price_date=2024-03-04/part-....parquet
    fct_fuel_price/write=wa1.../price_date=2024-03-05/part-....parquet
    fct_fuel_price/_manifests/0000000002.json

An append's manifest lists its own directories and references a parent manifest, so streaming writes
do not slow down as the table grows.

Files are never deleted here; ``superseded_folders`` lists what a retention job can remove. Concurrent
writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricemart.sources import files

# During a micro-batch, this local property holds the query ID stored in the stream's checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Table:
    """A table at ``path``, optionally partitioned by the date column ``partition_by``.

    Writes with a ``batch_id`` are idempotent: a stream replaying its last committed batch is a no-op.
    Columns prefixed with an underscore are internal and are only read with ``bookkeeping=True``.

    Within a partition, rows are sorted by whichever ``sort_by`` columns are present.
    ``recompute`` rebuilds derived columns after the shuffle and sort, so neither has to carry them.
    It must return the same rows. ``key_columns`` are high-cardinality string columns, stored with
    delta encoding instead of dictionary encoding.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    recompute: Callable[[DataFrame], DataFrame] | None = None
    key_columns: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_manifest(1)

    def read(
        self, partitions: Collection[str] | None = None, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes don't affect it."""
        manifest = self._manifest()
        folders = self._live_folders(manifest)
        if partitions is not None:
            partition_names = {f"{self.partition_by}={value}" for value in partitions}
            folders = [
                folder for folder in folders if basename(folder) in partition_names
            ]
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema)
        if self.partition_by:
            reader = reader.option("basePath", self.path)
        df = reader.load([f"{self.path}/{folder}" for folder in folders], "parquet")
        return df.selectExpr(
            *(schema if bookkeeping else _drop_internal_fields(schema)).names
        )

    def read_latest(self) -> DataFrame:
        """Read the latest date partition, identified from directory names without scanning the data."""
        values = (
            basename(folder).partition("=")[2]
            for folder in self._live_folders(self._manifest())
        )
        return self.read(sorted(value for value in values if value[0].isdigit())[-1:])

    def publish_as(self, name: str) -> None:
        """Register the table as a persistent catalog view, which is refreshed on every later write."""
        manifest = self._manifest()
        if manifest.get("view") == name:
            self._define_view(manifest)
        else:
            self._commit(manifest | {"view": name})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. They are dates, so the result stays small."""
        values = df.select(self.partition_by).distinct()
        return [str(value) for (value,) in values.collect()]

    def replace(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Overwrite the whole table with ``df``."""
        return self._write(
            df, batch_id, lambda previous, new_folders: {"folders": new_folders}
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Append ``df`` to the table."""
        return self._write(df, batch_id, self._after_append)

    def replace_partitions(
        self, df: DataFrame, batch_id: int | None = None, by_date: bool = False
    ) -> "Table":
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Set ``by_date`` to skip the shuffle when ``df`` is already partitioned by date.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        return self._write(df, batch_id, self._after_replacing_partitions, by_date)

    def superseded_folders(self) -> list[str]:
        """List overwritten or uncommitted directories. Delete them only while no job uses the table."""
        live_folders = (
            set(self._live_folders(self._manifest())) if self.exists() else set()
        )
        return [
            f"{self.path}/{folder}"
            for write_folder in self._names("write=*")
            for folder in self._data_folders(write_folder) or [write_folder]
            if folder not in live_folders
        ]

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        build_manifest_fields: Callable[[dict, list[str]], dict],
        by_date: bool = False,
    ) -> "Table":
        previous = self._manifest() if self.exists() else {"number": 0, "folders": []}
        last_batch_ids = previous.get("batches", {})
        if batch_id is not None:
            query_id = (
                self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
                or "no stream"
            )
            if last_batch_ids.get(query_id) == batch_id:
                self._define_view(previous)
                return self
            last_batch_ids[query_id] = batch_id
        write_folder = f"write=w{uuid.uuid4().hex}"
        self._arranged(df, by_date).write.options(**self._encodings()).parquet(
            f"{self.path}/{write_folder}",
            partitionBy=self.partition_by,
            compression=files.PARQUET_CODEC,
        )
        changes = {
            "extends": None,
            "batches": last_batch_ids,
            "schema": df.schema.jsonValue(),
        }
        self._commit(
            previous
            | changes
            | build_manifest_fields(previous, self._data_folders(write_folder))
        )
        return self

    def _after_append(self, previous: dict, new_folders: list[str]) -> dict:
        """Merge in parent manifests up to twice this one's size, so n directories span O(log n) manifests."""
        folders = new_folders
        parent_version = previous["number"]
        while parent_version and len(
            (parent := self._read_manifest(parent_version))["folders"]
        ) <= 2 * len(folders):
            folders = parent["folders"] + folders
            parent_version = parent.get("extends")
        return {"folders": folders, "extends": parent_version}

    def _after_replacing_partitions(
        self, previous: dict, new_folders: list[str]
    ) -> dict:
        overwritten = {basename(folder) for folder in new_folders}
        unchanged = [
            folder
            for folder in self._live_folders(previous)
            if basename(folder) not in overwritten
        ]
        return {"folders": unchanged + new_folders}

    def _live_folders(self, manifest: dict) -> list[str]:
        parent_version = manifest.get("extends")
        return (
            self._live_folders(self._read_manifest(parent_version))
            if parent_version
            else []
        ) + manifest["folders"]

    def _commit(self, manifest: dict) -> None:
        version = manifest["number"] + 1
        content = json.dumps(manifest | {"number": version})
        files.write_file_atomically(
            self.spark, self._manifest_file(version), content.encode()
        )
        self._define_view(manifest)

    def _define_view(self, manifest: dict) -> None:
        if "view" not in manifest:
            return
        root = files.qualify_path(self.spark, self.path)
        folders = ",".join(self._live_folders(manifest))
        columns = (
            f"CAST({field.name if folders else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in _drop_internal_fields(StructType.fromJson(manifest["schema"]))
        )
        source = (
            f"parquet.`{root}/{{{folders}}}` WITH (basePath = {root!r})"
            if folders
            else "range(0)"
        )
        create_or_replace_view(self.spark, manifest["view"], columns, source)

    def _arranged(self, df: DataFrame, by_date: bool = False) -> DataFrame:
        """Repartition and sort so small date partitions get one file and large ones are split across tasks."""
        if not self.partition_by:
            return df
        if by_date:
            partitioned_df = df
        elif df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            partitioned_df = df.hint("rebalance", self.partition_by)
        else:
            # Stateful streaming batches run without AQE, so the rebalance hint would be ignored.
            partitioned_df = df.repartitionByRange(
                self.partition_by, F.xxhash64(*df.columns)
            )
        sort_columns = (name for name in self.sort_by if name in df.columns)
        sorted_df = partitioned_df.sortWithinPartitions(
            self.partition_by, *sort_columns
        )
        return self.recompute(sorted_df) if self.recompute else sorted_df

    def _encodings(self) -> dict[str, str]:
        if not self.key_columns:
            return {}
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in self.key_columns
        }
        return dictionary_options | {"parquet.writer.version": "PARQUET_2_0"}

    def _data_folders(self, write_folder: str) -> list[str]:
        if not self.partition_by:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self._names(f"{write_folder}/{self.partition_by}=*")
        ]

    def _manifest_file(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _has_manifest(self, version: int) -> bool:
        return files.exists(self.spark, self._manifest_file(version))

    def _manifest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so binary search avoids a directory listing."""
        upper_bound = 1
        while self._has_manifest(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        next_version = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._has_manifest(n),
        )
        return self._read_manifest(next_version - 1)

    def _read_manifest(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_file(version)))

    def _names(self, pattern: str) -> Iterator[str]:
        return files.matching_names(self.spark, f"{self.path}/{pattern}")


def create_or_replace_view(
    spark: SparkSession, name: str, columns: Iterable[str], source: str
) -> None:
    """Create or replace the catalog view ``schema.name``, creating the schema if needed."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {source}"
    )


def _drop_internal_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if not field.name.startswith("_")])
