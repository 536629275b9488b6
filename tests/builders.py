"""Build small raw tables and DataFrames from Python rows."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricemart.sources.schemas import RAW_SCHEMAS

# Maps each Spark type to its Arrow type and a converter for test literals.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(10,2)": (pa.decimal128(10, 2), lambda value: Decimal(str(value))),
    "decimal(10,6)": (pa.decimal128(10, 6), lambda value: Decimal(str(value))),
    "decimal(12,3)": (pa.decimal128(12, 3), lambda value: Decimal(str(value))),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows. Timestamps, dates and decimals may be strings."""
    rows = list(rows)
    columns = {}
    for index, field in enumerate(schema.split(", ")):
        name, spark_type = field.split()
        arrow_type, convert = _TYPES[spark_type]
        values = [None if row[index] is None else convert(row[index]) for row in rows]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of a raw table."""
    schema = RAW_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_raw_files(data_dir: Path | str, **tables: Iterable[Sequence]) -> str:
    """Append a Parquet file to each of the given raw tables and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        path = table_dir / f"part-{part_number:03d}.parquet"
        pq.write_table(make_arrow_table(RAW_SCHEMAS[name], rows), path)
        # Streaming file sources order files by modification time, so each mtime must be unique.
        os.utime(path, (path.stat().st_mtime + part_number,) * 2)
    return str(data_dir)
