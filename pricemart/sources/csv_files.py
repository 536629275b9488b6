"""CSV readers for extracts delivered as one file per table row, and for manually maintained lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.evaluation import pushdown_barrier
from pricemart.sources.schemas import RAW_SCHEMAS, string_schema

# A quote is special only at the start of a field, and a record ends at LF or CRLF outside quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def read_extract_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Recursively read the CSV files in ``csv_dir`` into the ``csv_extracts`` schema.

    ``file_id`` is a hash of the path and modification time. The latter is also used as ``loaded_at``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return reader.load(csv_dir).selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "cast(modificationTime AS timestamp_ntz) AS loaded_at",
        "cast(content AS string) AS content",
    )


def parse_csv_records(extracts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each file's ``content`` into one row per record, skipping the header and blank lines.

    Returns ``file_id``, ``loaded_at``, the raw ``record`` and its ``fields`` as strings, with empty
    values as null. ``problem`` is null unless the record has too few or too many fields.
    """
    records = F.regexp_extract_all("content", F.lit(_NEXT_RECORD_PATTERN), 1)
    parsed = F.from_csv(
        "record",
        string_schema(*fields, "misfit"),
        {"escape": '"', "lineSep": "\n", "columnNameOfCorruptRecord": "misfit"},
    )
    return (
        extracts.select(
            "file_id", "loaded_at", F.posexplode(records).alias("place", "record")
        )
        .where("place > 0")
        .withColumn("parsed", pushdown_barrier(parsed))
        .selectExpr(
            "file_id",
            "loaded_at",
            "record",
            *(f"parsed.{name}" for name in fields),
            "if(parsed.misfit IS NULL, NULL, 'wrong_field_count') AS problem",
        )
    )


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup CSV, failing fast on a bad header or record since the file can be fixed manually."""
    return spark.read.schema(RAW_SCHEMAS[name]).csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
