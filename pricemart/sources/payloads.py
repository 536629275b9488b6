"""Decode the JSON responses of the price service.

Each response is a row with a ``body`` column. Invalid bodies never fail a job. All transformations
here are row-wise, so they also work on streaming DataFrames and never shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.operators.evaluation import pushdown_barrier
from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS, string_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures everything up to the next number outside a string; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'

_COORDINATES = ("latitude", "longitude")
_STATION_ATTRIBUTES = [name for name in STATION_FIELDS if name not in _COORDINATES]


@dataclass(frozen=True)
class JsonArraySpec:
    """The dotted path and element schema of an array in a JSON response."""

    path: str
    element_schema: str

    def document_schema(self, element_type: str) -> str:
        """Return the response schema, pruned to this array."""
        schema = f"array<{element_type}>"
        for name in reversed(self.path.split(".")):
            schema = f"struct<{name}: {schema}>"
        return schema


PRICES = JsonArraySpec("prices", string_schema(*PRICE_FIELDS))
STATIONS = JsonArraySpec(
    "stations.items",
    f"{string_schema(*_STATION_ATTRIBUTES)}, location struct<{string_schema(*_COORDINATES)}>",
)
FUEL_TYPES = JsonArraySpec("fueltypes.items", string_schema("code", "name"))


def read_payload_files(spark: SparkSession, directory: str, endpoint: str) -> DataFrame:
    """Read responses, one per file, into the payload table schema.

    ``payload_id`` is a hash of the file path, and ``fetched_at`` is the file's modification time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.select(
        F.xxhash64("path").alias("payload_id"),
        F.lit(endpoint).alias("endpoint"),
        F.expr("cast(modificationTime AS timestamp_ntz) AS fetched_at"),
        F.expr("cast(content AS string) AS body"),
    )


def _is_complete_json() -> Column:
    # Spark stops parsing after the first JSON value. A body is exactly one value only if a sentinel
    # field placed after it can be parsed and wrapping it in brackets yields a single-element array.
    wrapped = F.expr("""concat('{"body":', body, ',"complete":true}')""")
    is_single_value = F.expr("json_array_length(concat('[', body, ']')) = 1")
    return (
        F.from_json(wrapped, "complete boolean", _STRICT_JSON_OPTIONS)[
            "complete"
        ].isNotNull()
        & is_single_value
    )


def _parse_array_elements(array_spec: JsonArraySpec) -> Column:
    # Quote numbers to preserve their formatting; Spark would otherwise rewrite 1.50 as 1.5.
    quoted_body = F.regexp_replace("body", _NEXT_NUMBER_PATTERN, '$1"$2"')

    def parse_array(element_type: str) -> Column:
        value = F.from_json(
            quoted_body, array_spec.document_schema(element_type), _STRICT_JSON_OPTIONS
        )
        for name in array_spec.path.split("."):
            value = value[name]
        return value

    def parse_element(element: Column) -> Column:
        empty_struct = F.when(
            element.isNotNull(), F.from_json(F.lit("{}"), array_spec.element_schema)
        )
        return F.coalesce(
            F.from_json(element, array_spec.element_schema, _STRICT_JSON_OPTIONS),
            empty_struct,
        )

    # A single non-object element makes the typed array null, so fall back to parsing each element.
    fallback_array = F.transform(parse_array("string"), parse_element)
    typed_array = parse_array(f"struct<{array_spec.element_schema}>")
    return F.when(
        _is_complete_json(), F.coalesce(typed_array, fallback_array, F.array())
    )


def decode(payloads: DataFrame, array_spec: JsonArraySpec) -> DataFrame:
    """Parse each body, adding ``elements``, ``element_count`` (excluding nulls) and ``status``.

    The status is ``failed`` for a null or blank body, ``malformed`` for anything but one complete
    JSON value, ``ok`` if the array has a non-null element, and ``empty`` otherwise.
    """
    status_expr = r"""
        CASE WHEN body IS NULL OR body NOT RLIKE '\\S' THEN 'failed'
             WHEN elements IS NULL THEN 'malformed'
             WHEN element_count > 0 THEN 'ok'
             ELSE 'empty' END"""
    count_expr = "cast(coalesce(array_size(array_compact(elements)), 0) AS bigint)"
    return (
        payloads.withColumn(
            "elements", pushdown_barrier(_parse_array_elements(array_spec))
        )
        .withColumn("element_count", F.expr(count_expr))
        .withColumn("status", F.expr(status_expr))
    )


def flatten(decoded: DataFrame) -> DataFrame:
    """Explode to one row per non-null element, with raw string fields and a 1-based ``position``."""
    metadata_columns = decoded.drop(
        "body", "elements", "element_count", "status"
    ).columns
    return (
        decoded.selectExpr(
            *metadata_columns, "posexplode(elements) AS (place, element)"
        )
        .where("element IS NOT NULL")
        .selectExpr(*metadata_columns, "place + 1 AS position", "element.*")
    )


def flatten_prices(decoded: DataFrame) -> DataFrame:
    """Extract price records from decoded responses."""
    return flatten(decoded).select(
        "payload_id", "position", "fetched_at", *PRICE_FIELDS
    )


def flatten_stations(decoded: DataFrame) -> DataFrame:
    """Extract station records from decoded responses, flattening the nested coordinates."""
    return flatten(decoded).select(
        "payload_id", "position", "fetched_at", *_STATION_ATTRIBUTES, "location.*"
    )


def to_archive_lines(decoded: DataFrame) -> DataFrame:
    """Serialize ``ok`` responses as JSON Lines, with their metadata and the body as ``document``.

    The body is copied as text to preserve unknown fields and number formatting. Line breaks in
    valid JSON only occur between tokens, so they are safe to remove.
    """
    metadata_columns = decoded.drop(
        "body", "elements", "element_count", "status"
    ).columns
    prefix = F.regexp_replace(
        F.to_json(F.struct(*metadata_columns)), r"}\z", ',"document":'
    )
    line = F.concat(prefix, F.regexp_replace("body", r"[\r\n]\s*+", ""), F.lit("}"))
    return decoded.where("status = 'ok'").select(line.alias("value"))
