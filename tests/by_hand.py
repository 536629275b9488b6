"""Pure-Python reference parsers for JSON payloads and CSV extracts, used to verify Spark's parsing."""

import csv
import io
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS


def parse_price(text: str | None) -> Decimal | None:
    """Parse a price as the raw table's decimal type. Return None if it is non-numeric or overflows."""
    try:
        price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (InvalidOperation, TypeError):
        return None
    return price if price.is_finite() and abs(price) < 10**8 else None


def parse_json_array(body: str | None, *path: str) -> list[dict]:
    """Return the non-null elements of the JSON array at ``path``, keeping numbers as their source text."""
    try:
        value = json.loads(body, parse_float=str, parse_int=str)
        for key in path:
            value = value[key]
    except (ValueError, TypeError, KeyError):
        return []
    return [element for element in value or [] if element is not None]


def parse_csv(content: str | None) -> list[tuple]:
    """Parse CSV records, skipping the header and converting empty fields to None."""
    _, *records = [
        *filter(None, csv.reader(io.StringIO(content or "header", newline="")))
    ]
    return [tuple(field or None for field in record) for record in records]


def accepted_prices(extracts: list[tuple]) -> list[tuple]:
    """Return the valid rows that the price extracts append to the raw table, prefixed with their file ID."""
    return [
        (file_id, *record[:2], parse_price(record[2]), record[3], loaded_at)
        for file_id, name, loaded_at, content in extracts
        for record in parse_csv(content)
        if name == "prices.csv"
        and len(record) == 4
        and (record[2] is None or parse_price(record[2]) is not None)
    ]


def accepted_stations(extracts: list[tuple]) -> list[tuple]:
    """Return the valid rows of the latest station load, which overwrites the raw table."""
    files = [
        (loaded_at, content)
        for _, name, loaded_at, content in extracts
        if name == "stations.csv"
    ]
    latest_load = max(loaded_at for loaded_at, _ in files)
    return [
        (*record, loaded_at)
        for loaded_at, content in files
        for record in parse_csv(content)
        if loaded_at == latest_load and len(record) == 8
    ]


def tables_from_extracts(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Build the expected raw price and station tables from the CSV extracts."""
    extracts = tables["csv_extracts"]
    return {
        "prices_raw": [row[1:] for row in accepted_prices(extracts)],
        "stations_raw": accepted_stations(extracts),
    }


def tables_from_payloads(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Build the expected raw price and station tables from the JSON payloads."""
    prices = [
        (
            *map(
                (element | {"price": parse_price(element.get("price"))}).get,
                PRICE_FIELDS,
            ),
            fetched_at,
        )
        for _, _, fetched_at, body in tables["price_payloads"]
        for element in parse_json_array(body, "prices")
    ]
    stations = [
        (
            *map((element | (element.get("location") or {})).get, STATION_FIELDS),
            fetched_at,
        )
        for _, fetched_at, body in tables["reference_payloads"]
        for element in parse_json_array(body, "stations", "items")
    ]
    latest_load = max(row[-1] for row in stations)
    return {
        "prices_raw": prices,
        "stations_raw": [row for row in stations if row[-1] == latest_load],
    }
