"""Explicit schemas for the raw tables. Schema inference would drop leading zeros."""

# Price and station fields, in the column order of the extracts.
PRICE_FIELDS = ("stationcode", "fueltype", "price", "lastupdated")
STATION_FIELDS = (
    "stationid",
    "code",
    "brand",
    "brandid",
    "name",
    "address",
    "latitude",
    "longitude",
)


def string_schema(*names: str) -> str:
    """Return a DDL schema in which every field is a string."""
    return ", ".join(f"{name} string" for name in names)


_STATION_LIST_SCHEMA = f"{string_schema(*STATION_FIELDS)}, loaded_at timestamp_ntz"
_BASE_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz"

RAW_SCHEMAS = {
    "prices_raw": (
        "stationcode string, fueltype string, price decimal(10,2), lastupdated string, "
        "loaded_at timestamp_ntz"
    ),
    "stations_raw": _STATION_LIST_SCHEMA,
    "station_loads": _STATION_LIST_SCHEMA,
    "fuel_types": "fueltype_code string, fueltype_name string, product_category string",
    "brand_entities": (
        "brand string, abn string, entity_name string, entity_type string, "
        "match_confidence string, match_method string, is_verified_via_live_abr_api boolean"
    ),
    "price_payloads": "payload_id bigint, endpoint string, fetched_at timestamp_ntz, body string",
    "reference_payloads": "payload_id bigint, fetched_at timestamp_ntz, body string",
    "csv_extracts": "file_id bigint, file_name string, loaded_at timestamp_ntz, content string",
    "nearby_requests": (
        f"{_BASE_REQUEST_SCHEMA}, fueltype string, latitude string, longitude string, radius string, "
        "sortby string, sortascending string"
    ),
    "location_requests": (
        f"{_BASE_REQUEST_SCHEMA}, fueltype string, namedlocationid string, sortby string, sortascending string"
    ),
    "station_requests": f"{_BASE_REQUEST_SCHEMA}, stationcode string",
}
