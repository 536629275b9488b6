"""Generate small raw tables with a high density of edge cases.

All data is synthetic, including the malformed responses and files. Values are sampled from
short lists, so ties, duplicates and exact boundary values occur frequently.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import product

from pricemart.sources.schemas import PRICE_FIELDS, STATION_FIELDS

# The range covers a month boundary and the 6 October DST gap (02:00 to 03:00) in the test time zone.
FIRST_DAY = datetime(2024, 9, 29)
NUM_DAYS = 9

STATION_CODES = [*map(str, range(1, 25)), "07", "7-b", "é1", ""]
FUELS = [
    "U91",
    "U91",
    "U91",
    "U91",
    "E10",
    "E10",
    "X91",
    " DL",
    "DL",
    "u91",
    "ZZ",
    "NN",
    "",
    None,
]
PRICES = [
    100,
    100,
    100,
    105,
    105,
    110,
    110.25,
    104.99,
    115.5,
    90,
    179.95,
    0.04,
    999.9,
    0,
    -1,
    None,
]
BRANDS = [
    "Acme",
    "Acme",
    "Acme",
    " acme",
    "Zed",
    "ZÉD",
    "Zéd",
    "Acem",
    "Twin",
    "Acme\t",
    "Nobody",
    "",
    None,
]
ADDRESSES = [
    "1 Main St, Town ST 002000",
    "1 MAIN ST, TOWN ST 002000",
    "Unit 2, 5 High St,  West  Ville   ST  2150 ",
    '3 "Old"\r\nRoad, Örnby ST 2150',
    "4 Side St, 2150 ST 2150",
    "5 Bare St, ST 2000",
    "no comma ST 2000",
    "6 Lost St, Town ST",
    " ",
    None,
]
# Points in one town, on both sides of the antimeridian and near the north pole, plus invalid values.
COORDINATES = [
    *product(
        ("-33.8600", "-33.8469", "-33.8338", "-33.8207"),
        ("151.2000", "151.2173", "151.2692"),
    ),
    ("-33.86", "151.2"),
    (" -3.386e1", "151.20000049"),
    ("-16.5", "179.995"),
    ("-16.5", "-179.995"),
    ("89.995", "10"),
    ("89.995", "-170"),
    ("0.0", "0.0"),
    ("151.2", "-33.86"),
    ("-33,86", "151,2"),
    ("unknown", "12345.6"),
    (None, "151.2"),
]
BAD_TIMES = [
    None,
    "",
    "31/02/2024 10:00:00",
    "2024-10-01T10:00:00",
    "01/10/2024",
    "1/10/2024 24:00:00",
]
BAD_BODIES = [
    None,
    " \n",
    "null",
    "{}",
    '{"prices": []}',
    '{"prices": [null]}',
    "<html>",
    '{"prices": [{',
]

FUEL_TYPES = [
    ("U91", "Unleaded", "Standard"),
    ("X91", "Unleaded", "Standard"),
    ("E10", 'Ethanol, "10"', "Standard"),
    ("DL", "Diesel", None),
    ("NN", None, None),
    ("EV", "Electric", ""),
]
BRAND_ENTITIES = [
    ("Acme ", "00012", "ACME HOLDINGS", "Company", "STRONG", "SAME_NAME", True),
    ("Zed", "00012", "ACME HOLDINGS", "Company", None, None, False),
    ("ZÉD", None, None, None, "WEAK", "GUESS", False),
    ("Twin", "00034", "TWIN ONE", "Company", "FAIR", "SAME_NAME", False),
    ("TWIN", "00056", "TWIN TWO", "Trust", "WEAK", "GUESS", False),
]


def _random_timestamp(rng: random.Random) -> datetime:
    hours = rng.choice([0, 1, 2, 2.5, 3, 12, 23])
    seconds = rng.choice([0, 0, 0, 1, 3599])
    return FIRST_DAY + timedelta(
        days=rng.randrange(NUM_DAYS), hours=hours, seconds=seconds
    )


def _random_station_code(rng: random.Random) -> str | None:
    return (
        "7"
        if rng.random() < 1 / 3
        else rng.choice([*STATION_CODES, " 1 ", "007", "2.0", "7-B", "99", None])
    )


def _random_price_row(rng: random.Random) -> tuple:
    updated_at = _random_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 0, 0, 0, 1, 1, 2, 24, 48, 72, -200]))
    loaded_at = max(updated_at.replace(minute=0, second=0) + delay, FIRST_DAY)
    padded = f"{updated_at:%d/%m/%Y %H:%M:%S}"
    unpadded = f" {updated_at.day}/{updated_at.month}/{updated_at.year} {updated_at.hour}:{updated_at.minute}:{updated_at.second} "
    raw_time = (
        rng.choice(BAD_TIMES)
        if rng.random() < 0.05
        else rng.choice([padded, padded, unpadded])
    )
    last_load = FIRST_DAY + timedelta(days=NUM_DAYS, hours=-1)
    return (
        _random_station_code(rng),
        rng.choice(FUELS),
        rng.choice(PRICES),
        raw_time,
        min(loaded_at, last_load),
    )


def _random_station(rng: random.Random, code: str | None) -> list:
    station_id = rng.choice([f"id-{code}"] * 12 + ["id-1", "", None])
    address = rng.choice([rng.choice(ADDRESSES), f"{code} Long Rd, Town ST 002000"])
    name = rng.choice([f"Stop {code}", 'Joe\'s "Fuel", \\ more ', None])
    return [
        station_id,
        code,
        rng.choice(BRANDS),
        "b1",
        name,
        address,
        *rng.choice(COORDINATES),
    ]


def _generate_station_loads(rng: random.Random) -> list[tuple]:
    stations = [
        _random_station(rng, code)
        for code in [*STATION_CODES, "3", " 3", "4", "silent", None, None]
    ]
    rows = []
    for day in (1, 3, 5, 7):
        for station in stations:
            field_index = rng.choice([2, 2, 3, 4, 5, 6])
            if rng.random() < 0.4:
                station[field_index] = _random_station(rng, station[1])[field_index]
            copies = 1 if station[1] == "7" else rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
            rows += [(*station, FIRST_DAY + timedelta(days=day, hours=2.5))] * copies
    return [*rows, (*_random_station(rng, "new"), rows[-1][-1])]


def _chunk_by_load(
    rng: random.Random, rows: list[tuple]
) -> list[tuple[datetime, list[tuple]]]:
    chunks = {}
    for row in rows:
        chunks.setdefault((row[-1], rng.randrange(2)), []).append(row[:-1])
    return [(loaded_at, chunk) for (loaded_at, _), chunk in chunks.items()]


def _as_json(rng: random.Random, document: dict) -> str:
    return json.dumps(
        document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _as_csv(rng: random.Random, fields: tuple[str, ...], records: list[tuple]) -> str:
    buffer = io.StringIO()
    malformed = [records[0][:-1], (*records[0], "extra"), ()]
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [fields, *malformed, *records]
    )
    return buffer.getvalue()


def _generate_price_payloads(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    payloads = [("prices", FIRST_DAY, body) for body in BAD_BODIES]
    for endpoint, rows in (("prices", prices[::2]), ("prices_new", prices[::3])):
        for fetched_at, chunk in _chunk_by_load(rng, rows):
            elements = [dict(zip(PRICE_FIELDS, row)) for row in chunk]
            elements += [
                None,
                {
                    **elements[0],
                    "stationcode": 12,
                    "price": rng.choice(["1,5", " 99.995"]),
                },
            ]
            payloads.append(
                (
                    endpoint,
                    fetched_at,
                    _as_json(rng, {"prices": elements, "unit": "litre"}),
                )
            )
    return [(payload_id, *payload) for payload_id, payload in enumerate(payloads)]


def _generate_reference_payloads(rng: random.Random, loads: list[tuple]) -> list[tuple]:
    payloads = [(FIRST_DAY + timedelta(days=NUM_DAYS), body) for body in BAD_BODIES]
    fuels = [
        {"code": " ZZ", "name": "Zed"},
        {"code": "H2", "name": None},
        {"code": "U91"},
        None,
    ]
    for fetched_at, chunk in _chunk_by_load(rng, loads):
        items = [
            {
                **dict(zip(STATION_FIELDS, attributes)),
                "location": lat and {"latitude": lat, "longitude": lon},
            }
            for *attributes, lat, lon in chunk
        ]
        document = {"fueltypes": {"items": fuels}, "stations": {"items": items}}
        payloads.append((fetched_at, _as_json(rng, document)))
    return [(payload_id, *payload) for payload_id, payload in enumerate(payloads)]


def _generate_csv_extracts(
    rng: random.Random, prices: list[tuple], loads: list[tuple]
) -> list[tuple]:
    edge_case_prices = [
        ("1", "U91", price, "x", FIRST_DAY)
        for price in ("1,5", "n/a", "1e9", " 1.005 ")
    ]
    files = [
        ("prices.csv", FIRST_DAY, None),
        ("prices.csv", FIRST_DAY, ",".join(PRICE_FIELDS)),
    ]
    for name, fields, rows in (
        ("prices.csv", PRICE_FIELDS, [*prices[::20], *edge_case_prices]),
        ("stations.csv", STATION_FIELDS, loads),
    ):
        for loaded_at, chunk in _chunk_by_load(rng, rows):
            files.append((name, loaded_at, _as_csv(rng, fields, chunk)))
    return [(file_id, *file) for file_id, file in enumerate(files)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return rows by raw table name. Station 7 is a hot key with a third of the prices and requests."""
    rng = random.Random(seed)
    prices = [_random_price_row(rng) for _ in range(3000)]
    prices += rng.sample(prices, 200)
    loads = _generate_station_loads(rng)

    def make_requests(*samplers) -> list[tuple]:
        return [
            (
                request_id,
                _random_timestamp(rng),
                *(value for sampler in samplers for value in sampler()),
            )
            for request_id in range(80)
        ]

    def one_of(*values):
        return lambda: [rng.choice(values)]

    sort_options = (
        one_of("price", " Distance", "distance", None),
        one_of("true", "FALSE ", "no", None),
    )
    radii = one_of("5", " 5 ", "2", "1.5", "0", "60", "30000", "-1", "5km", "NaN", None)
    locations = one_of(
        "002000", "2000", " 2150", "TOWN", "west  ville", "ÖRNBY", "ornby", "", None
    )
    return {
        "prices_raw": prices,
        "stations_raw": [row for row in loads if row[-1] == loads[-1][-1]],
        "station_loads": loads,
        "fuel_types": FUEL_TYPES,
        "brand_entities": BRAND_ENTITIES,
        "price_payloads": _generate_price_payloads(rng, prices),
        "reference_payloads": _generate_reference_payloads(rng, loads),
        "csv_extracts": _generate_csv_extracts(rng, prices, loads),
        "nearby_requests": make_requests(
            one_of(*FUELS), lambda: rng.choice(COORDINATES), radii, *sort_options
        ),
        "location_requests": make_requests(one_of(*FUELS), locations, *sort_options),
        "station_requests": make_requests(lambda: [_random_station_code(rng)]),
    }
