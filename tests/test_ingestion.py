"""Tests for API response parsing, CSV ingestion and extract round trips."""

import csv
import json
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from pricemart.plans import extract, handover, load
from pricemart.sources import payloads
from pricemart.sources.csv_files import parse_csv_records
from pricemart.sources.feeds import Feeds
from pricemart.sources.schemas import STATION_FIELDS
from tests import by_hand
from tests.builders import make_dataframe, append_raw_files
from tests.comparison import assert_rows, collect_sorted_rows

FETCHED_AT = datetime(2024, 3, 5, 6)


def decode(spark, bodies):
    payload_rows = [
        (payload_id, "prices", FETCHED_AT, body)
        for payload_id, body in enumerate(bodies)
    ]
    return payloads.decode(
        make_dataframe(spark, "price_payloads", payload_rows), payloads.PRICES
    )


def test_decode_assigns_payload_status(spark):
    # Synthetic payloads; most are intentionally invalid.
    valid_body = '{"prices": [{"price": 1}]}'
    bodies_by_status = {
        "failed": [None, "", " \r\n\t"],
        "malformed": [
            "<html></html>",
            valid_body[:-1],
            valid_body + "}",
            valid_body + valid_body,
            valid_body + " trailing",
            valid_body.replace('"', "'"),
            valid_body.replace("1", "NaN"),
            valid_body.replace("1", "01"),
            valid_body.replace("1", '"raw\nbreak"'),
        ],
        "empty": [
            "null",
            "5",
            '"text"',
            f"[{valid_body}]",
            '{"prices": 5}',
            '{"prices": [null]}',
            valid_body.title(),
        ],
        "ok": [valid_body, f"\n{valid_body}\n", '{"prices": [5]}'],
    }
    expected = [
        (body, status) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    assert_rows(
        decode(spark, [body for body, _ in expected]).select("body", "status"), expected
    )


def test_decode_preserves_original_value_formatting(spark):
    body = r"""{"note": "a \"1\" \\", "prices": [
        {"stationcode": 412.0, "fueltype": "é 1e3", "price": 1.50, "lastupdated": true},
        null, 7, {"price": -1E+3, "stationcode": 117105718000.123456789012}]}"""
    assert_rows(
        payloads.flatten_prices(decode(spark, [body])).drop("payload_id", "fetched_at"),
        [
            (1, "412.0", "é 1e3", "1.50", "true"),
            (3, None, None, None, None),
            (4, "117105718000.123456789012", None, "-1E+3", None),
        ],
    )


def test_large_payload_with_long_string_is_not_truncated(spark):
    long_text = 'a"b\\' * 50_000
    body = json.dumps(
        {
            "prices": [{"fueltype": "U91"}] * 30_000
            + [{"fueltype": long_text, "price": 1.5}]
        }
    )
    last_record_df = payloads.flatten_prices(decode(spark, [body])).where(
        "price IS NOT NULL"
    )
    assert_rows(
        last_record_df.select("position", "fueltype", "price"),
        [(30_001, long_text, "1.5")],
    )


def test_archive_round_trips_valid_payloads(spark, awkward, awkward_dir, warehouse):
    statuses = extract.archive_payloads(spark, awkward_dir, warehouse.root).collect()
    bodies = {
        (endpoint, payload_id): body
        for payload_id, endpoint, _, body in awkward["price_payloads"]
    }
    bodies |= {
        ("reference", payload_id): body
        for payload_id, _, body in awkward["reference_payloads"]
    }
    valid_keys = [
        (row.endpoint, row.payload_id) for row in statuses if row.status == "ok"
    ]

    extract.archive_payloads(spark, awkward_dir, warehouse.root)
    archive_df = spark.read.text(f"{warehouse.root}/archive", recursiveFileLookup=True)
    records = [json.loads(line) for (line,) in archive_df.collect()]
    assert len(records) == len(valid_keys)
    archived_documents = {
        (record["endpoint"], record["payload_id"]): record["document"]
        for record in records
    }
    assert archived_documents == {key: json.loads(bodies[key]) for key in valid_keys}
    assert warehouse.read("quarantine", "malformed_payloads").count() == 4


def test_station_csv_preserves_values_and_overwrites_previous_extract(
    spark, awkward_dir, warehouse
):
    extract.extract_stations(spark, awkward_dir, warehouse.root)
    stations_df = extract.extract_stations(spark, awkward_dir, warehouse.root).select(
        *STATION_FIELDS
    )
    record_counts = Counter()
    for path in Path(warehouse.root, "stations.csv").rglob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = map(tuple, csv.reader(file))
        assert header == STATION_FIELDS
        record_counts.update(records)
    assert record_counts == Counter(
        tuple(value or "" for value in row) for row in collect_sorted_rows(stations_df)
    )


def test_extracts_saved_response_files(spark, tmp_path, warehouse):
    response_files = {
        "reference/list.json": json.dumps(
            {"stations": {"items": [{"code": 1}, {"code": "2"}]}}, indent=2
        ),
        "prices/monday/all.json": '{"prices": [{"stationcode": "1", "price": 1.5}, {}, {}]}',
        "prices_new/cut_off.json": '{"prices": [',
    }
    for name, body in response_files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(body)
    assert_rows(
        extract.extract_response_files(spark, str(tmp_path), warehouse.root),
        [("stations", "csv", 2), ("prices", "csv", 3), ("prices_new", "json", 0)],
    )


def test_csv_parsing_matches_python_parser(spark):
    # Synthetic records; some intentionally have the wrong number of fields.
    lines = [
        "a,b",
        '"x\r\ny\nz","say ""hi"", then go"',
        ' 007 ,5" pipe',
        '#1,"ends in \\"',
        ',""',
        '"""",""""""',
        "",
        "   ",
        "one",
        "one,two,",
        'long,"' + 'a,""' * 30_000 + '"',
    ]
    contents = ["\n".join(lines), "\r\n".join(lines) + "\r\n", "a,b", "", None]
    files_df = make_dataframe(
        spark,
        "csv_extracts",
        [(1, "any.csv", FETCHED_AT, content) for content in contents],
    )
    expected = [record for content in contents for record in by_hand.parse_csv(content)]
    parsed_df = parse_csv_records(files_df, ["a", "b"])
    assert_rows(
        parsed_df.where("problem IS NULL").select("a", "b"),
        [row for row in expected if len(row) == 2],
    )
    assert_rows(
        parsed_df.where("problem IS NOT NULL").select("record"),
        [("   ",), ("one",), ("one,two,",)] * 2,
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (load.load_raw_prices, by_hand.accepted_prices),
        (load.load_raw_stations, by_hand.accepted_stations),
    ],
)
def test_loads_sample_extracts(spark, sample_dir, job, expected):
    extracts = collect_sorted_rows(Feeds(spark, sample_dir).read("csv_extracts"))
    assert_rows(job(spark, sample_dir), expected(extracts))


def test_each_price_file_is_loaded_once(spark, awkward, tmp_path, warehouse):
    extracts = awkward["csv_extracts"]
    load.load_raw_prices(
        spark, append_raw_files(tmp_path, csv_extracts=extracts[::2]), warehouse.root
    )
    raw_df = load.load_raw_prices(
        spark, append_raw_files(tmp_path, csv_extracts=extracts[1::2]), warehouse.root
    )

    accepted_rows = by_hand.accepted_prices(extracts)
    assert_rows(raw_df, accepted_rows)
    input_count = sum(
        len(by_hand.parse_csv(content))
        for _, name, _, content in extracts
        if name == "prices.csv"
    )
    assert warehouse.read("quarantine", "price_records").count() == input_count - len(
        accepted_rows
    )


def test_older_station_load_does_not_overwrite_newer_load(spark, awkward, warehouse):
    extracts = awkward["csv_extracts"]
    latest_rows = by_hand.accepted_stations(extracts)
    older_files_df = make_dataframe(
        spark,
        "csv_extracts",
        [file for file in extracts if file[2] < latest_rows[0][-1]],
    )
    load.load_station_files(older_files_df, warehouse)
    load.load_station_files(make_dataframe(spark, "csv_extracts", extracts), warehouse)
    assert_rows(load.load_station_files(older_files_df, warehouse), latest_rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_lookup_csv_exported_from_spreadsheet(tmp_path, warehouse, line_end):
    rows = [("#007", ' Gas, "Süper" \\', None), (" E10 ", "two\nlines", "last ")]
    path = tmp_path / "fuel_types.csv"
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        header = ("fueltype_code", "fueltype_name", "product_category")
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    assert_rows(
        load.load_lookups({"fuel_types": str(path)}, warehouse)["fuel_types"], rows
    )


def test_lookup_with_duplicate_key_fails_before_write(tmp_path, warehouse):
    path = tmp_path / "fuel_types.csv"
    path.write_text(
        "fueltype_code,fueltype_name,product_category\r\nU91,One,A\r\nU91,Two,A\r\n"
    )
    with pytest.raises(ValueError, match="fuel_types.fueltype_code fails unique"):
        load.load_lookups({"fuel_types": str(path)}, warehouse)
    assert not warehouse.table("bronze", "fuel_types").exists()


def test_decode_rejects_trailing_content_and_counts_scalar_elements(spark):
    # Synthetic payloads; the first two are intentionally malformed.
    bodies = ['{"prices":[{"price":1}]},"x":1', '1,"a":2', '{"prices":["",1,null]}']
    assert_rows(
        decode(spark, bodies).select("payload_id", "status", "element_count"),
        [(0, "malformed", 0), (1, "malformed", 0), (2, "ok", 2)],
    )


def test_malformed_station_records_from_each_load_are_quarantined_once(
    spark, warehouse
):
    # Synthetic files; the last record in each intentionally has too few fields.
    header = ",".join(STATION_FIELDS)
    files = [
        (day, "stations.csv", datetime(2024, 3, day), f"{header}\n{header}\nday,{day}")
        for day in (3, 2, 1)
    ]
    for batch in (files[:2], files, files):
        raw_df = load.load_station_files(
            make_dataframe(spark, "csv_extracts", batch), warehouse
        )
    assert_rows(raw_df, [(*STATION_FIELDS, datetime(2024, 3, 3))])
    rejected_df = warehouse.read("quarantine", "station_records").select(
        "file_id", "record"
    )
    assert_rows(rejected_df, [(1, "day,1"), (2, "day,2"), (3, "day,3")])


def test_handover_is_idempotent_after_interruption(
    spark, tmp_path, warehouse, monkeypatch
):
    # Synthetic payloads that intentionally include one unparseable price and two failed API calls.
    days = [datetime(2024, 3, day) for day in (1, 2, 3)]
    price_bodies = [
        '{"prices": [{"price": 1}, {"price": 1}, {"price": "1,5"}]}',
        '{"prices": [{}]}',
        "<html>",
    ]
    station_bodies = [
        None,
        json.dumps(
            {"stations": {"items": [{"address": "two\r\nlines"}, {"name": "cr\r"}]}}
        ),
    ]
    data_dir = append_raw_files(
        tmp_path,
        price_payloads=[
            (n, "prices", day, body)
            for n, (day, body) in enumerate(zip(days, price_bodies))
        ],
        reference_payloads=[
            (n, day, body) for n, (day, body) in enumerate(zip(days, station_bodies))
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(handover, "_counts", Mock(side_effect=InterruptedError))
        handover.extract_handover(spark, data_dir, warehouse.root)
    for _ in range(2):
        assert_rows(
            handover.extract_handover(spark, data_dir, warehouse.root),
            [
                ("prices", days[0], "loaded", 3, 2, 1, 2),
                ("prices", days[1], "loaded", 1, 1, 0, 3),
                ("prices", days[2], "skipped", 1, 0, 0, 3),
                ("stations", days[0], "skipped", 0, 0, 0, 0),
                ("stations", days[1], "loaded", 2, 2, 0, 2),
            ],
        )
    assert (
        spark.read.csv(f"{warehouse.root}/handover/prices.csv", header=True).count()
        == 1
    )
