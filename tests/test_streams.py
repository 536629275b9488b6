"""Streaming jobs produce the expected output regardless of batch boundaries, restarts and replays."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from pricemart.catalog import JOBS
from tests.awkward_feeds import FIRST_DAY
from tests.builders import append_raw_files

# Index of the arrival timestamp column in each incrementally loaded table.
ARRIVAL_TIME_INDEX = {
    "prices_raw": -1,
    "station_loads": -1,
    "price_payloads": 2,
    "nearby_requests": 1,
    "station_requests": 1,
}
STREAM_INPUTS = {
    "stream_current_prices": ["prices_raw"],
    "stream_daily_fact": ["prices_raw"],
    "stream_daily_summary": ["prices_raw"],
    "stream_hourly_activity": ["prices_raw"],
    "stream_nearby_cheapest": ["nearby_requests"],
    "stream_new_prices": ["price_payloads"],
    "stream_price_jump_alerts": ["prices_raw"],
    "stream_quote_updates": ["prices_raw", "station_requests"],
    "stream_station_snapshot": ["station_loads"],
}


def filter_by_arrival_day(
    tables: dict, table_name: str, start_day: float, end_day: float
) -> dict:
    start, end = (FIRST_DAY + timedelta(days=day) for day in (start_day, end_day))
    return {
        table_name: [
            row
            for row in tables[table_name]
            if start <= row[ARRIVAL_TIME_INDEX[table_name]] < end
        ]
    }


def read_last_watermark(warehouse, stream_name: str) -> datetime:
    """Return the latest watermark recorded in the stream's checkpoint."""
    offsets_dir = Path(warehouse.stream_checkpoint(stream_name), "offsets")
    latest_file = max(offsets_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    watermark_ms = json.loads(latest_file.read_text().splitlines()[1])[
        "batchWatermarkMs"
    ]
    return datetime.fromtimestamp(watermark_ms / 1000, UTC).replace(tzinfo=None)


def test_quote_stream_does_not_checkpoint_prices(spark, tmp_path, warehouse):
    # Synthetic data: one price for each of 50,000 stations, and a request for one of them.
    timestamps = "05/03/2024 10:30:00", "2024-03-05 11:00"
    prices = [(code, "U91", 150 + code % 90, *timestamps) for code in range(50_000)]
    data_dir = append_raw_files(
        tmp_path, prices_raw=prices, station_requests=[(1, "2024-03-05 10:00", "7")]
    )
    updates = JOBS["stream_quote_updates"](spark, data_dir, warehouse.root)
    assert [(row.request_id, row.price) for row in updates.collect()] == [(1, 157)]
    checkpoint_paths = Path(warehouse.stream_checkpoint("quote_updates")).rglob("*")
    assert sum(
        path.stat().st_size for path in checkpoint_paths if path.is_file()
    ) < 10 * len(prices)
