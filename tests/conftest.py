"""Shared test fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pricemart.analytics import competition
from pricemart.operators import evaluation, graph, joins, neighbours, ranking
from pricemart.session import build_session
from pricemart.sources.warehouse import Warehouse
from tests.awkward_feeds import generate_edge_case_tables
from tests.builders import append_raw_files

_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "Australia/Sydney",
    # On a few thousand rows, the optimizing JIT compiler costs far more time than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    catalog_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session("local[*]", _SETTINGS | catalog_config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample feeds for about 300 stations."""
    data_root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the sample data's folder"
    )
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    """Write the edge-case tables to a temporary data directory and return its path."""
    return append_raw_files(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="class")
def as_if_large() -> Iterator[None]:
    """Lower every size threshold so that small inputs exercise the large-input code paths."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(evaluation, "SMALL_BYTES", -1)
        monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 5)
        monkeypatch.setattr(joins, "FAN_OUT_ROWS_PER_SALT", 3)
        monkeypatch.setattr(ranking, "WINDOW_ROWS", 2)
        monkeypatch.setattr(neighbours, "CROWDED_POINTS", 3)
        monkeypatch.setattr(neighbours, "WHOLE_CELL_POINTS", 3)
        monkeypatch.setattr(competition, "HISTOGRAM_STATIONS", 3)
        monkeypatch.setattr(graph, "EDGES_PER_LANE", 2)
        yield


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request) -> None:
    """Run a test twice: with the default thresholds and with the large-input code paths forced."""
    if request.param == "large_plan":
        request.getfixturevalue("as_if_large")
