"""Compare Spark's results with DuckDB's or with plain Python rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from pricemart.sources.schemas import RAW_SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    conn = duckdb.connect()
    for name in (*RAW_SCHEMAS, "embeddings"):
        table_path = Path(data_dir, f"{name}.parquet")
        if table_path.exists():
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return conn


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def capture_write_plans(
    check: Callable[[str], None] = lambda plan: None,
) -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block, calling ``check`` on it before writing."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(plan := physical_plan(writer._df))
        check(plan)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_equal, row, expected_row))
        )
        assert (
            matches
        ), f"found {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    _assert_same_rows(collect_sorted_rows(df), _sort_rows(expected))


def _columns_equal(one: pa.ChunkedArray, other: pa.ChunkedArray) -> bool:
    if pa.types.is_floating(one.type) and len(one) == len(other):
        return np.allclose(
            one.to_numpy(), other.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    return one.equals(other)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of a DuckDB query."""
    order_by = ", ".join(
        f'"{name}"'
        for name, _ in sorted(df.dtypes, key=lambda field: field[1] == "double")
    )
    with connect_duckdb(data_dir) as conn:
        relation = conn.sql(sql)
        types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        actual = conn.from_arrow(df.toArrow()).order(order_by).to_arrow_table()
        expected = relation.order(order_by).to_arrow_table()
    # Columnar comparison is fast; only convert to rows to report a mismatch.
    if not all(map(_columns_equal, actual.columns, expected.columns)):
        _assert_same_rows(
            *(
                [tuple(row.values()) for row in table.to_pylist()]
                for table in (actual, expected)
            )
        )
