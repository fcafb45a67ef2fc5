"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TABLES = (
    "impressions",
    "bid_requests",
    "history_lines",
    "request_lines",
    "score_log",
    "tag_vocabulary",
    "model_weights",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_numpy_by_row_id(df: DataFrame, *columns: str) -> np.ndarray:
    """Collect one column as a vector, or several as a matrix, sorted by ``row_id``."""
    values = (
        df.select("row_id", *columns).toArrow().sort_by("row_id").drop_columns("row_id")
    )
    return np.column_stack(values.columns) if len(columns) > 1 else values[0].to_numpy()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else map(tuple, side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the schema and rows match those of a DuckDB query on the tables in ``folder``."""
    with connect(folder) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
