"""Compare Spark results with plain SQL run by DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point rounding can't change their order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: list[tuple], expected) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    found = sort_rows(found)
    expected = sort_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert found_row == expected_row or all(
            map(_values_equal, found_row, expected_row)
        ), f"found {found_row}\nexpected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql` in DuckDB."""
    with open_tables(data_dir) as conn:
        expected = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} are not {expected.columns}"
        assert_same_rows(rows_of(df), expected.fetchall())
