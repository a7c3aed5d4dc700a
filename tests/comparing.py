"""Helpers for comparing Spark results with independently computed expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import forecourt
from forecourt.sources.tables import TABLE_SCHEMAS

SQL_FILES = {
    file.stem: file
    for file in sorted(Path(forecourt.__file__).parent.glob("*/sql/*.sql"))
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error caused by summation order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    assert_same_rows(actual, expected.fetchall())


def read_sql(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under `directory`, to check that a job did not rewrite it."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*.parquet")
    }


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7f}" if isinstance(value, float) else "" for value in row
    ]
