"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vulnlake.schemas import TABLE_SCHEMAS
from vulnlake.sql_definitions import build_sql_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return the result."""
    with connect(data_dir) as connection:
        return connection.sql(build_sql_statement(name)).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return _to_arrow(data).to_pylist()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row tuple, rounding floats to 12 significant digits."""
    return Counter(tuple(map(comparable, row.values())) for row in records(data))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _columns(table: pa.Table) -> list[str]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{format_type(data_type.value_type)}>"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [f"{field.name} {format_type(field.type)}" for field in table.schema]


def comparable(value: object) -> object:
    """Normalize a value to the hashable, rounded form used by :func:`to_multiset`."""
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(comparable, value))
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    return value
