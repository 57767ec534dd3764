"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plotlex.sources.tables import SCHEMAS


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def read_table_rows(tables_dir: str, name: str) -> list[tuple]:
    """Read a table's rows as tuples without using Spark."""
    return _to_tuples(pq.read_table(Path(tables_dir, f"{name}.parquet")), ordered=True)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted ascending with nulls first."""
    return sorted(
        collect_rows(df), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert equal columns, types and rows, and equal row order if ``sql`` ends with ORDER BY."""
    actual = df.toArrow()
    expected = connect(tables_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    ordered = sql.splitlines()[-1].startswith("ORDER BY")
    for got, wanted in zip(_to_tuples(actual, ordered), _to_tuples(expected, ordered)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def _get_column_types(table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type) -> str:
        is_list = str(arrow_type).startswith("list")
        return f"list of {arrow_type.value_type}" if is_list else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_tuples(table, ordered: bool) -> list[tuple]:
    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    return rows if ordered else sorted(rows, key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
