"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(snapshot_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> str:
    return repr(
        [round(value, 4) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = (column.to_pylist() for column in table.columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = _to_sorted_tuples((df.selectExpr(*columns) if columns else df).toArrow())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.1e-8)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
