"""Compare query results with expected rows, or with the result of a DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(data).columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts. Floats may differ by rounding error."""
    actual_rows = collect_tuples(actual)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_equals_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match DuckDB's result, including row order if the query is ordered."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, query)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(
        actual_table, collect_tuples(expected_table), ordered="\nORDER BY" in query
    )


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
