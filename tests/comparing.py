"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import importlib
import math
from collections.abc import Iterable
from importlib.util import find_spec

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.queries.catalogue import Query
from tillroll.sources.schemas import TABLE_TYPES
from tillroll.sources.tables import get_table_path


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            connection.read_parquet(get_table_path(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(statement))


def normalize_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with timestamps converted to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def records(df: DataFrame) -> list[dict]:
    """Return rows as dictionaries, with values converted by :func:`normalize_rows`."""
    return [dict(zip(df.columns, row)) for row in normalize_rows(df)]


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual_rows = sorted(normalize_rows(actual), key=_order)
    expected_rows = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _equal(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal."""
    assert actual.column_names == expected.column_names
    assert [*map(_kind, actual.schema.types)] == [*map(_kind, expected.schema.types)]
    assert_rows_equal(actual, normalize_rows(expected))


def _kind(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {_kind(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _order(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_equal, left, right))
    return left == right
