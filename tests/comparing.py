"""Helpers for comparing results against DuckDB and pure Python reference implementations."""

import math
import random
import string
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_records(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as timezone-aware UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain None and NaN."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles with a small tolerance."""
    actual = actual_df.toArrow()
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    is_double = [pa.types.is_float64(field.type) for field in actual.schema]
    for actual_row, expected_row in zip(
        to_sorted_records(actual), to_sorted_records(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row, is_double)
        ), f"{actual_row} is not {expected_row}"


def expected_synthetic_values(row_id: int, batch_size: int) -> tuple:
    """Compute a row's six synthetic values directly from their definitions."""
    rng = random.Random(row_id)
    random_value = rng.randrange(batch_size + 1)
    letters = [string.ascii_letters[rng.randrange(52)] for _ in range(50)]
    numbers = (
        (row_id - 1) / batch_size,
        abs(row_id - (batch_size > 1)),
        random_value % batch_size,
    )
    return (
        *(float(np.float32(float(number))) for number in numbers),
        "".join(letters),
        " " * (49 - row_id) + str(row_id),
        "x" * 50,
    )


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    utc_type = pa.timestamp("us", "UTC")
    return [
        (f.name, str(utc_type if getattr(f.type, "tz", None) else f.type))
        for f in table.schema
    ]


def _sort_key(value) -> tuple:
    if value is None:
        return (2, 0)
    if isinstance(value, datetime):
        return (0, value.timestamp())
    return (1, 0) if value != value else (0, value)


def _values_match(found, wanted, inexact: bool) -> bool:
    if _sort_key(found) == _sort_key(wanted):
        return True
    both_non_null = found is not None and wanted is not None
    return (
        inexact
        and both_non_null
        and math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    )
