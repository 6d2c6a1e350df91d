"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from careflow.plans.analysis import sql as analysis
from careflow.plans.medallion import sql as medallion
from careflow.plans.network import sql as network
from careflow.plans.quality import sql as quality
from careflow.plans.reports import sql as reports
from careflow.plans.upkeep import sql as upkeep
from careflow.streaming import sql as streaming


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    modules = (medallion, analysis, quality, reports, upkeep, network, streaming)
    return next(
        filter(None, (getattr(m, job_name.upper(), None) for m in modules)), None
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows_equal(found: DataFrame | pa.Table, wanted: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = to_sorted_rows(found)
    expected_rows = sorted(map(tuple, wanted), key=_sort_key)
    for row, expected in zip(actual_rows, expected_rows):
        assert len(row) == len(expected), f"{row} != {expected}"
        assert row == expected or all(
            map(_is_close, row, expected)
        ), f"{row} != {expected}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert df.dtypes == [
        (f.name, from_arrow_type(f.type).simpleString()) for f in expected.schema
    ]
    assert expected.num_rows > 0, "the data does not exercise the statement"
    assert_rows_equal(df, to_sorted_rows(expected))
