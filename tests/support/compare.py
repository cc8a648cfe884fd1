"""Helpers for order-independent result comparison and querying test tables with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from slatecraft.sources.tables import SCHEMAS, get_table_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if Path(get_table_path(data_dir, name)).exists():
                conn.sql(
                    f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
                )
        return conn.sql(sql).to_arrow_table().to_pylist()


def _sort_key(row: dict) -> tuple[list, list]:
    values = [row[name] for name in sorted(row)]
    non_floats = [str(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5g}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance=1e-9
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)
