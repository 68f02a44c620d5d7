"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from boardwatch.schemas import TABLE_SCHEMAS
from boardwatch.statements import expand_statement, load_statements

STATEMENTS = load_statements()

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def fetch_table_rows(data_dir: str, table: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(expand_statement(f"SELECT * FROM {table}"))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def fetch_decoded_messages(data_dir: str) -> list[dict]:
    return fetch_table_rows(data_dir, "{{decoded_messages}}")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the columns of each shuffle in the physical plan, from the root down to the scans."""

    def visit(node) -> list[list[str]]:
        shuffles = (
            [list(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return shuffles + [columns for child in children for columns in visit(child)]

    return visit(df._jdf.queryExecution().executedPlan().initialPlan())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable[Sequence], tol=1e-9
):
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            _cells_match(*c, tol) for c in zip(row, expected_row)
        )
        assert (
            rows_match
        ), f"got {row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert actual_rows[len(expected_rows) :] == expected_rows[len(actual_rows) :] == []


def assert_matches_statement(result_df: DataFrame, job_name: str, data_dir: str):
    """Assert that the result has the same schema and rows as the job's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(STATEMENTS[job_name])
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [f"{cell:.6g}" for cell in row if isinstance(cell, float)]


def _cells_match(actual, expected, tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=tol, abs_tol=tol)
    return actual == expected
