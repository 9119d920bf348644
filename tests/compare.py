"""Test helpers for comparing results as multisets of rows and inspecting query plans."""

import io
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from holdback.schemas import TABLE_SCHEMAS

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count each distinct row. Fractional floats keep 11 significant digits; timestamps are UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (
        table[column].to_pylist() for column in columns or table.column_names
    )
    return Counter(tuple(map(_normalize_value, row)) for row in zip(*column_values))


def _normalize_value(value: object) -> object:
    if not isinstance(value, float) or value.is_integer():
        return value
    return float(f"{value:.11g}") if value == value else "not a number"


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write in the block, including temporary tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def count_scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan ", plan, re.MULTILINE))


def connect_duckdb() -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    return connection


def run_sql(ledger_path: str, sql: str) -> pa.Table:
    with connect_duckdb() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{ledger_path}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, ledger_path: str, sql: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(ledger_path, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not extra and not missing, f"extra rows {extra}, missing rows {missing}"
    return actual.num_rows


def edit_distance(left: str, right: str, limit: int = 3) -> int:
    """Return the Levenshtein distance over code points, capped at ``limit``."""
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
        if min(costs) >= limit:
            break
    return min(costs[-1], limit)
