"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from chalkline.definitions import render_definition


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(
    monkeypatch: pytest.MonkeyPatch, on_plan: Callable[[str], object]
) -> None:
    """Call ``on_plan`` with the plan of each checkpoint and write, which the final plan omits."""
    original_checkpoint = ClassicDataFrame.checkpoint
    original_write = DataFrameWriter.parquet

    def checkpoint_spy(df):
        on_plan(get_executed_plan(df))
        return original_checkpoint(df)

    def write_spy(writer, path):
        on_plan(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with a key that is null-safe and tolerates floating-point error."""
    return sorted(records, key=_sort_key)


def _sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [[(type(value).__name__, value) for value in non_floats], rounded_floats]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(
        result.toArrow(),
        connect(data_dir).sql(render_definition(name)).to_arrow_table(),
    )
