"""Test helpers for comparing Spark results with expected rows or DuckDB queries, and for inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return non_float_key, tuple(
        value if isinstance(value, float) else math.inf for value in row
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    # Tiny p-values must match on relative tolerance; allow absolute rounding error only when one side is exactly 0.
    return math.isclose(
        actual,
        expected,
        rel_tol=tolerance,
        abs_tol=1e-12 if 0.0 in (actual, expected) else 1e-290,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query in an in-process DuckDB, with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, column types and rows match the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert [(name, _SQL_TYPES[dtype]) for name, dtype in actual.dtypes] == [
        (name, str(dtype))
        for name, dtype in zip(expected.columns, expected.types, strict=True)
    ]
    assert_rows_equal(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write and checkpoint inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = ClassicDataFrame.checkpoint

    def spy_write(writer: DataFrameWriter, *args: object, **options: object) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        with patch.object(ClassicDataFrame, "checkpoint", spy_checkpoint):
            yield plans


def find_file_scans(plans: Iterable[str], substring: str) -> list[str]:
    """Return the FileScan lines in `plans` that contain `substring`, excluding scans under a cached relation."""
    scans, cache_depth = [], math.inf
    for line in (line for plan in plans for line in plan.splitlines()):
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth <= cache_depth:
            cache_depth = depth if "InMemoryRelation" in line else math.inf
            scans += [line] * ("FileScan" in line and substring in line)
    return scans


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing every executor by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
