"""Table comparison helpers that ignore row order and apply a floating-point tolerance."""

import datetime
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timezone-aware timestamps."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows that have a key."""

    def format_value(value) -> str:
        if isinstance(value, list):
            return ",".join(map(format_value, value))
        if isinstance(value, datetime.datetime):
            return str(value.timestamp())
        return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)

    return format_value(
        [value for value in row if not isinstance(value, float | list)]
    ), format_value(list(row))


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB statement."""
    expected = run_sql(statement, data_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without capturing stdout, which is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Evaluate an expression on each text and return the results keyed by text.

    Repartitioning forces the rows through a task, so they run through the same generated code as in a job instead of the interpreter.
    """
    df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), pa.string())})
    ).repartition(1)
    return dict(df.select("text", expression(col("text"))).collect())
