"""Order-insensitive assertions that compare Spark results with expected rows or SQL results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark SQL type names.
_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, (float, list, type(None)))
    ]
    rounded_floats = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return repr(exact_values), rounded_floats


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        tolerance = 1e-9 if 0 in (one, other) else 0.0
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=tolerance) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles use a relative tolerance of 1e-7."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ; (found, wanted): {mismatches[:2]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of `query` on the tables in `data_dir`."""
    connection = connect(data_dir)
    schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert actual.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(data_type, data_type))
        for name, data_type, *_ in schema
    ]
    assert_rows_equal(actual, connection.sql(query).fetchall())
