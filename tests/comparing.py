"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | duckdb.DuckDBPyRelation


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = _normalize_result(df.selectExpr(*columns) if columns else df)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: DataFrame, expected: Result) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    actual_table = _normalize_result(actual)
    expected_table = _normalize_result(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\ninstead of\n{expected_table.schema}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-12,
                atol=1e-12,
                err_msg=name,
            )
            assert actual_table[name].is_null() == expected_table[name].is_null(), name
        else:
            assert actual_table[name] == expected_table[name], _first_difference(
                actual_table, expected_table
            )


def _normalize_result(result: Result) -> pa.Table:
    """Convert a result to a sorted Arrow table, with timezone-naive UTC timestamps and decimals cast to doubles."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    normalized = pa.table(
        [_normalize_column(column) for column in table.columns], table.column_names
    )
    return normalized.sort_by([(name, "ascending") for name in normalized.column_names])


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    return (
        column.cast(pa.string()).cast(pa.float64())
        if pa.types.is_decimal(column.type)
        else column
    )


def _first_difference(actual: pa.Table, expected: pa.Table) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{left}\ninstead of\n{right}" for left, right in row_pairs if left != right
    )
