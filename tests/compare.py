"""Helpers for running SQL in DuckDB and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared within `tolerance`. The remaining columns are used as
    the sort key, so they must uniquely identify a row.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in exact_columns:
            assert actual[name].equals(expected[name]), name
        else:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Return the values of `column`, sorted by `order_by` (default: the column itself)."""
    return [row[column] for row in df.orderBy(*order_by or [column]).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Return all rows as tuples, sorted by every column."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def to_sorted_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Return the rows as a pandas DataFrame sorted by asset and date."""
    pdf = df.toPandas() if isinstance(df, DataFrame) else df
    return pdf.sort_values(["asset_id", "bar_date"], ignore_index=True)
