"""Sinks that fully overwrite their output, so that reruns are idempotent."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from marketloom.runtime import run_concurrently
from marketloom.sources.folders import contains_only_spark_output

_CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    _create_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Overwrite several tables under `out_dir` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the human-readable CSV report at `path` and read it back."""
    _create_overwrite_writer(rows, path).options(**_CSV_OPTIONS).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS).csv(path)


def _create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if `path` contains anything but Spark output.

    The check prevents a mistyped path from deleting unrelated files.
    """
    if not contains_only_spark_output(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run"
        )
    return rows.write.mode("overwrite")
