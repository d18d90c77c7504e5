"""Streaming sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.tables import SCHEMAS, read_table, get_table_path

DEFAULT_REPLAY_BATCHES = 3

# The columns that define the arrival order of each table's rows.
ARRIVAL_ORDER_COLUMNS = {
    "price_ticks": ("received_at", "tick_id"),
    "market_bars": ("bar_id",),
    "bar_files": ("file_id",),
    "timing_calls": ("bar_date", "asset_id"),
    "weight_updates": ("run_id", "asset_id"),
}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_dir: str,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in about `batches` micro-batches, to backfill a live table.

    A table with at least `batches` files is streamed in place. Otherwise its rows are copied
    unchanged to the new folder `landing_dir`, range-partitioned by arrival order.
    """
    df = read_table(spark, data_dir, table_name)
    if (num_files := len(df.inputFiles())) >= batches:
        return read_table_stream(
            spark,
            get_table_path(data_dir, table_name),
            table_name,
            num_files // batches,
        )
    files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / batches))
    df.repartitionByRange(
        batches * files_per_batch, *ARRIVAL_ORDER_COLUMNS[table_name]
    ).write.parquet(landing_dir)
    return read_table_stream(spark, landing_dir, table_name, files_per_batch)
