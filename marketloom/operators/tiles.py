"""Stock-by-stock matrices, computed tile by tile from return series stored as arrays.

Each series is shuffled once per tile rather than once per matrix entry, and no row is ever
materialized per stock pair and date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.draws import random_bucket
from marketloom.runtime import repartition_for_compute

TILE_SIZE = 128

_ROWS_PER_BATCH = 4096


def collect_series() -> Column:
    """Collect a stock's non-null returns into `series`, an array of ``(price_date, ret)`` structs."""
    return F.expr(
        "collect_list(if(ret IS NULL, NULL, struct(price_date, ret))) AS series"
    )


def align_series(stocks: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Align the stocks' `series` into sorted dates and a [stock, date] return matrix, NaN if missing."""
    series = stocks.field("series")
    dates, values = series.flatten().flatten()
    unique_dates, date_indices = np.unique(np.asarray(dates), return_inverse=True)
    returns = np.full((len(series), max(len(unique_dates), 1)), np.nan)
    returns[np.repeat(np.arange(len(series)), series.value_lengths()), date_indices] = (
        values
    )
    return unique_dates, returns


def build_matrix_tiles(
    stocks: DataFrame, by: Sequence[str], group_size: Column, tile_size: int
) -> DataFrame:
    """Split the upper triangle of each group's matrix into tiles of about `tile_size` stocks per side.

    Each output row is one tile, with the `asset_id` and `series` of its `left` and `right`
    stocks; `right` is empty on the diagonal. A task holds one tile at a time, and the matrix of a
    large group is distributed across the cluster.
    """
    blocks = (
        stocks.withColumn("_blocks", F.ceil(group_size / tile_size).cast("int"))
        .groupBy(
            *by, "_blocks", random_bucket(F.col("_blocks"), "asset_id").alias("_block")
        )
        .agg(F.expr("collect_list(struct(asset_id, series)) AS _stocks"))
        .selectExpr("*", "explode(sequence(0, _blocks - 1)) AS _partner")
        .selectExpr(
            "*",
            "least(_block, _partner) AS _row",
            "greatest(_block, _partner) AS _column",
        )
    )
    tile_key = [*by, "_row", "_column"]
    return (
        repartition_for_compute(blocks, *tile_key)
        .groupBy(*tile_key)
        .agg(F.collect_list("_stocks").alias("_sides"))
        .filter("_row = _column OR size(_sides) = 2")
        .selectExpr(
            *by, "_sides[0] AS left", "coalesce(get(_sides, 1), array()) AS right"
        )
    )


def expand_rows(
    df: DataFrame,
    by: Sequence[str],
    expand_fn: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Flat-map each row's array columns through `expand_fn`, keeping the `by` columns."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, source_indices = [], []
            for source_index, arrays in enumerate(
                zip(*batch.drop_columns(list(by)).columns)
            ):
                for columns in expand_fn(*(array.values for array in arrays)):
                    chunks.append(pa.record_batch(columns))
                    source_indices += [source_index] * len(chunks[-1])
                    if len(source_indices) >= _ROWS_PER_BATCH:
                        yield concat_with_keys(batch, source_indices, chunks)
                        chunks, source_indices = [], []
            if source_indices:
                yield concat_with_keys(batch, source_indices, chunks)

    def concat_with_keys(
        batch: pa.RecordBatch, source_indices: list[int], chunks: list
    ) -> pa.RecordBatch:
        values = pa.concat_batches(chunks)
        keys = [batch[key].take(source_indices) for key in by]
        return pa.record_batch([*keys, *values.columns], [*by, *values.column_names])

    fields = [*(df.schema[key] for key in by), *StructType.fromDDL(schema)]
    return df.mapInArrow(expand_batches, StructType(fields))


def to_nested_list_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with rows along the first axis and nested lists for the rest."""
    nested = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(np.arange(0, len(nested) + 1, length), nested)
    return nested
