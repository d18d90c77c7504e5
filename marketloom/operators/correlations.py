"""Correlation matrices of stock return series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.kernels.correlation import pairwise_correlation
from marketloom.operators.skew import with_group_totals
from marketloom.operators.tiles import (
    TILE_SIZE,
    expand_rows,
    build_matrix_tiles,
    align_series,
)
from marketloom.runtime import checkpointed


def compute_upper_correlations(
    stocks: DataFrame,
    by: Sequence[str],
    max_stocks: int | None = None,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Compute pairwise correlations of the packed `series` per group, for ``asset_a <= asset_b``.

    Each pair uses the `n_dates` dates common to both stocks. `correlation` is null if there are
    fewer than two, or if either series is constant over them. Group sizes are counted unless
    `max_stocks` provides an upper bound.
    """
    if max_stocks is None:
        n_stocks = F.count("*").alias("n_stocks")
        stocks = with_group_totals(checkpointed(stocks), by, [n_stocks], ["asset_id"])
    group_size = F.col("n_stocks") if max_stocks is None else F.lit(max_stocks)
    schema = "asset_a bigint, asset_b bigint, n_dates bigint, correlation double"
    return expand_rows(
        build_matrix_tiles(stocks, by, group_size, side), by, _correlate_tile, schema
    )


def compute_correlation_matrix(
    stocks: DataFrame, by: Sequence[str], max_stocks: int | None = None
) -> DataFrame:
    """Return the full symmetric matrix: `compute_upper_correlations` and its transpose."""
    pair_sql = "struct(asset_a, asset_b)"
    transposed_sql = "struct(asset_b AS asset_a, asset_a AS asset_b)"
    return compute_upper_correlations(stocks, by, max_stocks).selectExpr(
        *by,
        f"inline(array_distinct(array({pair_sql}, {transposed_sql})))",
        "n_dates",
        "correlation",
    )


def _correlate_tile(left: pa.StructArray, right: pa.StructArray) -> Iterator[dict]:
    stocks = pa.concat_arrays([left, right])
    ids, (_, returns) = np.asarray(stocks.field("asset_id")), align_series(stocks)
    rows = np.arange(len(left))
    columns = np.arange(len(left), len(stocks)) if len(right) else rows
    n_dates, correlations = pairwise_correlation(returns[rows], returns[columns])
    upper_mask = rows[:, None] <= columns
    yield {
        "asset_a": np.minimum.outer(ids[rows], ids[columns])[upper_mask],
        "asset_b": np.maximum.outer(ids[rows], ids[columns])[upper_mask],
        "n_dates": n_dates[upper_mask],
        "correlation": pa.array(correlations[upper_mask], from_pandas=True),
    }
