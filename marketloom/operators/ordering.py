"""Row indexing and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_index(keys: Sequence[str], *order_by: Column | str) -> Column:
    """Return a zero-based row index per group. Group size must be bounded, e.g. one asset's dates."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1


def with_global_row_index(
    df: DataFrame, order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add `pos`, a zero-based row index over the whole table.

    `block` must split the sort order into contiguous ranges of bounded size. Rows are indexed
    within their block and offset by the total size of the preceding blocks, so only the block
    sizes go through a single partition.
    """
    blocked_df = df.withColumn("_block", block)
    block_sizes = blocked_df.groupBy("_block").count().coalesce(1)
    block_offsets = block_sizes.selectExpr(
        "_block", "sum(count) OVER (ORDER BY _block) - count AS _start"
    )
    return (
        blocked_df.withColumn("pos", row_index(["_block"], *order_by))
        .join(block_offsets, "_block")
        .select(*df.columns, (F.col("_start") + F.col("pos")).alias("pos"))
    )


def take_every_nth(
    df: DataFrame, keys: Sequence[str], order_by: str, interval: int
) -> DataFrame:
    """Keep rows 0, `interval`, 2 * `interval` and so on of each group."""
    if interval < 1:
        raise ValueError("interval must be positive")
    indexed_df = df.withColumn("_pos", row_index(keys, order_by))
    return indexed_df.filter(F.col("_pos") % interval == 0).drop("_pos")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Keep the first `k` rows per group, or overall without `keys`, ranked from 1 in `rank_column`.

    Spark limits each group to `k` rows before the shuffle, so large groups do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be positive")
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= k)
