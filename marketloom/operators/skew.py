"""Skew-resistant joins for data in which a single key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.draws import random_bucket

MAX_SALT_BUCKETS = 1024
ROWS_PER_SALT_BUCKET = 4096
MAX_SALTED_KEYS = 100_000
MAX_BROADCAST_ROWS = 200_000


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    Rows are salted by `spread_by`, and the aggregates are replicated to the salt buckets in use.
    """
    salted_rows = rows.withColumn("_lane", random_bucket(MAX_SALT_BUCKETS, *spread_by))
    replicated_totals = (
        salted_rows.groupBy(*keys)
        .agg(*aggregates, F.collect_set("_lane").alias("_lane"))
        .withColumn("_lane", F.explode("_lane"))
    )
    return salted_rows.join(replicated_totals, [*keys, "_lane"]).drop("_lane")


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> bool:
    """Check, with one aggregation, whether any key of `rows` needs more than one salt bucket."""
    return (
        not rows.groupBy(*keys).count().filter(F.col("count") > rows_per_lane).isEmpty()
    )


def salted(
    skewed: DataFrame,
    bounded: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    tally: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to a table with hot keys and to one with a bounded number of rows per key.

    A hot key gets one salt bucket per `rows_per_lane` rows of `skewed`, assigned by `spread_by`,
    and its rows in `bounded` are replicated to every bucket. Other keys are not replicated. Only
    the `MAX_SALTED_KEYS` hottest keys are broadcast; the rest are too small a share to need salting.

    If `skewed` is expensive to read, pass a `tally` with the key of each of its rows to count instead.
    """
    hot_keys = F.broadcast(
        (skewed if tally is None else tally)
        .groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(*) / {rows_per_lane})) AS _lanes"))
        .filter("_lanes > 1")
        .orderBy(F.desc("_lanes"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    row_salt = random_bucket(F.expr("coalesce(_lanes, 1)"), *spread_by)
    exploded_salts = F.expr("explode(sequence(0, coalesce(_lanes, 1) - 1))")
    return (
        skewed.join(hot_keys, list(keys), "left")
        .withColumn("_salt", row_salt)
        .drop("_lanes"),
        bounded.join(hot_keys, list(keys), "left")
        .withColumn("_salt", exploded_salts)
        .drop("_lanes"),
    )


def salted_join(
    skewed: DataFrame,
    bounded: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    how: str = "inner",
    tally: DataFrame | None = None,
) -> DataFrame:
    """Salt both sides and run a sort-merge join, which can spill. `how` must be inner or a left join."""
    left, right = salted(skewed, bounded, keys, spread_by, rows_per_lane, tally)
    return left.hint("merge").join(right, [*keys, "_salt"], how).drop("_salt")


def can_broadcast(rows: int) -> bool:
    """Check whether a narrow table with this row count is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def lookup(
    skewed: DataFrame,
    table: DataFrame,
    table_rows: int,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    tally: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow lookup `table` with a known row count.

    Up to `MAX_BROADCAST_ROWS`, the table is broadcast to avoid shuffling `skewed`; larger tables
    use a salted join. Both strategies return the same rows.
    """
    if can_broadcast(table_rows):
        return skewed.join(F.broadcast(table), list(keys), how)
    return salted_join(skewed, table, keys, spread_by, how=how, tally=tally)
