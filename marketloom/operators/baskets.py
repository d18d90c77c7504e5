"""Stock baskets: date-aligned return histories, and sample windows and moments per rebalance date.

`key_cols` lists the columns that identify a basket, such as ``["basket_id"]`` or ``["market_id"]``.
Sample windows overlap, so full histories are always shuffled first and sliced into samples afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import finite_or_null
from marketloom.functions.draws import random_bucket
from marketloom.functions.finance import annualize_return
from marketloom.operators.skew import salted_join, with_group_totals
from marketloom.operators.tiles import (
    TILE_SIZE,
    expand_rows,
    build_matrix_tiles,
    to_nested_list_array,
    align_series,
    collect_series,
)
from marketloom.periods import HALF_YEARLY_SCHEDULE, RebalanceSchedule
from marketloom.runtime import checkpointed, repartition_for_compute

BASKET_KEY = ("basket_id",)
MEMBERS_PER_LANE = 256


def build_aligned_histories(
    members: DataFrame,
    returns: DataFrame,
    key_cols: Sequence[str] = BASKET_KEY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build each member's return `series`, restricted to the dates on which all `n_members` have a return.

    Series are shuffled as arrays, and the join is salted for stocks that appear in many baskets.
    Members are hashed into buckets (`lane`) of about `MEMBERS_PER_LANE`, and only each bucket's
    common dates are counted across buckets, so a large basket is never collected in one task. If
    `returns` also has the `key_cols` columns, each basket uses only its own rows. `keep` lists
    columns of `members` to pass through.
    """
    distinct_members = members.select(*key_cols, "asset_id", *keep).distinct()
    members_with_counts = with_group_totals(
        distinct_members, key_cols, [F.count("*").alias("n_members")], ["asset_id"]
    )
    join_keys = (
        [*key_cols, "asset_id"]
        if set(key_cols) <= set(returns.columns)
        else ["asset_id"]
    )
    stock_series = returns.groupBy(*join_keys).agg(collect_series())
    member_series = salted_join(
        checkpointed(members_with_counts),
        stock_series,
        join_keys,
        [*key_cols, "asset_id"],
    )

    basket_cols = [*key_cols, "n_members"]
    num_buckets = F.expr(f"int(ceil(n_members / {MEMBERS_PER_LANE}))")
    bucketed = checkpointed(
        repartition_for_compute(
            member_series.withColumn("lane", random_bucket(num_buckets, "asset_id")),
            *basket_cols,
            "lane",
        )
        .groupBy(*basket_cols, "lane")
        .agg(F.collect_list(F.struct("asset_id", *keep, "series")).alias("members"))
    )
    common_dates_expr = """aggregate(members, members[0].series.price_date,
                          (dates, member) -> array_intersect(dates, member.series.price_date))"""
    complete_dates = (
        bucketed.selectExpr(
            *basket_cols,
            "size(members) AS quoted",
            f"explode({common_dates_expr}) AS price_date",
        )
        .groupBy(*basket_cols, "price_date")
        .agg(F.sum("quoted").alias("quoted"))
        .filter("quoted = n_members")
        .groupBy(*basket_cols)
        .agg(F.collect_list("price_date").alias("dates"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    aligned_series_expr = "filter(series, quote -> NOT array_contains(unshared, quote.price_date)) AS series"
    return (
        bucketed.hint("merge")
        .join(complete_dates, [*basket_cols, "lane"])
        .selectExpr(*basket_cols, "dates", "inline(members)")
        .selectExpr(
            "*", "explode(array(array_except(series.price_date, dates))) AS unshared"
        )
        .selectExpr(*basket_cols, "asset_id", *keep, aligned_series_expr)
    )


def compute_mean_returns(
    histories: DataFrame,
    key_cols: Sequence[str] = BASKET_KEY,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
) -> DataFrame:
    """Average each member's returns from `build_aligned_histories` over every non-empty sample."""
    returns = repartition_for_compute(histories, *key_cols, "asset_id").select(
        *key_cols, "asset_id", F.inline("series")
    )
    return (
        _explode_schedule(returns, schedule)
        .filter(_in_sample(F.col("price_date")))
        .groupBy(*key_cols, "rebalance_date", "asset_id")
        .agg(F.count("*").alias("n_dates"), F.avg("ret").alias("mean_ret"))
        .withColumn("annual_ret", annualize_return(F.col("mean_ret")))
    )


def covariances(
    histories: DataFrame,
    key_cols: Sequence[str] = BASKET_KEY,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Return the monthly covariance matrix of every sample with at least two dates, one row per entry."""
    windows = schedule.windows()

    def compute_tile_entries(
        left: pa.StructArray, right: pa.StructArray
    ) -> Iterator[dict]:
        stocks = pa.concat_arrays([left, right])
        asset_ids = np.asarray(stocks.field("asset_id"))
        is_left = np.arange(len(stocks)) < len(left)
        row_idx, col_idx = np.nonzero((is_left[:, None] != is_left) | (len(right) == 0))
        if samples := list(
            _iter_sample_moments(stocks, windows, 2, _compute_covariances)
        ):
            rebalance_dates, n_dates, _, matrices = zip(*samples)
            yield {
                "rebalance_date": np.array(rebalance_dates, "datetime64[D]").repeat(
                    len(row_idx)
                ),
                "asset_a": np.tile(asset_ids[row_idx], len(samples)),
                "asset_b": np.tile(asset_ids[col_idx], len(samples)),
                "n_dates": np.repeat(n_dates, len(row_idx)),
                "covariance": np.array(matrices)[:, row_idx, col_idx].ravel(),
            }

    tiles = build_matrix_tiles(histories, key_cols, F.col("n_members"), side)
    schema = "rebalance_date date, asset_a bigint, asset_b bigint, n_dates bigint, covariance double"
    return expand_rows(tiles, key_cols, compute_tile_entries, schema)


def moments(
    histories: DataFrame,
    key_cols: Sequence[str] = BASKET_KEY,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
    order: str = "asset_id",
) -> DataFrame:
    """Compute monthly `mean_rets` and `covariances` per basket and date, with `asset_ids` sorted by `order`.

    A sample needs more dates than members, otherwise its covariance matrix is always singular.
    Baskets too large to meet this requirement are filtered out before being collected into a
    single row, which bounds the row size.
    """
    sample_moments = _compute_moments_per_sample(
        histories, key_cols, schedule, order, None, "covariances", _compute_covariances
    )
    return sample_moments.drop("n_dates")


def compute_factored_moments(
    histories: DataFrame,
    key_cols: Sequence[str] = BASKET_KEY,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
    order: str = "asset_id",
    min_dates: int | None = None,
) -> DataFrame:
    """Return `moments` with `n_dates`, and with `risk_factors` F in place of the covariances F'F.

    F has at most one row per sample date, so a basket's row size is linear in its member count,
    like a single weight vector. `min_dates` overrides the default minimum sample size.
    """
    return _compute_moments_per_sample(
        histories,
        key_cols,
        schedule,
        order,
        min_dates,
        "risk_factors",
        _compute_risk_factors,
    )


def with_sample_yield(
    rows: DataFrame, yields: DataFrame, schedule: RebalanceSchedule
) -> DataFrame:
    """Add the latest `yield_date` in each rebalance date's sample window, and its yield as `rf`.

    Missing yields are not forward-filled. Any columns that `yields` shares with `rows` are used as
    additional join keys, so each basket can have its own yields.
    """
    join_keys = [
        *(name for name in yields.columns if name in rows.columns),
        "rebalance_date",
    ]
    latest_yields = (
        _explode_schedule(yields, schedule)
        .filter(_in_sample(F.col("yield_date")))
        .groupBy(*join_keys)
        .agg(
            F.max("yield_date").alias("yield_date"),
            F.max_by(finite_or_null("bond_yield"), "yield_date").alias("rf"),
        )
    )
    if len(join_keys) == 1:
        # Small enough to broadcast: at most one row per rebalance date.
        latest_yields = F.broadcast(latest_yields)
    return rows.join(latest_yields, join_keys, "left").select(
        *rows.columns, "yield_date", "rf"
    )


def build_sample_windows(
    members: DataFrame,
    histories: DataFrame,
    key_cols: Sequence[str] = BASKET_KEY,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
) -> DataFrame:
    """Return the count and range of aligned dates per basket and sample window, including empty windows."""
    aligned_dates = histories.select(
        *key_cols, F.explode("series.price_date").alias("price_date")
    )
    basket_dates = members.select(*key_cols).unionByName(
        aligned_dates, allowMissingColumns=True
    )
    distinct_dates = repartition_for_compute(basket_dates.distinct(), *key_cols)
    in_sample_date = F.when(_in_sample(F.col("price_date")), F.col("price_date"))
    return (
        _explode_schedule(distinct_dates, schedule)
        .groupBy(*key_cols, "rebalance_date", "sample_start")
        .agg(
            F.count(in_sample_date).alias("n_dates"),
            F.min(in_sample_date).alias("first_date"),
            F.max(in_sample_date).alias("last_date"),
        )
    )


def _explode_schedule(rows: DataFrame, schedule: RebalanceSchedule) -> DataFrame:
    window_structs = ", ".join(
        f"struct(DATE '{start}' AS sample_start, DATE '{end}' AS rebalance_date)"
        for start, end in schedule.windows()
    )
    return rows.selectExpr("*", f"inline(array({window_structs}))")


def _in_sample(day: Column) -> Column:
    return day.between(F.col("sample_start"), F.col("rebalance_date"))


def _compute_moments_per_sample(
    histories: DataFrame,
    key_cols: Sequence[str],
    schedule: RebalanceSchedule,
    order: str,
    min_dates: int | None,
    name: str,
    matrix_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute moments per basket and sample, with `matrix_fn` of the demeaned returns in column `name`."""
    windows = schedule.windows()

    def compute_basket_moments(members: pa.StructArray) -> Iterator[dict]:
        members = members.take(np.argsort(members.field("place")))
        samples = _iter_sample_moments(
            members, windows, min_dates or len(members) + 1, matrix_fn
        )
        for _, same_shape_samples in groupby(samples, lambda sample: sample[-1].shape):
            rebalance_dates, n_dates, means, matrices = zip(*same_shape_samples)
            yield {
                "rebalance_date": np.array(rebalance_dates, "datetime64[D]"),
                "n_dates": np.array(n_dates),
                "asset_ids": to_nested_list_array(
                    np.tile(members.field("asset_id"), (len(means), 1))
                ),
                "mean_rets": to_nested_list_array(np.array(means)),
                name: to_nested_list_array(np.array(matrices)),
            }

    if min_dates is None:
        histories = histories.filter("size(series) > n_members")
    if key_cols:
        histories = repartition_for_compute(histories, *key_cols)
    member_struct = F.struct(F.col(order).alias("place"), "asset_id", "series")
    baskets = histories.groupBy(*key_cols).agg(
        F.collect_list(member_struct).alias("members")
    )
    schema = (
        "rebalance_date date, n_dates bigint, asset_ids array<bigint>, mean_rets array<double>, "
        f"{name} array<array<double>>"
    )
    return expand_rows(baskets, key_cols, compute_basket_moments, schema)


def _iter_sample_moments(
    stocks: pa.StructArray,
    windows: Sequence[tuple[date, date]],
    min_dates: int,
    matrix_fn: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[date, int, np.ndarray, np.ndarray]]:
    """Yield each sample's end date, size, means and matrix. All stocks must have the same dates."""
    calendar, returns = align_series(stocks)
    dates = calendar.tolist()
    for start, end in windows:
        sample = returns[:, bisect_left(dates, start) : bisect_right(dates, end)]
        if (n_dates := sample.shape[1]) >= max(min_dates, 2):
            means = sample.sum(axis=1) / n_dates
            yield end, n_dates, means, matrix_fn(sample - means[:, None])


def _compute_covariances(deviations: np.ndarray) -> np.ndarray:
    return deviations @ deviations.T / (deviations.shape[1] - 1)


def _compute_risk_factors(deviations: np.ndarray) -> np.ndarray:
    return np.linalg.qr(deviations.T, mode="r") / np.sqrt(deviations.shape[1] - 1)
