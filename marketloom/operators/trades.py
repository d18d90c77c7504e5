"""Rebalancing trades and turnover, accounting for weight drift caused by price changes.

A *portfolio* is the sequence of weight sets for one basket and kind. A set's *predecessor* is the
most recent earlier set in that portfolio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.cleaning import finite_or_null, is_price
from marketloom.operators.skew import salted_join, with_group_totals
from marketloom.operators.weights import WEIGHT_SET_KEY
from marketloom.runtime import checkpointed

PORTFOLIO_KEY = ("basket_id", "kind")

_HOLDING_PERIOD_KEY = ("rebalance_date", "asset_id", "previous_date")


def compute_rebalancing_trades(weights: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the ``trade`` to reach the target for each stock in a weight set or its predecessor.

    ``held_weight`` is the stock's drifted weight in the predecessor dated ``previous_date``. It is
    0 for a stock that was not held. For a held stock, it and the trade are null unless the portfolio
    still has a positive value. ``target_weight`` is the set's stored weight, or 0. Sets with a null
    or non-finite weight are skipped, and duplicate rows count once.

    Each window partition covers the dates of just one portfolio or stock. Widely held stocks are salted.
    """
    weights = checkpointed(weights.select(*WEIGHT_SET_KEY, "asset_id", "weight"))
    dated_weights = _with_adjacent_rebalance_dates(weights)
    holdings = dated_weights.dropna(subset="next_date").selectExpr(
        *PORTFOLIO_KEY,
        "next_date rebalance_date",
        "asset_id",
        "rebalance_date previous_date",
        "weight",
    )
    growth = with_price_growth(holdings.select(*_HOLDING_PERIOD_KEY).distinct(), prices)
    holdings_with_growth = salted_join(
        holdings, growth, _HOLDING_PERIOD_KEY, PORTFOLIO_KEY
    )

    position_key = [*PORTFOLIO_KEY, *_HOLDING_PERIOD_KEY]
    positions = checkpointed(
        dated_weights.selectExpr(*position_key, "weight AS target", "NULL AS worth")
        .union(
            holdings_with_growth.selectExpr(*position_key, "NULL", "weight * growth")
        )
        .groupBy(*position_key)
        .agg(
            F.expr("coalesce(max(target), 0) AS target_weight"),
            F.max("worth").alias("worth"),
        )
    )
    with_totals = with_group_totals(
        positions, WEIGHT_SET_KEY, [F.sum("worth").alias("total")], ["asset_id"]
    )
    held_weight = F.expr(
        "CASE WHEN worth IS NULL THEN 0 WHEN nanvl(total, 0) > 0 THEN worth / total END"
    )
    trades = with_totals.select(
        *position_key, held_weight.alias("held_weight"), "target_weight"
    )
    return trades.withColumn("trade", F.expr("target_weight - held_weight"))


def compute_turnover(trades: DataFrame) -> DataFrame:
    """Aggregate each rebalance into counts of entering and leaving stocks and weight bought and sold.

    ``turnover`` is the mean of ``bought`` and ``sold``. All three are null if any trade is null.
    """
    no_null_trades = "count(trade) = count(*)"
    totals = trades.groupBy(*PORTFOLIO_KEY, "rebalance_date", "previous_date").agg(
        F.expr("count_if(held_weight = 0 AND target_weight != 0) AS n_entering"),
        F.expr("count_if(held_weight != 0 AND target_weight = 0) AS n_leaving"),
        F.expr(f"if({no_null_trades}, sum(greatest(trade, 0)), NULL) AS bought"),
        F.expr(f"if({no_null_trades}, sum(greatest(-trade, 0)), NULL) AS sold"),
    )
    return totals.withColumn("turnover", F.expr("(bought + sold) / 2"))


def with_price_growth(periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``growth``, the end price divided by the start price, to each stock's distinct `periods`.

    Each is the latest finite, positive price on or before the date, however stale. If either is
    missing, growth is 1. The as-of join unions period endpoints with the prices and forward-fills.
    """
    endpoints = periods.selectExpr(
        "*", "explode(array(previous_date, rebalance_date)) AS price_date"
    )
    valid_prices = (
        prices.filter(is_price("price"))
        .select("asset_id", "price_date", "price")
        .distinct()
    )
    asset_window = Window.partitionBy("asset_id").orderBy(
        "price_date", F.asc_nulls_last("price")
    )
    fill_window = asset_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of_prices = (
        endpoints.unionByName(valid_prices, allowMissingColumns=True)
        .withColumn("price", F.last("price", ignorenulls=True).over(fill_window))
        .dropna(subset="rebalance_date")
    )
    growth_expr = (
        "coalesce(max_by(price, price_date) / min_by(price, price_date), 1) AS growth"
    )
    return as_of_prices.groupBy(*_HOLDING_PERIOD_KEY).agg(F.expr(growth_expr))


def _with_adjacent_rebalance_dates(weights: DataFrame) -> DataFrame:
    """Keep sets whose weights are all finite, and add the portfolio's ``previous_date`` and ``next_date``."""
    all_finite = F.every(finite_or_null("weight").isNotNull()).alias("usable")
    portfolio_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("rebalance_date")
    valid_sets = (
        weights.groupBy(*WEIGHT_SET_KEY)
        .agg(all_finite)
        .filter("usable")
        .select(
            *WEIGHT_SET_KEY,
            F.lag("rebalance_date").over(portfolio_window).alias("previous_date"),
            F.lead("rebalance_date").over(portfolio_window).alias("next_date"),
        )
    )
    return checkpointed(salted_join(weights, valid_sets, WEIGHT_SET_KEY, ["asset_id"]))
