"""Upserting and scoring stored portfolio weights.

A *weight set* is the group of rows that share a basket, a rebalance date and a kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import finite_or_null
from marketloom.functions.draws import random_bucket
from marketloom.functions.finance import (
    annualize_return,
    annualize_volatility,
    risk_adjusted_return,
)
from marketloom.operators.skew import salted_join, with_group_totals
from marketloom.operators.tiles import collect_series
from marketloom.operators.versions import latest_sets
from marketloom.periods import RebalanceSchedule, sample_start
from marketloom.runtime import checkpointed, repartition_for_compute

WEIGHT_SET_KEY = ("basket_id", "rebalance_date", "kind")
WEIGHT_COLUMNS = (*WEIGHT_SET_KEY, "asset_id", "weight", "run_id")
MEMBERS_PER_TASK = 256


def ensure_run_id(history: DataFrame) -> DataFrame:
    """Add a null `run_id`, treated as older than any run, if the stored weights lack the column."""
    if "run_id" not in history.columns:
        history = history.withColumn("run_id", F.lit(None).cast("bigint"))
    return history.select(*WEIGHT_COLUMNS)


def latest_runs(submissions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each weight set's highest `run_id`."""
    return latest_sets(
        submissions.select(*WEIGHT_COLUMNS).distinct(),
        WEIGHT_SET_KEY,
        "run_id",
        "asset_id",
    )


def upsert_weight_sets(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Fully replace each stored set that has a run in `updates`, and insert the new sets."""
    unchanged = history.join(
        updates.select(*WEIGHT_SET_KEY), list(WEIGHT_SET_KEY), "left_anti"
    )
    return ensure_run_id(unchanged).unionByName(latest_runs(updates))


def score_weight_sets(
    weights: DataFrame,
    returns: DataFrame,
    lookback_years: int = RebalanceSchedule.lookback_years,
) -> DataFrame:
    """Compute each weight set's annualized return, risk and their ratio over its lookback window.

    Weights are used as stored, on the dates when all members have a return. Sets with fewer than
    two such dates, or with a missing weight, are dropped.

    Each member's weights and returns are collected into arrays before the join, which salts widely
    held stocks. The arrays are exploded only after a basket's members are co-located, up to
    `MEMBERS_PER_TASK` of them, so each date's weighted returns are summed before the next shuffle.
    """
    counts = [
        F.count("*").alias("n_members"),
        F.count(finite_or_null("weight")).alias("n_weights"),
    ]
    lookback_start = sample_start("rebalance_date", lookback_years).alias(
        "sample_start"
    )
    holdings = (
        with_group_totals(weights, WEIGHT_SET_KEY, counts, ["asset_id"])
        .filter("n_weights = n_members")
        .groupBy("basket_id", "kind", "asset_id")
        .agg(
            F.collect_list(
                F.struct("rebalance_date", lookback_start, "n_members", "weight")
            ).alias("held"),
            F.expr(f"ceil(max(n_members) / {MEMBERS_PER_TASK}) AS tasks"),
        )
    )
    return_series = returns.groupBy("asset_id").agg(collect_series())
    members = salted_join(
        checkpointed(holdings), return_series, ["asset_id"], ["basket_id", "kind"]
    )
    monthly_returns = (
        repartition_for_compute(
            members, "basket_id", "kind", random_bucket(F.col("tasks"), "asset_id")
        )
        .selectExpr("basket_id", "kind", "series", "inline(held)")
        .selectExpr("*", "inline(series)")
        .filter("price_date >= sample_start AND price_date <= rebalance_date")
        .groupBy(*WEIGHT_SET_KEY, "n_members", "price_date")
        .agg(F.count("*").alias("n_quoted"), F.expr("sum(weight * ret) AS ret"))
        .filter("n_quoted = n_members")
    )
    scored = monthly_returns.groupBy(*WEIGHT_SET_KEY).agg(
        F.count("*").alias("n_dates"),
        annualize_return(F.avg("ret")).alias("annual_ret"),
        annualize_volatility(F.stddev_samp("ret")).alias("risk"),
    )
    scored = scored.filter("n_dates >= 2")
    return scored.withColumn(
        "ratio", risk_adjusted_return(F.col("annual_ret"), F.col("risk"))
    )
