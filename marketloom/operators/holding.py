"""Buy-and-hold portfolio returns between consecutive rebalance dates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import finite_or_null, valid_price_or_null
from marketloom.operators.returns import series_window, running_sum
from marketloom.operators.skew import salted_join
from marketloom.periods import RebalanceSchedule

_PERIOD_COLUMNS = ("rebalance_date", "end_date")
_RETURN_COLUMNS = ("log_ret", "index_log_ret", "cash_log_ret")


def compute_holding_returns(
    weights: DataFrame,
    prices: DataFrame,
    yields: DataFrame,
    by: Sequence[str],
    schedule: RebalanceSchedule,
) -> DataFrame:
    """Compute each portfolio's log return through `end_date`, with index and cash benchmarks.

    Each return also has a cumulative sum per basket and kind, named ``cum_...``. Portfolios on the
    last rebalance date have no holding period and are dropped. The latest valid quote is used
    regardless of age, and cash earns simple interest at the yield from the start of the period.
    A return is null if a quote is missing, and later cumulative sums skip it.
    """
    held_prices = prices.join(
        weights.select("asset_id").distinct(), "asset_id", "left_semi"
    )
    stock_quotes = _get_period_boundary_quotes(
        held_prices, ["asset_id"], "price_date", valid_price_or_null("price"), schedule
    )
    holdings = salted_join(weights, stock_quotes, ["asset_id", "rebalance_date"], by)
    end_value = F.expr("weight * last / first")
    portfolios = holdings.groupBy(*by, "kind", *_PERIOD_COLUMNS).agg(
        F.when(F.count(end_value) == F.count("*"), F.log(F.sum(end_value))).alias(
            "log_ret"
        )
    )

    # Both benchmarks have one row per scheduled period, so they are small enough to broadcast.
    index_quotes = _get_period_boundary_quotes(
        yields, [], "yield_date", valid_price_or_null("index_level"), schedule
    )
    cash_quotes = _get_period_boundary_quotes(
        yields, [], "yield_date", finite_or_null("bond_yield"), schedule
    )
    for benchmark in (
        index_quotes.selectExpr("rebalance_date", "ln(last / first) AS index_log_ret"),
        cash_quotes.selectExpr(
            "rebalance_date", f"log1p(first * {schedule.step_years}D) AS cash_log_ret"
        ),
    ):
        portfolios = portfolios.join(F.broadcast(benchmark), "rebalance_date", "left")
    window = series_window([*by, "kind"], "rebalance_date")
    cumulative_returns = [
        running_sum(name, window).alias(f"cum_{name}") for name in _RETURN_COLUMNS
    ]
    return portfolios.select(
        *by, "kind", *_PERIOD_COLUMNS, *_RETURN_COLUMNS, *cumulative_returns
    )


def _get_period_boundary_quotes(
    quotes: DataFrame,
    keys: Sequence[str],
    date_column: str,
    value: Column,
    schedule: RebalanceSchedule,
) -> DataFrame:
    """Return `value` as of each period's start (``first``) and end (``last``), per key.

    A single aggregation finds the latest quote as of every scheduled date, which avoids shuffling
    the raw quotes.
    """
    valid_quotes = quotes.select(
        *keys, F.col(date_column).alias("day"), value.alias("value")
    ).dropna()
    date_literals = [f"DATE '{day}'" for day in schedule.dates()]
    as_of_sql = ", ".join(
        f"max_by(value, if(day <= {day}, day, NULL))" for day in date_literals
    )
    periods_sql = ", ".join(
        f"struct({start} AS rebalance_date, {end} AS end_date,"
        f" quotes[{i}] AS first, get(quotes, {i + 1}) AS last)"
        for i, (start, end) in enumerate(pairwise([*date_literals, "date(NULL)"]))
    )
    as_of_quotes = valid_quotes.groupBy(*keys).agg(
        F.expr(f"array({as_of_sql}) AS quotes")
    )
    return as_of_quotes.selectExpr(*keys, f"inline(array({periods_sql}))").dropna(
        subset="end_date"
    )
