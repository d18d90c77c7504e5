"""The stock screen: shortlist by Sharpe ratio, then pick the least correlated.

`by` names the columns that set universes apart, such as ``["market_id"]``. Without any, all
stocks form one universe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.cleaning import finite_or_null, valid_price_or_null
from marketloom.functions.finance import (
    annualize_return,
    annualize_volatility,
    sample_stddev,
)
from marketloom.operators.correlations import compute_correlation_matrix
from marketloom.operators.ordering import top_k
from marketloom.operators.returns import series_window, period_return
from marketloom.operators.tiles import collect_series
from marketloom.periods import MONTHS_PER_YEAR, SCREEN_DATE_RANGE, DateRange
from marketloom.runtime import checkpointed, repartition_for_compute

MARKET_KEY = ("market_id",)


@dataclass(frozen=True)
class ScreenConfig:
    """Over `span`, shortlist the `shortlist` best Sharpe ratios and keep `picks` of them."""

    span: DateRange = SCREEN_DATE_RANGE
    shortlist: int = 10
    picks: int = 5


DEFAULT_SCREEN = ScreenConfig()


def compute_stock_returns(
    prices: DataFrame, span: DateRange, by: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return each stock's log return `ret` since its previous row in `span`.

    Repeated rows count once. `keep` names further columns to carry along.
    """
    price = valid_price_or_null("price").alias("price")
    quotes = prices.filter(span.covers("price_date"))
    quotes = quotes.select(*by, "asset_id", "price_date", price, *keep).distinct()
    ret = period_return("price", "log", series_window([*by, "asset_id"], "price_date"))
    return (
        repartition_for_compute(quotes, *by, "asset_id")
        .withColumn("ret", ret)
        .drop("price")
    )


def with_bond_yield(
    returns: DataFrame, yields: DataFrame, span: DateRange
) -> DataFrame:
    """Add the `bond_yield` of exactly each row's date.

    Yield dates are unique, so the broadcast has at most one row per day of `span`.
    """
    daily = yields.filter(span.covers("yield_date"))
    daily = daily.select(F.col("yield_date").alias("price_date"), "bond_yield")
    return returns.join(F.broadcast(daily), "price_date", "left")


def with_excess_returns(returns: DataFrame) -> DataFrame:
    """Add `rf_month`, a twelfth of the annual fraction `bond_yield`, and `excess_ret` over it."""
    monthly = finite_or_null("bond_yield") / MONTHS_PER_YEAR
    return returns.withColumns(
        {"rf_month": monthly, "excess_ret": F.col("ret") - monthly}
    )


def compute_stock_excess_returns(
    prices: DataFrame,
    yields: DataFrame,
    span: DateRange = SCREEN_DATE_RANGE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Go from the stored prices and bond yields to `with_excess_returns`."""
    return with_excess_returns(
        with_bond_yield(compute_stock_returns(prices, span, by), yields, span)
    )


def compute_sharpe_ratios(excess: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Annualise each stock's excess returns; `sharpe` is null where the risk is null or 0.

    The stock's `series` comes along for later correlation, unless nothing selects it.
    """
    stocks = excess.groupBy(*by, "asset_id").agg(
        F.count("excess_ret").alias("n_returns"),
        annualize_return(F.avg("excess_ret")).alias("annual_excess"),
        annualize_volatility(sample_stddev("excess_ret")).alias("annual_risk"),
        collect_series(),
    )
    return stocks.withColumn(
        "sharpe", finite_or_null("try_divide(annual_excess, annual_risk)")
    )


def shortlist(
    excess: DataFrame, by: Sequence[str] = (), size: int = ScreenConfig.shortlist
) -> DataFrame:
    """Rank each universe's `size` highest Sharpe ratios as `sharpe_rank`, ties to the lower id."""
    rated = compute_sharpe_ratios(excess, by).select(
        *by, "asset_id", "sharpe", "series"
    )
    order = [F.desc("sharpe"), "asset_id"]
    return top_k(rated.dropna(subset="sharpe"), by, order, size, "sharpe_rank")


def compute_diversification_scores(
    excess: DataFrame, by: Sequence[str] = (), size: int = ScreenConfig.shortlist
) -> DataFrame:
    """Score each shortlisted stock by its correlation with the others per unit of Sharpe ratio.

    `corr_sum` is the sum of its absolute correlations less 1 for its own, and `score` is that
    over `sharpe`. Signs are kept, so a negative Sharpe ratio gives a low score.
    """
    listed = checkpointed(shortlist(excess, by, size))
    # Adding in sorted order makes equal stocks tie exactly, whatever order their rows come in.
    total = "aggregate(sort_array(collect_list(abs(correlation))), 0D, (sum, next) -> sum + next)"
    sums = (
        compute_correlation_matrix(listed, by, size)
        .groupBy(*by, F.col("asset_a").alias("asset_id"))
        .agg(F.expr(f"{total} - 1 AS corr_sum"))
    )
    scored = listed.join(sums, [*by, "asset_id"])
    return scored.withColumn("score", F.try_divide("corr_sum", "sharpe"))


def screen_stocks(
    excess: DataFrame, by: Sequence[str] = (), screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Rank each universe's lowest `diversification` scores as `pick_rank`, nulls last."""
    order = [F.asc_nulls_last("score"), "asset_id"]
    scored = compute_diversification_scores(excess, by, screen.shortlist)
    picks = top_k(scored, by, order, screen.picks, "pick_rank")
    return picks.select(*by, "asset_id", "pick_rank", "sharpe", "score", "series")
