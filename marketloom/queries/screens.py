"""Queries that screen stocks by Sharpe ratio and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import correlations, screening
from marketloom.operators.screening import MARKET_KEY, DEFAULT_SCREEN, ScreenConfig
from marketloom.operators.tiles import collect_series
from marketloom.periods import SCREEN_DATE_RANGE
from marketloom.plans.allocation import screen_universes
from marketloom.runtime import resolve_output_dir
from marketloom.sources.tables import read_table


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's monthly log return and excess return over the screening period."""
    excess = load_screening_returns(spark, data_dir)
    return excess.select("asset_id", "price_date", "ret", "rf_month", "excess_ret")


def asset_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualized excess return, volatility and Sharpe ratio, one row per stock."""
    return screening.compute_sharpe_ratios(
        load_screening_returns(spark, data_dir)
    ).drop("series")


def top_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten stocks of each market by Sharpe ratio (the screen's first step)."""
    return _build_shortlists(spark, data_dir).select(
        *MARKET_KEY, "asset_id", "sharpe_rank", "sharpe"
    )


def shortlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of the stocks in `top_assets` for each market."""
    shortlists = _build_shortlists(spark, data_dir)
    return correlations.compute_correlation_matrix(
        shortlists, MARKET_KEY, DEFAULT_SCREEN.shortlist
    )


def market_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict upper triangle of each market's correlation matrix.

    The result grows quadratically with the number of stocks in a market.
    """
    prices = read_table(spark, data_dir, "stock_prices")
    returns = screening.compute_stock_returns(prices, SCREEN_DATE_RANGE, MARKET_KEY)
    stocks = returns.groupBy(*MARKET_KEY, "asset_id").agg(collect_series())
    matrix = correlations.compute_upper_correlations(stocks, MARKET_KEY)
    return matrix.filter(
        (F.col("asset_a") < F.col("asset_b")) & (F.col("n_dates") >= 2)
    )


def diversification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shortlisted stock's diversification score (the screen's second step).

    The score is the sum of its absolute correlations with the others, divided by its Sharpe ratio.
    """
    scored = screening.compute_diversification_scores(
        load_screening_returns(spark, data_dir, MARKET_KEY), MARKET_KEY
    )
    return scored.select(*MARKET_KEY, "asset_id", "sharpe", "corr_sum", "score")


def screen_assets(
    spark: SparkSession,
    data_dir: str,
    screen: ScreenConfig = DEFAULT_SCREEN,
    out_dir: str | None = None,
) -> DataFrame:
    """Screen all stocks as one universe and return the picks; also write their correlations."""
    out_dir = resolve_output_dir(spark, out_dir, "screen")
    return screen_universes(
        *read_stock_inputs(spark, data_dir), out_dir, screen=screen
    )["picks"]


def screen_assets_by_market(
    spark: SparkSession,
    data_dir: str,
    screen: ScreenConfig = DEFAULT_SCREEN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the `screen_assets` screen with each market as a separate universe."""
    out_dir = resolve_output_dir(spark, out_dir, "market-screens")
    return screen_universes(
        *read_stock_inputs(spark, data_dir), out_dir, MARKET_KEY, screen
    )["picks"]


def pick_correlations(
    spark: SparkSession, data_dir: str, screen: ScreenConfig = DEFAULT_SCREEN
) -> DataFrame:
    """Return the correlation matrix of each market's picks, to assess their diversification."""
    excess = load_screening_returns(spark, data_dir, MARKET_KEY)
    picks = screening.screen_stocks(excess, MARKET_KEY, screen)
    return correlations.compute_correlation_matrix(picks, MARKET_KEY, screen.picks)


def read_stock_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stock prices and the bond yields."""
    return read_table(spark, data_dir, "stock_prices"), read_table(
        spark, data_dir, "bond_yields"
    )


def load_screening_returns(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the excess returns of the screening period, within each universe."""
    return screening.compute_stock_excess_returns(
        *read_stock_inputs(spark, data_dir), SCREEN_DATE_RANGE, group_cols
    )


def _build_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.shortlist(
        load_screening_returns(spark, data_dir, MARKET_KEY), MARKET_KEY
    )
