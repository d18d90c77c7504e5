"""Formulas for returns, risk and investment decisions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.periods import MONTHS_PER_YEAR

# Portfolios with annualized risk below this are treated as risk-free, with no risk-adjusted return.
MIN_RISK = 1e-6

INVEST = "Invest"
DONT_INVEST = "Don't Invest"


def sample_stddev(column: str) -> Column:
    """Compute the sample standard deviation, returning exactly 0 if all values are equal.

    Merging partial aggregates can otherwise leave a rounding error that a ratio would amplify.
    """
    return F.expr(f"stddev_samp({column}) * int(min({column}) < max({column}))")


def annualize_return(monthly_mean: Column) -> Column:
    """Annualize a mean monthly return."""
    return monthly_mean * MONTHS_PER_YEAR


def annualize_volatility(monthly_stddev: Column) -> Column:
    """Annualize a monthly standard deviation."""
    return monthly_stddev * math.sqrt(MONTHS_PER_YEAR)


def risk_adjusted_return(portfolio_return: Column, risk: Column) -> Column:
    """Divide a portfolio's return by its risk, or return null if the risk is below `MIN_RISK`."""
    return F.when(risk >= MIN_RISK, F.try_divide(portfolio_return, risk))


def strategy_return(market_col: str = "ret_6m", cash_col: str = "rf_6m") -> Column:
    """Select the market return if `prediction` is 1, otherwise the cash return."""
    return F.expr(f"if(prediction = 1, {market_col}, {cash_col})")


def decision() -> Column:
    """Map `prediction` to the `INVEST` or `DONT_INVEST` label."""
    return F.when(F.col("prediction") == 1, INVEST).otherwise(DONT_INVEST)
