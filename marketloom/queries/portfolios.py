"""Queries that estimate, score and allocate portfolios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import (
    baskets,
    candidates,
    frontier,
    panels,
    screening,
    weights,
)
from marketloom.operators.baskets import BASKET_KEY
from marketloom.operators.candidates import DEFAULT_SAMPLING, SamplingConfig
from marketloom.operators.screening import MARKET_KEY
from marketloom.periods import (
    ALLOCATION_DATE_RANGE,
    HALF_YEARLY_SCHEDULE,
    RebalanceSchedule,
)
from marketloom.plans import allocation
from marketloom.plans.allocation import (
    LATEST_ALLOCATION,
    ROLLING_ALLOCATION,
    AllocationConfig,
)
from marketloom.queries.screens import load_screening_returns, read_stock_inputs
from marketloom.runtime import checkpointed, resolve_output_dir
from marketloom.sources.tables import PANEL_STOCKS, read_table

_POINT_COLUMNS = (*BASKET_KEY, "rebalance_date", "point_id", "target_ret", "risk")
_CANDIDATE_COLUMNS = ("asset_ids", "weights", "annual_ret", "risk", "ratio")
_SHEET_WEIGHT_COLUMNS = ("kind", "column_no", "stock_name", "pick_rank", "weight")


def basket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket members' log returns on the dates when every member has a return."""
    return (
        _load_member_histories(spark, data_dir)
        .selectExpr("*", "inline(series)")
        .select(*BASKET_KEY, "price_date", "asset_id", "ret")
    )


def rebalance_windows(
    spark: SparkSession,
    data_dir: str,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
) -> DataFrame:
    """Return the sample window and risk-free rate for each basket and rebalance date."""
    histories = _load_member_histories(spark, data_dir, schedule)
    windows = baskets.build_sample_windows(
        _read_members(spark, data_dir), histories, BASKET_KEY, schedule
    )
    return baskets.with_sample_yield(
        windows, read_table(spark, data_dir, "bond_yields"), schedule
    )


def basket_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's mean return over each rebalance date's sample window."""
    return baskets.compute_mean_returns(_load_member_histories(spark, data_dir))


def basket_covariances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members' monthly covariances over each rebalance date's sample window."""
    return baskets.covariances(_load_member_histories(spark, data_dir))


def score_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored weight set over the five years before its rebalance date."""
    returns = screening.compute_stock_returns(
        _read_prices(spark, data_dir), ALLOCATION_DATE_RANGE
    )
    return weights.score_weight_sets(
        read_table(spark, data_dir, "weight_history"), returns
    )


def candidate_portfolios(
    spark: SparkSession, data_dir: str, draws: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Sample random portfolios of the screen's picks, for plotting against their frontier."""
    picks = _compute_picks(spark, data_dir, ())
    prices = _read_prices(spark, data_dir)
    samples = allocation.sample_candidate_portfolios(
        picks, prices, (), draws=draws, order="pick_rank"
    )
    return samples.select("point_id", *_CANDIDATE_COLUMNS)


def rolling_candidate_portfolios(
    spark: SparkSession,
    data_dir: str,
    config: AllocationConfig = ROLLING_ALLOCATION,
    draws: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Return `candidate_portfolios` resampled at every rebalance date."""
    picks = _compute_picks(spark, data_dir, ())
    prices = _read_prices(spark, data_dir)
    samples = allocation.sample_candidate_portfolios(
        picks, prices, (), config, draws, order="pick_rank"
    )
    return samples.select("rebalance_date", "point_id", "n_dates", *_CANDIDATE_COLUMNS)


def sampled_min_variance(
    spark: SparkSession, data_dir: str, draws: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Return the lowest-risk random portfolio of each market's picks, as a solver-free check."""
    picks = _compute_picks(spark, data_dir, MARKET_KEY)
    prices = _read_prices(spark, data_dir)
    histories = allocation.build_member_histories(
        picks, prices, MARKET_KEY, keep=["pick_rank"]
    )
    moments = baskets.compute_factored_moments(
        histories, MARKET_KEY, LATEST_ALLOCATION.schedule, order="pick_rank"
    )
    min_risk = candidates.select_min_risk_candidates(moments, MARKET_KEY, draws)
    return min_risk.select(*MARKET_KEY, "asset_ids", "weights", "annual_ret", "risk")


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 100 frontier points, with their weights, for each basket and rebalance date."""
    return frontier.explode_frontier_points(_build_frontiers(spark, data_dir)).select(
        *_POINT_COLUMNS, "weights"
    )


def efficient_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frontier's minimum-variance point and all points with a higher return."""
    return frontier.select_efficient_points(_build_frontiers(spark, data_dir)).select(
        *_POINT_COLUMNS, "is_min_variance"
    )


def frontier_chart_points(
    spark: SparkSession, data_dir: str, config: AllocationConfig = ROLLING_ALLOCATION
) -> DataFrame:
    """Return frontier points for charting, with `rf` and flags for efficient and optimal points."""
    points = frontier.flag_frontier_points(
        _build_frontiers_with_yield(spark, data_dir, config)
    )
    return points.select(
        *_POINT_COLUMNS, "rf", "is_efficient", "is_min_variance", "is_max_sharpe"
    )


def min_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frontier's minimum-variance point, with weights rounded to six decimals."""
    min_variance = frontier.select_min_variance_points(
        _build_frontiers(spark, data_dir)
    )
    return min_variance.select(*_POINT_COLUMNS, "asset_ids", "weights")


def max_sharpe_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point with the highest Sharpe ratio on each frontier."""
    max_sharpe = frontier.select_max_sharpe_points(
        _build_frontiers_with_yield(spark, data_dir)
    )
    return max_sharpe.select(*_POINT_COLUMNS, "rf", "sharpe", "asset_ids", "weights")


def capital_allocation_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints and slope of the line from cash to `max_sharpe_portfolio`."""
    return frontier.allocation_lines(_build_frontiers_with_yield(spark, data_dir))


def rolling_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `allocation.allocate_baskets` on the users' baskets, and return the stored weights."""
    members = _read_members(spark, data_dir)
    path = resolve_output_dir(spark, out_dir, "basket-weights")
    return allocation.allocate_baskets(
        members, *read_stock_inputs(spark, data_dir), path
    )


def allocation_backtest(
    spark: SparkSession,
    data_dir: str,
    config: AllocationConfig = ROLLING_ALLOCATION,
    out_dir: str | None = None,
) -> DataFrame:
    """Backtest the `rolling_allocation` portfolios against the index and cash."""
    members = _read_members(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir, "basket-backtest")
    outputs = allocation.backtest_baskets(
        members, *read_stock_inputs(spark, data_dir), out_dir, config
    )
    return outputs["curves"]


def rebalance_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each portfolio's trades at every rebalance, accounting for price drift."""
    return _build_trade_outputs(spark, data_dir, out_dir)["trades"]


def rebalance_turnover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each portfolio's turnover at every rebalance, which drives transaction costs."""
    return _build_trade_outputs(spark, data_dir, out_dir)["turnover"]


def screen_and_allocate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `allocation.allocate_markets`, and return the stored weights of each market's picks."""
    out_dir = resolve_output_dir(spark, out_dir, "market-allocation")
    weights_df = allocation.allocate_markets(
        *read_stock_inputs(spark, data_dir), out_dir
    )["weights"]
    return weights_df.select(
        *MARKET_KEY, "rebalance_date", "kind", "asset_id", "pick_rank", "weight"
    )


def workbook_screen_and_allocate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `allocation.allocate_workbooks` on the uploads, and return the stored weights."""
    workbooks = read_table(spark, data_dir, "workbooks")
    out_dir = resolve_output_dir(spark, out_dir, "workbook-allocation")
    outputs = allocation.allocate_workbooks(workbooks, out_dir)
    return outputs["weights"].select("workbook_id", *_SHEET_WEIGHT_COLUMNS)


def panel_screen_and_allocate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `allocation.allocate_sheets` on the stored wide sheets, and return the weights."""
    quotes = panels.unpivot_stock_quotes(
        read_table(spark, data_dir, "wide_panel"), PANEL_STOCKS
    )
    out_dir = resolve_output_dir(spark, out_dir, "sheet-allocation")
    outputs = allocation.allocate_sheets(quotes, out_dir, ["sheet_id"])
    return outputs["weights"].select("sheet_id", *_SHEET_WEIGHT_COLUMNS)


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_members")


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices")


def _load_member_histories(
    spark: SparkSession,
    data_dir: str,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
) -> DataFrame:
    members = _read_members(spark, data_dir)
    prices = _read_prices(spark, data_dir)
    return allocation.build_member_histories(members, prices, BASKET_KEY, schedule)


def _compute_picks(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str]
) -> DataFrame:
    screened = screening.screen_stocks(
        load_screening_returns(spark, data_dir, group_cols), group_cols
    )
    return checkpointed(screened.select(*group_cols, "asset_id", "pick_rank"))


def _build_frontiers(
    spark: SparkSession, data_dir: str, config: AllocationConfig = ROLLING_ALLOCATION
) -> DataFrame:
    moments = baskets.moments(
        _load_member_histories(spark, data_dir, config.schedule),
        BASKET_KEY,
        config.schedule,
    )
    return frontier.compute_frontiers(moments, config.points)


def _build_frontiers_with_yield(
    spark: SparkSession, data_dir: str, config: AllocationConfig = ROLLING_ALLOCATION
) -> DataFrame:
    yields = read_table(spark, data_dir, "bond_yields")
    return baskets.with_sample_yield(
        _build_frontiers(spark, data_dir, config), yields, config.schedule
    )


def _build_trade_outputs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> dict[str, DataFrame]:
    table_names = ("weight_history", "weight_updates", "stock_prices")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return allocation.write_trades_and_turnover(
        *tables, resolve_output_dir(spark, out_dir, "trades")
    )
