"""Jobs that screen stocks and store their minimum-variance and maximum-Sharpe weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import baskets, frontier, screening
from marketloom.operators.baskets import BASKET_KEY
from marketloom.operators.candidates import (
    DEFAULT_SAMPLING,
    SamplingConfig,
    generate_scored_candidates,
)
from marketloom.operators.correlations import compute_correlation_matrix
from marketloom.operators.holding import compute_holding_returns
from marketloom.operators.screening import MARKET_KEY, DEFAULT_SCREEN, ScreenConfig
from marketloom.operators.trades import compute_rebalancing_trades, compute_turnover
from marketloom.operators.versions import latest_rows, latest_sets
from marketloom.operators.weights import upsert_weight_sets
from marketloom.periods import (
    HALF_YEARLY_SCHEDULE,
    LATEST_REBALANCE_SCHEDULE,
    RebalanceSchedule,
)
from marketloom.plans.ingest import ingest_workbooks
from marketloom.runtime import checkpointed, run_concurrently
from marketloom.sources.keyed_table import REVISION_COLUMN, KeyedTable
from marketloom.sources.sinks import write_table, write_tables
from marketloom.sources.workbooks import PanelLayout, read_workbook_folder

WORKBOOK_KEY = ("workbook_id",)
MAX_BROADCAST_MEMBERS = 1_000_000


@dataclass(frozen=True)
class AllocationConfig:
    """The rebalance `schedule` and the number of `points` on each efficient frontier."""

    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE
    points: int = frontier.DEFAULT_FRONTIER_POINTS


ROLLING_ALLOCATION = AllocationConfig()
LATEST_ALLOCATION = AllocationConfig(LATEST_REBALANCE_SCHEDULE)


def open_weights_table(
    spark: SparkSession, path: str, by: Sequence[str] = BASKET_KEY
) -> KeyedTable:
    """Open a weights table that resolves to the latest set for each basket, date and kind."""
    keys = [*by, "rebalance_date", "kind"]
    resolve = partial(
        latest_sets, keys=keys, version=REVISION_COLUMN, member="asset_id"
    )
    return KeyedTable(spark, path, resolve, bucket_by=tuple(by))


def build_member_histories(
    members: DataFrame,
    prices: DataFrame,
    by: Sequence[str] = BASKET_KEY,
    schedule: RebalanceSchedule = HALF_YEARLY_SCHEDULE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the returns that `schedule` needs and align them with `baskets.build_aligned_histories`.

    If `members` is small enough to broadcast, a semi join filters out other stocks before any shuffle.
    """
    universe_key = [key for key in by if key in prices.columns]
    if members.count() <= MAX_BROADCAST_MEMBERS:
        stock_key = [*universe_key, "asset_id"]
        prices = prices.join(
            F.broadcast(members.select(*stock_key)), stock_key, "left_semi"
        )
    returns = screening.compute_stock_returns(prices, schedule.price_span, universe_key)
    return baskets.build_aligned_histories(members, returns, by, keep)


def compute_basket_moments(
    members: DataFrame,
    prices: DataFrame,
    by: Sequence[str] = BASKET_KEY,
    allocation: AllocationConfig = ROLLING_ALLOCATION,
) -> DataFrame:
    """Compute `baskets.moments` from members and prices."""
    histories = build_member_histories(members, prices, by, allocation.schedule)
    return baskets.moments(histories, by, allocation.schedule)


def sample_candidate_portfolios(
    members: DataFrame,
    prices: DataFrame,
    by: Sequence[str] = BASKET_KEY,
    allocation: AllocationConfig = LATEST_ALLOCATION,
    draws: SamplingConfig = DEFAULT_SAMPLING,
    order: str = "asset_id",
) -> DataFrame:
    """Score random portfolios for every basket and rebalance date with at least two sample dates.

    Weights are ordered by `order`, a column of `members`.
    """
    extra_columns = [] if order == "asset_id" else [order]
    histories = build_member_histories(
        members, prices, by, allocation.schedule, extra_columns
    )
    moments = baskets.compute_factored_moments(
        histories, by, allocation.schedule, order, min_dates=2
    )
    return generate_scored_candidates(moments, draws)


def allocate_baskets(
    members: DataFrame,
    prices: DataFrame,
    yields: DataFrame,
    path: str,
    allocation: AllocationConfig = ROLLING_ALLOCATION,
    only_missing: bool = False,
    unsolved_path: str | None = None,
) -> DataFrame:
    """Upsert both optimal portfolios for every basket and rebalance date, and return all stored weights.

    Existing sets are replaced or, with `only_missing`, their dates are skipped. Dates without a
    frontier produce no weights and are written to `unsolved_path`, if given.
    """
    table = open_weights_table(members.sparkSession, path)
    moments = compute_basket_moments(members, prices, BASKET_KEY, allocation)
    if only_missing and table.exists():
        moments = moments.join(
            table.versions(), [*BASKET_KEY, "rebalance_date"], "left_anti"
        )
    solver_results = frontier.try_solve_frontiers(moments, allocation.points)
    if unsolved_path:
        solver_results = checkpointed(solver_results)
        write_table(frontier.unsolved(solver_results), unsolved_path)
    table.upsert(_compute_basket_weights(solver_results, yields, allocation))
    return table.read()


def backtest_baskets(
    members: DataFrame,
    prices: DataFrame,
    yields: DataFrame,
    out_dir: str,
    allocation: AllocationConfig = ROLLING_ALLOCATION,
) -> dict[str, DataFrame]:
    """Allocate every basket, hold each portfolio until the next rebalance, and write the results.

    Overwrites ``weights``, the ``curves`` from `compute_holding_returns` and the ``unsolved`` dates.
    """
    moments = compute_basket_moments(members, prices, BASKET_KEY, allocation)
    solver_results = checkpointed(
        frontier.try_solve_frontiers(moments, allocation.points)
    )
    weights = write_table(
        _compute_basket_weights(solver_results, yields, allocation),
        f"{out_dir}/weights",
    )
    curves = compute_holding_returns(
        weights, prices, yields, BASKET_KEY, allocation.schedule
    )
    outputs = {"curves": curves, "unsolved": frontier.unsolved(solver_results)}
    return {"weights": weights} | write_tables(outputs, out_dir)


def write_trades_and_turnover(
    history: DataFrame, updates: DataFrame, prices: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Write the ``trades`` implied by stored and submitted weights, and their ``turnover``.

    `updates` override the matching sets in `history` for this job only; stored weights are not modified.
    """
    weights = upsert_weight_sets(history, updates)
    trades = write_table(
        compute_rebalancing_trades(weights, prices), f"{out_dir}/trades"
    )
    return {
        "trades": trades,
        "turnover": write_table(compute_turnover(trades), f"{out_dir}/turnover"),
    }


def screen_universes(
    prices: DataFrame,
    yields: DataFrame,
    out_dir: str,
    by: Sequence[str] = (),
    screen: ScreenConfig = DEFAULT_SCREEN,
) -> dict[str, DataFrame]:
    """Screen each universe and write its ``picks`` and their ``correlations``."""
    excess_returns = screening.compute_stock_excess_returns(
        prices, yields, screen.span, by
    )
    picks = checkpointed(screening.screen_stocks(excess_returns, by, screen))
    return write_tables(_build_screening_outputs(picks, by, screen), out_dir)


def allocate_markets(
    prices: DataFrame,
    yields: DataFrame,
    out_dir: str,
    screen: ScreenConfig = DEFAULT_SCREEN,
    allocation: AllocationConfig = ROLLING_ALLOCATION,
) -> dict[str, DataFrame]:
    """Screen each market once, then allocate its picks at every rebalance date.

    Writes ``picks``, ``correlations``, ``frontiers``, ``allocation_lines`` and the ``unsolved``
    dates, and upserts ``weights``.
    """
    excess_returns = screening.compute_stock_excess_returns(
        prices, yields, screen.span, MARKET_KEY
    )
    picks = checkpointed(screening.screen_stocks(excess_returns, MARKET_KEY, screen))
    outputs = _build_screening_outputs(picks, MARKET_KEY, screen)
    outputs |= _build_allocation_outputs(picks, prices, yields, MARKET_KEY, allocation)
    return _store(outputs, out_dir, MARKET_KEY)


def allocate_sheets(
    quotes: DataFrame,
    out_dir: str,
    by: Sequence[str],
    screen: ScreenConfig = DEFAULT_SCREEN,
    allocation: AllocationConfig = LATEST_ALLOCATION,
) -> dict[str, DataFrame]:
    """Run the steps of `allocate_markets` on price sheets, each with its own stocks and bond yields.

    `quotes` has one row per sheet, `column_no` and `price_date`, with the `stock_name`, its
    `price` and that date's `bond_yield`.
    """
    stock_key = [*by, "asset_id"]
    quotes = checkpointed(quotes.selectExpr("*", "bigint(column_no) AS asset_id"))
    yields = quotes.selectExpr(*by, "price_date AS yield_date", "bond_yield").distinct()
    stock_names = quotes.select(*stock_key, "column_no", "stock_name").distinct()

    returns = screening.compute_stock_returns(
        quotes, screen.span, by, keep=["bond_yield"]
    )
    picks = screening.screen_stocks(screening.with_excess_returns(returns), by, screen)
    picks = checkpointed(picks.join(stock_names, stock_key))
    outputs = _build_screening_outputs(picks, by, screen)
    outputs |= _build_allocation_outputs(picks, quotes, yields, by, allocation)
    return _store(outputs, out_dir, by)


def allocate_workbooks(
    workbooks: DataFrame,
    out_dir: str,
    screen: ScreenConfig = DEFAULT_SCREEN,
    allocation: AllocationConfig = LATEST_ALLOCATION,
) -> dict[str, DataFrame]:
    """Run `allocate_sheets` on price workbooks, keeping the last row when a date is duplicated.

    Also writes the long-format ``panel``, and unreadable files to ``quarantine``.
    """
    ingested = ingest_workbooks(workbooks, PanelLayout(), out_dir)
    quote_key = [*WORKBOOK_KEY, "column_no", "stock_name", "price_date"]
    quotes = latest_rows(
        ingested["panel"].drop("index_level"), quote_key, "row_no"
    ).drop("row_no")
    return ingested | allocate_sheets(quotes, out_dir, WORKBOOK_KEY, screen, allocation)


def allocate_workbook_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    screen: ScreenConfig = DEFAULT_SCREEN,
    allocation: AllocationConfig = LATEST_ALLOCATION,
) -> dict[str, DataFrame]:
    """Run `allocate_workbooks` on the xlsx files under `folder`."""
    workbooks = read_workbook_folder(spark, folder, PanelLayout.name)
    return allocate_workbooks(workbooks, out_dir, screen, allocation)


def _compute_basket_weights(
    solver_results: DataFrame, yields: DataFrame, allocation: AllocationConfig
) -> DataFrame:
    frontiers = baskets.with_sample_yield(
        frontier.filter_solved(solver_results), yields, allocation.schedule
    )
    optimal_weights = frontier.explode_optimal_weights(frontiers)
    return optimal_weights.select(
        *BASKET_KEY, "rebalance_date", "kind", "asset_id", "weight"
    )


def _build_screening_outputs(
    picks: DataFrame, by: Sequence[str], screen: ScreenConfig
) -> dict[str, DataFrame]:
    return {
        "picks": picks.drop("series"),
        "correlations": compute_correlation_matrix(picks, by, screen.picks),
    }


def _build_allocation_outputs(
    picks: DataFrame,
    prices: DataFrame,
    yields: DataFrame,
    by: Sequence[str],
    allocation: AllocationConfig,
) -> dict[str, DataFrame]:
    moments = compute_basket_moments(picks, prices, by, allocation)
    solver_results = frontier.try_solve_frontiers(moments, allocation.points)
    solver_results = checkpointed(
        baskets.with_sample_yield(solver_results, yields, allocation.schedule)
    )
    frontiers = frontier.filter_solved(solver_results)
    optimal_weights = frontier.explode_optimal_weights(frontiers)
    weights = optimal_weights.select(
        *by, "rebalance_date", "kind", "asset_id", "weight"
    )
    return {
        "frontiers": frontier.flag_frontier_points(frontiers),
        "allocation_lines": frontier.allocation_lines(frontiers),
        "unsolved": frontier.unsolved(solver_results).drop("yield_date", "rf"),
        "weights": weights.join(
            picks.drop("sharpe", "score", "series"), [*by, "asset_id"]
        ),
    }


def _store(
    outputs: dict[str, DataFrame], out_dir: str, by: Sequence[str]
) -> dict[str, DataFrame]:
    weights = outputs["weights"]
    to_overwrite = {name: df for name, df in outputs.items() if name != "weights"}
    table = open_weights_table(weights.sparkSession, f"{out_dir}/weights", by)
    written, _ = run_concurrently(
        table.spark,
        [lambda: write_tables(to_overwrite, out_dir), lambda: table.upsert(weights)],
    )
    return written | {"weights": table.read()}
