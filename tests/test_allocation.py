"""Tests for random portfolio sampling and the allocation jobs for prices and workbooks."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketloom.operators import candidates
from marketloom.operators.frontier import NOT_OPTIMAL_REASON
from marketloom.operators.screening import ScreenConfig
from marketloom.periods import RebalanceSchedule
from marketloom.plans import allocation
from marketloom.queries import portfolios, portfolios_sql, screens, screens_sql
from marketloom.sources.tables import PANEL_STOCKS, SCHEMAS, read_table
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    collect_column,
    run_sql_to_pandas,
    collect_sorted_tuples,
)
from tests.odd_tables import MONTH_ENDS, generate_random_walk
from tests.workbook_files import build_xlsx

LAST_DATE = date(2024, 10, 31)


@pytest.fixture(scope="module")
def returns(data_dir):
    return brute_force.pivot_returns(
        run_sql_to_pandas(portfolios_sql.ALLOCATION_RETURNS_SQL, data_dir)
    )


@pytest.fixture(scope="module")
def market_picks(data_dir):
    picks = run_sql_to_pandas(
        screens_sql.SCREEN_ASSETS_BY_MARKET_SQL, data_dir
    ).sort_values("pick_rank")
    return picks.groupby("market_id").asset_id.agg(list)


def compute_portfolio_risks(weights, covariance):
    return np.sqrt((weights @ covariance * weights).sum(axis=-1))


def draw_random_weights(n_assets):
    draws = np.random.default_rng(1).random((100_000, n_assets))
    return draws / draws.sum(axis=1, keepdims=True)


def test_candidates_are_unbiased_and_metrics_match_weights(spark, data_dir, returns):
    candidates_pdf = (
        portfolios.candidate_portfolios(spark, data_dir)
        .toPandas()
        .sort_values("point_id")
    )
    picks = (
        run_sql_to_pandas(screens_sql.SCREEN_ASSETS_SQL, data_dir)
        .sort_values("pick_rank")
        .asset_id
    )
    _, means, covariance = brute_force.compute_annual_moments(returns[picks], LAST_DATE)
    weights = np.stack(candidates_pdf.weights)

    assert candidates_pdf.point_id.tolist() == list(range(100_005))
    assert (np.stack(candidates_pdf.asset_ids) == picks.to_numpy()).all()
    np.testing.assert_array_equal(weights[-5:], np.eye(5))
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    np.testing.assert_allclose(weights.mean(axis=0), 0.2, atol=0.002)
    np.testing.assert_allclose(
        np.cov(weights.T), np.cov(draw_random_weights(5).T), atol=3e-4
    )
    np.testing.assert_allclose(candidates_pdf.annual_ret, weights @ means)
    np.testing.assert_allclose(
        candidates_pdf.risk, compute_portfolio_risks(weights, covariance)
    )
    np.testing.assert_allclose(
        candidates_pdf.ratio, candidates_pdf.annual_ret / candidates_pdf.risk
    )


def test_sampled_min_variance_is_near_optimal(spark, data_dir, returns, market_picks):
    rows_by_market = {
        row.market_id: row
        for row in portfolios.sampled_min_variance(spark, data_dir).collect()
    }
    for market_id, picks in market_picks.items():
        n_dates, means, covariance = brute_force.compute_annual_moments(
            returns[picks], LAST_DATE
        )
        assert (market_id in rows_by_market) == (n_dates > len(picks))
        if row := rows_by_market.get(market_id):
            weights = np.array(row.weights)
            assert row.asset_ids == picks
            assert row.annual_ret == pytest.approx(weights @ means)
            assert row.risk == pytest.approx(
                compute_portfolio_risks(weights, covariance)
            )
            assert row.risk <= np.sqrt(covariance.diagonal().min()) + 1e-12
            assert (
                compute_portfolio_risks(draw_random_weights(len(picks)), covariance)
                < row.risk - 1e-12
            ).mean() < 2e-4


def test_candidate_sampling_supports_custom_baskets_and_dates(spark, data_dir, returns):
    members_df = read_table(spark, data_dir, "basket_members")
    prices_df = read_table(spark, data_dir, "stock_prices")
    config = allocation.AllocationConfig(
        RebalanceSchedule(date(2020, 1, 31), date(2020, 7, 31))
    )
    candidates_df = allocation.sample_candidate_portfolios(
        members_df, prices_df, ["basket_id"], config, candidates.SamplingConfig(3)
    )

    for (_, day), points in candidates_df.toPandas().groupby(
        ["basket_id", "rebalance_date"]
    ):
        asset_ids = points.asset_ids.iloc[0]
        _, _, covariance = brute_force.compute_annual_moments(returns[asset_ids], day)
        assert sorted(points.point_id) == list(range(3 + len(asset_ids)))
        np.testing.assert_allclose(
            points.risk, compute_portfolio_risks(np.stack(points.weights), covariance)
        )


def test_candidates_are_sampled_per_rebalance_date(spark, data_dir, returns):
    sampling_config = candidates.SamplingConfig(4)
    candidates_pdf = portfolios.rolling_candidate_portfolios(
        spark, data_dir, draws=sampling_config
    ).toPandas()
    picks = (
        run_sql_to_pandas(screens_sql.SCREEN_ASSETS_SQL, data_dir)
        .sort_values("pick_rank")
        .asset_id
    )
    for day in RebalanceSchedule().dates():
        n_dates, means, covariance = brute_force.compute_annual_moments(
            returns[picks], day
        )
        points = candidates_pdf[candidates_pdf.rebalance_date == day]
        assert sorted(points.point_id) == list(range(9 * (n_dates >= 2)))
        if n_dates >= 2:
            weights = np.stack(points.weights)
            assert set(points.n_dates) == {n_dates}
            np.testing.assert_allclose(points.annual_ret, weights @ means)
            np.testing.assert_allclose(
                points.risk, compute_portfolio_risks(weights, covariance)
            )
    assert candidates_pdf[candidates_pdf.point_id < 4].weights.map(tuple).is_unique


@pytest.fixture(scope="module")
def long_history(spark):
    """Return synthetic prices of 70 stocks from 2000 to 2025 and their log returns [date, stock]."""
    month_ends = pd.date_range("2000-01-31", "2025-06-30", freq="ME")
    log_returns = pd.DataFrame(
        np.random.default_rng(4).normal(0.005, 0.05, (len(month_ends), 70)), month_ends
    )
    quotes = np.exp(log_returns.cumsum()).stack().items()
    rows = [(asset_id, 1, day.date(), price) for (day, asset_id), price in quotes]
    return spark.createDataFrame(rows, SCHEMAS["stock_prices"]), log_returns


def test_candidate_sampling_supports_any_basket_size(spark, long_history):
    prices_df, log_returns = long_history
    rows = [(size, asset_id) for size in (1, 40, 70) for asset_id in range(size)]
    members_df = spark.createDataFrame(rows, SCHEMAS["basket_members"])
    candidates_pdf = allocation.sample_candidate_portfolios(
        members_df, prices_df, draws=candidates.SamplingConfig(20)
    ).toPandas()

    assert dict(candidates_pdf.basket_id.value_counts()) == {1: 21, 40: 60, 70: 90}
    for size, points in candidates_pdf.groupby("basket_id"):
        _, means, covariance = brute_force.compute_annual_moments(
            log_returns.iloc[:, :size], LAST_DATE
        )
        np.testing.assert_allclose(points.annual_ret, np.stack(points.weights) @ means)
        np.testing.assert_allclose(
            points.risk, compute_portfolio_risks(np.stack(points.weights), covariance)
        )


@pytest.mark.parametrize(
    ("day", "years"), [(date(2024, 12, 31), 5), (date(2014, 10, 31), 10)]
)
def test_lookback_window_follows_custom_schedule(
    spark, long_history, tmp_path, day, years
):
    prices_df, log_returns = long_history
    members_df = spark.createDataFrame(
        [(1, asset_id) for asset_id in range(4)], SCHEMAS["basket_members"]
    )
    empty_yields_df = spark.createDataFrame([], SCHEMAS["bond_yields"])
    config = allocation.AllocationConfig(
        RebalanceSchedule(day, day, lookback_years=years)
    )
    weights_df = allocation.allocate_baskets(
        members_df, prices_df, empty_yields_df, str(tmp_path), config
    )

    sample = log_returns.loc[f"{day.year - years}-{day.month}" : str(day), :3]
    _, risks, weights = brute_force.least_risk(
        sample.mean().to_numpy(), sample.cov().to_numpy()
    )
    assert len(sample) == 12 * years + 1
    assert collect_column(weights_df, "weight", "asset_id") == pytest.approx(
        weights[risks.argmin()], abs=1e-6
    )


def test_backtest_returns_use_latest_valid_prices(spark, odd_dir, tmp_path):
    curves = portfolios.allocation_backtest(
        spark, odd_dir, out_dir=str(tmp_path)
    ).toPandas()
    weights = portfolios.rolling_allocation(spark, odd_dir).toPandas()
    quotes = run_sql_to_pandas("FROM stock_prices ORDER BY price_date", odd_dir)
    prices = dict(list(quotes.groupby("asset_id")))
    yields = run_sql_to_pandas("FROM bond_yields ORDER BY yield_date", odd_dir)
    period_ends = dict(pairwise(RebalanceSchedule().dates()))

    def get_value_as_of(dates, values, as_of_date, lower_bound=0):
        valid_values = values[
            (dates <= as_of_date) & (values > lower_bound) & np.isfinite(values)
        ]
        return valid_values.iloc[-1] if len(valid_values) else np.nan

    def compute_growth(dates, values, start):
        return get_value_as_of(dates, values, period_ends[start]) / get_value_as_of(
            dates, values, start
        )

    key_cols = ["basket_id", "kind", "rebalance_date"]
    expected = []
    for (*curve_key, start), holdings in weights[
        weights.rebalance_date.isin(period_ends)
    ].groupby(key_cols):
        asset_growth = [
            compute_growth(prices[asset_id].price_date, prices[asset_id].price, start)
            for asset_id in holdings.asset_id
        ]
        cash_growth = (
            1
            + get_value_as_of(
                yields.yield_date, yields.bond_yield, start, lower_bound=-np.inf
            )
            / 2
        )
        growth_factors = (
            holdings.weight @ asset_growth,
            compute_growth(yields.yield_date, yields.index_level, start),
            cash_growth,
        )
        expected.append(
            (*curve_key, start, period_ends[start], *np.log(growth_factors))
        )
    expected = pd.DataFrame(expected, columns=curves.columns[:7])
    cumulative_returns = (
        expected.groupby(key_cols[:2])[list(curves.columns[4:7])]
        .cumsum()
        .add_prefix("cum_")
    )
    assert len(expected) > 20
    pd.testing.assert_frame_equal(
        curves.sort_values(key_cols, ignore_index=True),
        expected.join(cumulative_returns),
    )


def test_workbook_weights_cover_all_picks_and_sum_to_one(spark, data_dir, tmp_path):
    weights_df = portfolios.workbook_screen_and_allocate(spark, data_dir, str(tmp_path))
    weights = weights_df.toPandas()
    picks = spark.read.parquet(f"{tmp_path}/picks").toPandas()
    join_keys = ["workbook_id", "column_no", "stock_name", "pick_rank"]

    assert weights_df.schema.toDDL() == (
        "workbook_id BIGINT,kind STRING,column_no INT,stock_name STRING,pick_rank INT,weight DOUBLE"
    )
    assert len(weights.merge(picks, on=join_keys)) == len(weights) > 0
    for (workbook_id, _), holdings in weights.groupby(["workbook_id", "kind"]):
        assert len(holdings) == (picks.workbook_id == workbook_id).sum() <= 5
        assert holdings.weight.min() >= 0 and holdings.weight.sum() == pytest.approx(
            1, abs=1e-5
        )


def test_market_weights_match_brute_force_optimum(
    spark, data_dir, returns, market_picks
):
    actual = (
        portfolios.screen_and_allocate(spark, data_dir)
        .toPandas()
        .sort_values("pick_rank")
    )
    portfolio_groups = actual.groupby(["market_id", "rebalance_date", "kind"])
    windows = run_sql_to_pandas(portfolios_sql.REBALANCE_WINDOWS_SQL, data_dir)
    risk_free_rates = windows.groupby("rebalance_date").rf.first()

    expected = {}
    for market_id, picks in market_picks.items():
        for day, rf in risk_free_rates.items():
            n_dates, means, covariance = brute_force.compute_annual_moments(
                returns[picks], day
            )
            if n_dates > len(picks):
                targets, risks, weights = brute_force.least_risk(means, covariance)
                sharpe_ratios = (targets - rf) / np.where(risks >= 1e-6, risks, np.nan)
                expected[market_id, day, "min_variance"] = weights[risks.argmin()]
                if not np.isnan(sharpe_ratios).all():
                    expected[market_id, day, "max_sharpe"] = weights[
                        np.nanargmax(sharpe_ratios)
                    ]

    assert {key for key, _ in portfolio_groups} == set(expected)
    for key, holdings in portfolio_groups:
        assert holdings.asset_id.tolist() == market_picks[key[0]]
        np.testing.assert_allclose(holdings.weight, expected[key], atol=1e-6)


def test_workbook_allocation_matches_market_allocation(spark, tmp_path):
    rng = np.random.default_rng(3)
    price_series = [generate_random_walk(rng, len(MONTH_ENDS)) for _ in range(7)]
    price_series[2][150] = None
    yields = [(day, 100.0, float(rng.uniform(0, 0.05))) for day in MONTH_ENDS]
    sheet = [
        ["Date", *"ABCDEFG", "Index", "Yield"],
        [LAST_DATE.isoformat(), *[1.0] * 9],
    ]
    sheet += [
        [day.isoformat(), *row, index, rate]
        for (day, index, rate), *row in zip(yields, *price_series)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "prices.xlsx").write_bytes(build_xlsx({"Prices": sheet}))
    # A deliberately truncated copy, which should be quarantined.
    (tmp_path / "in" / "cut.xlsx").write_bytes(build_xlsx({"Prices": sheet})[:500])
    price_rows = [
        (asset_id, 1, *quote)
        for asset_id, row in enumerate(price_series, 2)
        for quote in zip(MONTH_ENDS, row)
    ]
    screen_config = ScreenConfig(shortlist=5, picks=3)

    workbook_outputs = allocation.allocate_workbook_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/books", screen_config
    )
    market_outputs = allocation.allocate_markets(
        spark.createDataFrame(price_rows, SCHEMAS["stock_prices"]),
        spark.createDataFrame(yields, SCHEMAS["bond_yields"]),
        f"{tmp_path}/market",
        screen_config,
        allocation.LATEST_ALLOCATION,
    )

    assert_same_rows(
        workbook_outputs["weights"].selectExpr(
            "kind", "bigint(column_no) asset_id", "pick_rank", "weight"
        ),
        market_outputs["weights"].select("kind", "asset_id", "pick_rank", "weight"),
    )
    assert all(
        row.stock_name == "ABCDEFG"[row.column_no - 2]
        for row in workbook_outputs["weights"].collect()
    )
    expected_counts = {
        "quarantine": 1,
        "picks": 3,
        "correlations": 9,
        "frontiers": 100,
        "allocation_lines": 2,
    }
    assert {
        name: workbook_outputs[name].count() for name in expected_counts
    } == expected_counts and workbook_outputs["unsolved"].isEmpty()
    flag_counts = [F.count_if("is_min_variance"), F.count_if("is_max_sharpe")]
    assert workbook_outputs["frontiers"].agg(*flag_counts).first() == (1, 1)


def test_wide_panel_allocation_matches_market_allocation(spark, small_dir, tmp_path):
    wide_df = read_table(spark, small_dir, "wide_panel")
    prices_df = wide_df.unpivot(
        ["sheet_id", "row_date"], PANEL_STOCKS, "stock", "price"
    ).selectExpr(
        "bigint(right(stock, 2)) + 1 asset_id",
        "sheet_id market_id",
        "row_date price_date",
        "price",
    )
    yields_df = wide_df.selectExpr("row_date AS yield_date", "bond_yield").distinct()
    market_outputs = allocation.allocate_markets(
        prices_df, yields_df, str(tmp_path), allocation=allocation.LATEST_ALLOCATION
    )

    weights_df = portfolios.panel_screen_and_allocate(spark, small_dir)
    assert weights_df.count() == 10
    assert_same_rows(
        weights_df.selectExpr(
            "kind", "bigint(column_no) asset_id", "pick_rank", "weight"
        ),
        market_outputs["weights"].select("kind", "asset_id", "pick_rank", "weight"),
    )


def test_jobs_report_unsolved_rebalance_dates(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("marketloom.kernels.least_risk._STEPS_PER_MEMBER", 0)
    members_df = read_table(spark, odd_dir, "basket_members").where("basket_id = 0")
    inputs = [
        read_table(spark, odd_dir, name) for name in ("stock_prices", "bond_yields")
    ]
    config = allocation.LATEST_ALLOCATION
    unsolved_path = f"{tmp_path}/unsolved"

    weights_df = allocation.allocate_baskets(
        members_df, *inputs, f"{tmp_path}/table", config, False, unsolved_path
    )
    backtest_outputs = allocation.backtest_baskets(
        members_df, *inputs, f"{tmp_path}/backtest", config
    )
    market_outputs = allocation.allocate_markets(
        *inputs, f"{tmp_path}/markets", allocation=config
    )

    assert (
        weights_df.isEmpty()
        and backtest_outputs["weights"].isEmpty()
        and market_outputs["weights"].isEmpty()
    )
    for unsolved_df in (
        spark.read.parquet(unsolved_path),
        backtest_outputs["unsolved"],
        market_outputs["unsolved"],
    ):
        actual = unsolved_df.select("rebalance_date", "problem").distinct().collect()
        assert actual == [(LAST_DATE, NOT_OPTIMAL_REASON)]


def test_stored_weights_are_overwritten_unless_only_missing_is_set(
    spark, odd_dir, tmp_path
):
    members_df = read_table(spark, odd_dir, "basket_members").where("basket_id = 0")
    single_member_df = members_df.where("asset_id = 100")
    two_date_config = allocation.AllocationConfig(
        RebalanceSchedule(start=date(2024, 4, 30)), points=10
    )

    def allocate_and_count_by_date(members_df, config, **options):
        inputs = screens.read_stock_inputs(spark, odd_dir)
        weights_df = allocation.allocate_baskets(
            members_df, *inputs, str(tmp_path), config, **options
        )
        counts_df = (
            weights_df.where("kind = 'min_variance'").groupBy("rebalance_date").count()
        )
        return collect_column(counts_df, "count", "rebalance_date")

    assert allocate_and_count_by_date(members_df, allocation.LATEST_ALLOCATION) == [4]
    assert allocate_and_count_by_date(
        single_member_df, two_date_config, only_missing=True
    ) == [1, 4]
    assert allocate_and_count_by_date(single_member_df, two_date_config) == [1, 1]


def test_tie_between_duplicate_stocks_is_broken_by_lowest_id(spark, odd_dir):
    scores_df = screens.diversification_scores(spark, odd_dir).where(
        "asset_id IN (113, 114)"
    )
    first, second = collect_sorted_tuples(scores_df.select("sharpe", "score"))
    picks_df = screens.screen_assets_by_market(spark, odd_dir, ScreenConfig(picks=10))
    ranks = collect_column(
        picks_df.where("asset_id IN (113, 114)"), "pick_rank", "asset_id"
    )
    assert first == second
    assert ranks[1] == ranks[0] + 1
