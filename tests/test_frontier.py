"""Tests for efficient frontiers and portfolio selection against brute-force subset search."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.kernels.least_risk import efficient_frontier_weights
from marketloom.operators import frontier
from marketloom.queries import portfolios, portfolios_sql
from tests import brute_force
from tests.compare import run_sql_to_pandas

BASKET_DATE_KEYS = ["basket_id", "rebalance_date"]
MOMENTS_SCHEMA = (
    "id int, rf double, asset_ids array<bigint>, mean_rets array<double>, "
    "covariances array<array<double>>"
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    kinds=st.lists(
        st.sampled_from(["plain", "plain", "flat", "copy", "mirror", "same mean"]),
        max_size=6,
    ),
    seed=st.integers(0, 10**6),
)
def test_weights_minimize_risk_with_degenerate_assets(kinds, seed):
    rng = np.random.default_rng(seed)
    returns = [rng.normal(0.01, 0.05, 12).round(3)]
    for kind in kinds:
        base_returns = returns[rng.integers(len(returns))]
        correlated_returns = (
            rng.normal(0.01, rng.choice([0.005, 0.05, 0.3]), 12) + 0.5 * base_returns
        )
        degenerate_returns = {
            "flat": 0 * base_returns,
            "copy": base_returns,
            "mirror": -base_returns,
            "same mean": base_returns[::-1],
        }
        returns.append(degenerate_returns.get(kind, correlated_returns))
    means = 12 * np.mean(returns, axis=1)
    covariance = 12 * np.atleast_2d(np.cov(returns))

    (weights,) = efficient_frontier_weights(means[None], covariance[None], 21)

    targets, risks, _ = brute_force.least_risk(means, covariance, 21)
    assert weights.min() >= 0
    np.testing.assert_allclose(weights.sum(axis=1), 1, atol=1e-9)
    np.testing.assert_allclose(weights @ means, targets, atol=1e-9)
    np.testing.assert_allclose(
        (weights @ returns).std(axis=1, ddof=1) * 12**0.5, risks, atol=1e-6
    )


def test_solves_uncorrelated_pair_and_skips_unsolvable_basket(spark):
    covariances = [[0.04 / 12, 0.0], [0.0, 0.08 / 12]]
    rows = [
        (1, 0.05, [7, 8], [0.1 / 12, 0.2 / 12], covariances),
        (2, 0.05, [7], [math.nan], [[1.0]]),
    ]
    frontiers_df = frontier.compute_frontiers(
        spark.createDataFrame(rows, MOMENTS_SCHEMA)
    )

    (min_variance,) = frontier.select_min_variance_points(frontiers_df).collect()
    (max_sharpe,) = frontier.select_max_sharpe_points(frontiers_df).collect()

    assert (min_variance.point_id, min_variance.weights) == (33, [0.666667, 0.333333])
    assert (max_sharpe.point_id, max_sharpe.weights) == (59, [0.404040, 0.595960])
    assert (min_variance.risk, max_sharpe.sharpe) == pytest.approx(
        (0.163299, 0.586290), abs=1e-6
    )


def test_every_basket_is_solved_or_has_failure_reason(spark, monkeypatch):
    rows = [
        (1, 0.05, [7, 8], [0.01, 0.02], [[1.0, 0.0], [0.0, 1.0]]),
        (2, 0.05, [7, 9], [0.01, 0.02], [[1.0, 0.0], [0.0, math.inf]]),
        (3, None, [7], [math.nan], [[1.0]]),
    ]
    moments_df = spark.createDataFrame(rows, MOMENTS_SCHEMA).coalesce(1)

    def run_solver():
        results_df = frontier.try_solve_frontiers(moments_df, points=5)
        failure_reasons = dict(
            frontier.unsolved(results_df).select("id", "problem").collect()
        )
        return [
            row.id for row in frontier.filter_solved(results_df).collect()
        ], failure_reasons

    non_finite_failures = dict.fromkeys([2, 3], frontier.NOT_FINITE_REASON)
    assert run_solver() == ([1], non_finite_failures)
    monkeypatch.setattr("marketloom.kernels.least_risk._STEPS_PER_MEMBER", 0)
    assert run_solver() == ([], {1: frontier.NOT_OPTIMAL_REASON} | non_finite_failures)


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def points(folder):
    """Compute the expected points of every frontier by brute force."""
    basket_returns = run_sql_to_pandas(portfolios_sql.BASKET_RETURNS_SQL, folder)
    windows = run_sql_to_pandas(portfolios_sql.REBALANCE_WINDOWS_SQL, folder)
    risk_free_rates = windows.groupby("rebalance_date").rf.first()
    frontier_pdfs = []
    for basket_id, returns in basket_returns.groupby("basket_id"):
        wide_returns = brute_force.pivot_returns(returns)
        for day, rf in risk_free_rates.items():
            n_dates, means, covariance = brute_force.compute_annual_moments(
                wide_returns, day
            )
            if n_dates > wide_returns.shape[1]:
                targets, risks, weights = brute_force.least_risk(means, covariance)
                frontier_pdf = pd.DataFrame(
                    {"target_ret": targets, "risk": risks, "weights": list(weights)}
                )
                is_unique = np.linalg.matrix_rank(covariance) == len(means)
                frontier_pdf = frontier_pdf.assign(
                    basket_id=basket_id, rebalance_date=day, rf=rf, is_unique=is_unique
                )
                frontier_pdfs.append(frontier_pdf.reset_index(names="point_id"))
    points = pd.concat(frontier_pdfs, ignore_index=True)
    return points.assign(
        sharpe=(points.target_ret - points.rf) / points.risk.where(points.risk >= 1e-6)
    )


def assert_same_points(actual, expected, *extra_cols):
    actual = actual.toPandas().sort_values([*BASKET_DATE_KEYS, "point_id"])
    key_cols = [*BASKET_DATE_KEYS, "point_id"]
    assert (
        actual[key_cols].to_numpy().tolist() == expected[key_cols].to_numpy().tolist()
    )
    for col_name in ("target_ret", "risk", *extra_cols):
        np.testing.assert_allclose(actual[col_name], expected[col_name], atol=1e-7)
    if "weights" in actual:
        has_unique_solution = expected.is_unique.to_numpy()
        np.testing.assert_allclose(
            np.concatenate(list(actual.weights[has_unique_solution])),
            np.concatenate(list(expected.weights[has_unique_solution])),
            atol=1e-6,
        )


def select_min_risk_points(points):
    return points.loc[
        points.risk.round(13)
        .groupby([points[key] for key in BASKET_DATE_KEYS])
        .idxmin()
    ]


def best_of(points):
    valid_points = points.dropna(subset="sharpe")
    return points.loc[
        valid_points.sharpe.round(10)
        .groupby([valid_points[key] for key in BASKET_DATE_KEYS])
        .idxmax()
    ]


def test_efficient_frontier(spark, folder, points):
    assert_same_points(portfolios.efficient_frontier(spark, folder), points)


def test_efficient_branch(spark, folder, points):
    min_risk_ids = (
        select_min_risk_points(points)
        .set_index(BASKET_DATE_KEYS)
        .point_id.rename("first")
    )
    upper_branch = points.join(min_risk_ids, on=BASKET_DATE_KEYS).query(
        "point_id >= first"
    )
    upper_branch = upper_branch.assign(
        is_min_variance=upper_branch.point_id == upper_branch["first"]
    )
    assert_same_points(
        portfolios.efficient_branch(spark, folder), upper_branch, "is_min_variance"
    )


def test_frontier_chart_points(spark, folder, points):
    chart_df = portfolios.frontier_chart_points(spark, folder)
    with_min_risk_id = points.join(
        select_min_risk_points(points).set_index(BASKET_DATE_KEYS).point_id,
        BASKET_DATE_KEYS,
        rsuffix="_",
    )
    flags = {
        "is_efficient": points.point_id >= with_min_risk_id.point_id_,
        "is_min_variance": points.index.isin(select_min_risk_points(points).index),
        "is_max_sharpe": points.index.isin(best_of(points).index),
    }
    assert_same_points(chart_df, points.assign(**flags), "rf", *flags)


def test_solver_returns_nan_weights_at_iteration_limit(monkeypatch):
    monkeypatch.setattr("marketloom.kernels.least_risk._STEPS_PER_MEMBER", 0)
    assert np.isnan(
        efficient_frontier_weights(np.array([[0.1, 0.2]]), np.eye(2)[None], 5)
    ).all()


def test_min_variance_portfolio(spark, folder, points):
    assert_same_points(
        portfolios.min_variance_portfolio(spark, folder), select_min_risk_points(points)
    )


def test_max_sharpe_portfolio(spark, folder, points):
    assert_same_points(
        portfolios.max_sharpe_portfolio(spark, folder), best_of(points), "rf", "sharpe"
    )


def test_capital_allocation_line(spark, folder, points):
    lines = (
        portfolios.capital_allocation_line(spark, folder)
        .toPandas()
        .sort_values(BASKET_DATE_KEYS)
    )
    endpoints = lines.groupby("line_end")[["risk", "annual_ret", "slope"]]
    max_sharpe = best_of(points)
    np.testing.assert_allclose(
        endpoints.get_group("cash"), max_sharpe.assign(risk=0)[["risk", "rf", "sharpe"]]
    )
    np.testing.assert_allclose(
        endpoints.get_group("portfolio"), max_sharpe[["risk", "target_ret", "sharpe"]]
    )


def test_rolling_allocation(spark, folder, points):
    actual = (
        portfolios.rolling_allocation(spark, folder).toPandas().sort_values("asset_id")
    )
    for kind, expected in [
        ("min_variance", select_min_risk_points(points)),
        ("max_sharpe", best_of(points)),
    ]:
        portfolio_weights = (
            actual[actual.kind == kind].groupby(BASKET_DATE_KEYS).weight.agg(list)
        )
        assert (
            portfolio_weights.index.tolist()
            == expected.set_index(BASKET_DATE_KEYS).index.tolist()
        )
        for weights, point in zip(portfolio_weights, expected.itertuples()):
            assert sum(weights) == pytest.approx(1, abs=1e-5)
            assert not point.is_unique or weights == pytest.approx(
                point.weights, abs=1e-6
            )
